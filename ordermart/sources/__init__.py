"""Sources and sinks: raw CSV, stored lake tables and warehouse tables."""
