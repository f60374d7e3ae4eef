"""Column functions: the lenient conversions of the all-text order data."""
