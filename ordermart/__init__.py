"""ordermart: a Spark-native batch and streaming pipeline for retail order data.

Raw exports land in a bronze layer, items are enriched into a silver table,
and gold marts and analyses are built from them, all as DataFrame plans that
Catalyst optimizes and Spark runs in parallel.
"""

__version__ = "0.1.0"
