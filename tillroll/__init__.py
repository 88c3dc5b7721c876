"""tillroll: a retail sales warehouse on Spark.

Stages a flat sales feed from CSV files or a message stream, types and cleans it, loads a star
schema (customers, sellers, products, suppliers, stores, dates and sales facts) in batch or
incrementally with Structured Streaming, checks its keys and domains, and computes sales reports.
"""

__version__ = "0.1.0"
