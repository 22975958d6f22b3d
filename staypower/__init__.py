"""Customer-retention analytics for retail invoices, on Apache Spark."""

__version__ = "0.1.0"
