"""Cost and revenue analytics for ledger data on Apache Spark."""

__version__ = "0.1.0"
