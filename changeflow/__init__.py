"""Change data capture and data quality on Spark."""

__version__ = "0.1.0"
