"""Incremental daily order marts on Spark, from event logs with duplicates, status updates and late-arriving data."""

__version__ = "0.1.0"
