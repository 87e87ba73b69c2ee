"""A medallion lakehouse for taxi trips, built from Spark DataFrame, SQL and streaming jobs."""

__version__ = "0.1.0"
