"""Registry of built-in queries. Each takes a Spark session and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake import audits, models, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries exported by the query packages, keyed by name."""
    packages = (plans, audits, reports, streaming, models)
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }
