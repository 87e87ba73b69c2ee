"""Detection of near-duplicate trips that exact deduplication misses because timestamps differ by a few seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.proximity import cluster_by_proximity
from meterlake.sources.dataset import read_valid_trips
from meterlake.trips import ROUTE, TRIP_KEY


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of valid records that are transitively linked as near duplicates of the same trip."""
    return find_near_duplicates(read_valid_trips(spark, data_dir, *ROUTE))


def find_near_duplicates(trips: DataFrame, tolerance_seconds: float = 5) -> DataFrame:
    """Cluster records with the same vendor and route whose pickup and dropoff times are both within the tolerance.

    Return the earliest record of each cluster of two or more, with the cluster's ``last_pickup`` and ``record_count``.
    """
    groups = cluster_by_proximity(
        trips,
        ["vendor_id", *ROUTE],
        "pickup_datetime",
        "dropoff_datetime",
        tolerance_seconds,
    )
    return groups.select(
        *TRIP_KEY, F.col("last_start").alias("last_pickup"), "record_count"
    )
