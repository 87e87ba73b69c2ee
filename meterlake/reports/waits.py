"""Wait time reports: the time from a dropoff to the next pickup in the same zone."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import elapsed_seconds_sql, start_of_hour
from meterlake.operators.ordered import (
    exact_quantiles,
    magnitude_block,
    with_next_marked,
)
from meterlake.sources.dataset import read_valid_trips
from meterlake.sources.scratch import materialize
from meterlake.trips import ROUTE

_TRIP_EVENTS_SQL = "stack(2, pulocationid, pickup_datetime, true, dolocationid, dropoff_datetime, false)"
_PERCENTILES = {"p50_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def zone_next_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile wait from a dropoff to the next pickup, by zone and hour of day."""
    return next_pickup_waits(read_valid_trips(spark, data_dir, *ROUTE))


def next_pickup_waits(trips: DataFrame) -> DataFrame:
    """Compute dropoff counts and exact wait percentiles per ``locationid`` and ``dropoff_hour``.

    ``followed_count`` is the number of dropoffs followed by a pickup. Pickups and dropoffs form one event timeline per
    zone, with duplicate timestamps pre-aggregated if they skew an hour. Each dropoff is matched to at most one pickup,
    and high-volume zones are sorted in hourly buckets.
    """
    events = trips.selectExpr(
        f"{_TRIP_EVENTS_SQL} AS (locationid, time, is_pickup)"
    ).where("locationid IS NOT NULL")
    keys = ["locationid", "dropoff_hour"]
    wait = F.expr(elapsed_seconds_sql("time", "next_marked")).alias("wait")
    waits = materialize(
        with_next_marked(
            events,
            ["locationid"],
            "time",
            "is_pickup",
            start_of_hour("time"),
            copies="copies",
        )
        .where("NOT is_pickup")
        .groupBy("locationid", F.hour("time").alias("dropoff_hour"), wait)
        .agg(F.sum("copies").alias("dropoffs"))
    )
    bucket = magnitude_block("wait", 4)
    percentiles = exact_quantiles(
        waits, keys, "wait", _PERCENTILES, bucket, weight="dropoffs", counted=True
    )
    counts = waits.groupBy(keys).agg(F.sum("dropoffs").alias("dropoff_count"))
    followed_count = F.coalesce("value_count", F.lit(0)).alias("followed_count")
    return counts.join(percentiles, keys, "left").select(
        *keys, "dropoff_count", followed_count, *_PERCENTILES
    )
