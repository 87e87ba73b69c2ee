"""Audit of trips around daylight saving time (DST) transitions, where the duration rules can be off by an hour."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import elapsed_seconds_sql, epoch_seconds
from meterlake.functions.quoting import quote_string_literal
from meterlake.operators.quality import QualitySpec, fails_any_rule
from meterlake.sources.dataset import read_raw_trips
from meterlake.trips import YELLOW_SPEC

_TRIP_ENDPOINTS = ("pickup", "dropoff")
_QUARTER_HOUR_SECONDS = 900
_DST_TRANSITION_MARGIN = "INTERVAL 3 HOURS"


def clock_change_audit(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Count trips per vendor and day that span a DST transition or have a nonexistent or ambiguous local time."""
    return count_dst_affected_trips(
        read_raw_trips(spark, data_dir), YELLOW_SPEC, time_zone
    )


def count_dst_affected_trips(
    raw: DataFrame, spec: QualitySpec, time_zone: str
) -> DataFrame:
    """Count the rows affected by a DST transition in the city's ``time_zone``.

    ``skipped_time_rows`` have a nonexistent local time, which suggests the meter missed the transition. Other rows are
    ``spanning_rows`` if their wall-clock duration is wrong; ``excess_seconds`` sums the error. ``ambiguous_rows`` have
    a local time that occurs twice; it is resolved to give the shortest non-negative duration before checking whether
    the trip also spans the transition. ``failed_rows`` counts the affected rows that are quarantined.

    Time zone conversion is slow, and transitions only occur on the quarter hour. Rows are therefore pre-aggregated into
    15-minute pickup and dropoff buckets, and one representative timestamp per bucket is converted.
    """
    time_buckets = (
        F.floor(epoch_seconds(f"{end}_datetime") / _QUARTER_HOUR_SECONDS)
        for end in _TRIP_ENDPOINTS
    )
    bucket_counts = (
        spec.conform(raw)
        .where("pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL")
        .groupBy(
            "vendor_id",
            *time_buckets,
            F.col("dropoff_datetime") < F.col("pickup_datetime"),
        )
        .agg(
            *(F.min(f"{end}_datetime").alias(end) for end in _TRIP_ENDPOINTS),
            F.count("*").alias("rows"),
            F.count_if(fails_any_rule(spec.rules)).alias("failed"),
        )
    )

    def to_utc(local_ts: str) -> str:
        return f"convert_timezone({quote_string_literal(time_zone)}, 'UTC', {local_ts})"

    def matches_local(utc_ts: str, local_ts: str) -> str:
        return f"convert_timezone('UTC', {quote_string_literal(time_zone)}, {utc_ts}) = {local_ts}"

    # Spark resolves an ambiguous time to its first occurrence. For the second, use the UTC offset a few hours later.
    instants = {}
    for end in _TRIP_ENDPOINTS:
        later = (
            f"{to_utc(f'{end} + {_DST_TRANSITION_MARGIN}')} - {_DST_TRANSITION_MARGIN}"
        )
        instants |= {
            f"first_{end}": to_utc(end),
            f"last_{end}": f"if({matches_local(later, end)}, {later}, {to_utc(end)})",
        }
    occurrences = product(("first", "last"), repeat=2)
    durations = ", ".join(
        elapsed_seconds_sql(f"{start}_pickup", f"{end}_dropoff")
        for start, end in occurrences
    )
    best_duration = f"array_min(transform(array({durations}), seconds -> (seconds < 0, abs(seconds), seconds))).seconds"
    checks = {
        "skipped": f"NOT ({matches_local('first_pickup', 'pickup')} AND {matches_local('first_dropoff', 'dropoff')})",
        "ambiguous": "first_pickup != last_pickup OR first_dropoff != last_dropoff",
        "excess": f"if(skipped, 0, {elapsed_seconds_sql('pickup', 'dropoff')} - {best_duration})",
    }
    return (
        bucket_counts.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in (instants | checks).items())
        )
        .where("skipped OR ambiguous OR excess != 0")
        .groupBy("vendor_id", F.to_date("pickup").alias("pickup_date"))
        .agg(
            F.expr("sum(if(skipped, rows, 0)) AS skipped_time_rows"),
            F.expr("sum(if(ambiguous, rows, 0)) AS ambiguous_rows"),
            F.expr("sum(if(excess != 0, rows, 0)) AS spanning_rows"),
            F.expr("sum(rows * excess) AS excess_seconds"),
            F.sum("failed").alias("failed_rows"),
        )
    )
