"""Completeness audits for bronze: missing values, unknown zone ids, and vendor reporting gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
)
from meterlake.functions.quoting import quoted_name
from meterlake.operators.ordered import gaps
from meterlake.operators.profile import column_profile
from meterlake.operators.quality import (
    QualitySpec,
    Rule,
    aggregate_by_dq_label,
    fails_any_rule,
)
from meterlake.sources.dataset import read_raw_trips, taxi_zones
from meterlake.trips import RAW_PICKUP, YELLOW_SPEC, pickup_span


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, exact distinct count, value range and maximum string length."""
    return column_profile(read_raw_trips(spark, data_dir))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are null together for each vendor, how often, and how many such rows still reach silver."""
    return summarize_null_patterns(read_raw_trips(spark, data_dir), YELLOW_SPEC)


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup and dropoff zone ids in bronze that the zone lookup cannot resolve."""
    return find_unresolved_zones(
        read_raw_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def vendor_reporting_gaps(
    spark: SparkSession, data_dir: str, hours: int = 6
) -> DataFrame:
    """Find gaps longer than ``hours`` in which a vendor reported no trips. Row-level rules cannot detect these."""
    return find_reporting_gaps(
        read_raw_trips(spark, data_dir), hours * SECONDS_PER_HOUR
    )


def summarize_null_patterns(raw: DataFrame, spec: QualitySpec) -> DataFrame:
    """Return one row per vendor and set of ``null_columns``, comma-separated in schema order.

    Columns that are always null together suggest a single failing component in the vendor's system. Each column gets
    a not-null rule, so each null pattern is a combination of failure reasons.
    """
    flags = {f"_null_{position}": name for position, name in enumerate(raw.columns)}
    flagged = raw.selectExpr(
        "*", *(f"{quoted_name(name)} IS NULL AS {flag}" for flag, name in flags.items())
    )
    not_null_rules = [Rule(name, flag) for flag, name in flags.items()]
    incomplete = spec.conform(flagged, *flags).where(fails_any_rule(not_null_rules))
    metrics = (
        F.count("*").alias("row_count"),
        F.count_if(~fails_any_rule(spec.rules)).alias("valid_rows"),
        *pickup_span(),
    )
    return aggregate_by_dq_label(
        incomplete, not_null_rules, ["vendor_id"], *metrics
    ).selectExpr(
        "vendor_id",
        "dq_failures AS null_columns",
        "row_count",
        "valid_rows",
        "first_pickup",
        "last_pickup",
    )


def find_unresolved_zones(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff zone ids that are null, missing from the lookup, or have an incomplete entry.

    Rows are aggregated by trip endpoint and id before the lookup join.
    """
    problem = (
        F.when(F.col("locationid").isNull(), "null_id")
        .when(F.col("complete").isNull(), "not_listed")
        .when(~F.col("complete"), "incomplete_zone")
    )
    zone_lookup = zones.selectExpr(
        "locationid", "borough IS NOT NULL AND zone_name IS NOT NULL AS complete"
    )
    stack_expr = "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)"
    return (
        bronze.selectExpr(RAW_PICKUP, stack_expr)
        .groupBy("trip_end", "locationid")
        .agg(F.count("*").alias("row_count"), *pickup_span(RAW_PICKUP))
        .join(zone_lookup, "locationid", "left")
        .select(
            "trip_end",
            "locationid",
            problem.alias("problem"),
            "row_count",
            "first_pickup",
            "last_pickup",
        )
        .where(F.col("problem").isNotNull())
    )


def find_reporting_gaps(bronze: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return wall-clock gaps above the threshold between a vendor's consecutive pickup times, floored to seconds."""
    pickups = bronze.where(F.col("vendorid").isNotNull()).select(
        "vendorid", epoch_seconds(RAW_PICKUP).alias("second")
    )
    return gaps(pickups, ["vendorid"], "second", threshold_seconds).select(
        "vendorid",
        from_epoch_seconds(F.col("gap_start")).alias("gap_start"),
        from_epoch_seconds(F.col("gap_end")).alias("gap_end"),
        (F.col("gap_end") - F.col("gap_start")).alias("gap_seconds"),
    )
