"""Streaming aggregations that keep gold tables up to date, including late-arriving trips.

There is no watermark: trips can arrive months late and faulty clocks produce far-future timestamps, so one would drop
valid trips. State still stays small because it has one row per time bucket rather than per trip, and rows are partially
aggregated within each partition first. Each batch overwrites the whole small table from that state, which also corrects
earlier rows, retracts alerts that no longer apply, and makes replays idempotent. The new table is swapped in only once
it is fully written, so a failed batch leaves the previous version readable.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.clock import start_of_hour
from meterlake.functions.numbers import rounded_mean
from meterlake.lakehouse import Lakehouse
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.operators.quality import fails_any_rule
from meterlake.sources.dataset import RAW_TRIPS, table_path, taxi_zones
from meterlake.streaming.runner import AVAILABLE_NOW, Trigger, replay, start_stream
from meterlake.trips import MONTH
from meterlake.zones import borough_lookup, with_borough

MONTHLY_TABLE = "live_monthly_average"
HOURLY_TABLE = "live_borough_hours"
ALARM_TABLE = "live_quality_alarms"

# Each state partition commits its own files on every batch, so use few partitions when the state is small.
MIN_STATE_PARTITIONS = 4
CORES_PER_STATE_PARTITION = 32


def stream_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a gold table of trip count and average amount per month, and return it."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    start_query = partial(start_monthly_average, lake=lake)
    replay(
        spark, table_path(data_dir, RAW_TRIPS), lake.spec.source_columns, start_query
    )
    return lake.gold_table(MONTHLY_TABLE).read()


def stream_borough_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a gold table of trip count and average passenger count per borough and hour, and return it."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    start_query = partial(
        start_borough_hours, zones=taxi_zones(spark, data_dir), lake=lake
    )
    replay(
        spark,
        table_path(data_dir, RAW_TRIPS),
        [*lake.spec.source_columns, "pulocationid"],
        start_query,
    )
    return lake.gold_table(HOURLY_TABLE).read()


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a gold table of sliding windows where a vendor's failure rate is too high, and return it."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    start_query = partial(start_quality_alarms, lake=lake)
    replay(
        spark, table_path(data_dir, RAW_TRIPS), lake.spec.source_columns, start_query
    )
    return lake.gold_table(ALARM_TABLE).read()


def start_monthly_average(
    bronze: DataFrame, lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains the count and rounded average amount of valid trips per month."""
    monthly_df = (
        lake.spec.passing(bronze)
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("trip_count"),
            rounded_mean("total_amount").alias("average_total_amount"),
        )
    )
    return _start_summary_stream(monthly_df, lake, MONTHLY_TABLE, trigger)


def start_borough_hours(
    bronze: DataFrame,
    zones: DataFrame,
    lake: Lakehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the valid trip count and average passengers per pickup borough and hour. Zones are read at startup."""
    hourly_df = (
        with_borough(
            lake.spec.passing(bronze, "pulocationid"),
            borough_lookup(zones),
            "pulocationid",
            "borough",
        )
        .groupBy("borough", start_of_hour("pickup_datetime").alias("hour_start"))
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("passenger_count").alias("average_passenger_count"),
        )
    )
    return _start_summary_stream(hourly_df, lake, HOURLY_TABLE, trigger)


def start_quality_alarms(
    bronze: DataFrame,
    lake: Lakehouse,
    failed_share: Fraction = Fraction(1, 5),
    min_rows: int = 10,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Track 24-hour windows, sliding every 6 hours, where at least ``failed_share`` of a vendor's rows are invalid."""
    meets_threshold = (
        F.col("failed_rows") * failed_share.denominator
        >= F.col("row_count") * failed_share.numerator
    )
    alerts_df = (
        lake.spec.conform(bronze)
        .withColumn("failed", fails_any_rule(lake.spec.rules))
        .groupBy(
            "vendor_id",
            F.window("pickup_datetime", "24 hours", "6 hours").start.alias(
                "window_start"
            ),
        )
        .agg(F.count("*").alias("row_count"), F.count_if("failed").alias("failed_rows"))
        .where((F.col("row_count") >= min_rows) & meets_threshold)
    )
    return _start_summary_stream(alerts_df, lake, ALARM_TABLE, trigger)


def _start_summary_stream(
    summary_df: DataFrame, lake: Lakehouse, table_name: str, trigger: Trigger
) -> StreamingQuery:
    table = lake.gold_table(table_name)
    num_partitions = max(
        MIN_STATE_PARTITIONS,
        lake.spark.sparkContext.defaultParallelism // CORES_PER_STATE_PARTITION,
    )
    return start_stream(
        summary_df,
        lambda batch_df, _: table.republish(batch_df),
        lake.stream_checkpoint(table_name),
        trigger,
        output_mode="complete",
        settings={"spark.sql.shuffle.partitions": str(num_partitions)},
    )
