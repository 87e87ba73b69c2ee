"""Maintenance plans for loaded tables: deduplication, upserts, quarantine replay, archiving and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.audits.reconciliation import reconcile
from meterlake.lakehouse.archive import archive_out_of_period_trips
from meterlake.lakehouse.replay import replay_quarantine
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.lakehouse.unique_trips import (
    TRIP_VALUE_COLUMNS,
    merge_action,
    upsert_trips,
    write_unique_trips,
)
from meterlake.operators.schemas import union_with_label
from meterlake.plans.silver_loads import build_loaded_lakehouse
from meterlake.sources.dataset import (
    MAY,
    open_landing_file,
    read_raw_trips,
    read_valid_trips,
)
from meterlake.trips import MONTH, RAW_PICKUP, ROUTE, TRIP_KEY, YELLOW_SPEC, pickup_span


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated trips and read them back, with each trip's source record count in ``copies``."""
    table = create_sandbox_lakehouse(spark, data_dir).unique_trips
    write_unique_trips(read_valid_trips(spark, data_dir, *ROUTE), table)
    return table.read().select(*TRIP_KEY, *TRIP_VALUE_COLUMNS, "copies")


def silver_upsert_reissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the republished May file into the deduplicated trips, and return each row with its merge action."""
    table = create_sandbox_lakehouse(spark, data_dir).unique_trips
    write_unique_trips(read_valid_trips(spark, data_dir, *ROUTE), table)
    republished_file = open_landing_file(spark, data_dir, MAY)
    upsert_trips(
        YELLOW_SPEC.passing(republished_file.read(), *ROUTE),
        table,
        republished_file.name,
    )
    return table.read().select(
        *TRIP_KEY,
        *TRIP_VALUE_COLUMNS,
        merge_action(republished_file.name).alias("merge_action")
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and quarantine, replay repairable rows into silver, and return all originally quarantined rows."""
    lake = build_loaded_lakehouse(spark, data_dir)
    return replay_quarantine(lake.spec, lake.silver, lake.quarantine)


def silver_archive_strays(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    first_month: int = 1,
    last_month: int = 5,
) -> DataFrame:
    """Move trips outside the reporting period from silver to the archive, and summarise both tables by month."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    lake.silver.overwrite(read_valid_trips(spark, data_dir))
    archive_out_of_period_trips(
        lake.silver, lake.archive, year, first_month, last_month
    )
    trips_by_table = {"silver": lake.silver.read(), "archive": lake.archive.read()}
    return (
        union_with_label(trips_by_table, "stored_in", *MONTH, "pickup_datetime")
        .groupBy(*MONTH, "stored_in")
        .agg(F.count("*").alias("row_count"), *pickup_span())
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and quarantine, then reconcile their stored monthly row counts and amounts against bronze."""
    lake = build_loaded_lakehouse(spark, data_dir)
    bronze = read_raw_trips(spark, data_dir).withColumnRenamed(
        RAW_PICKUP, "pickup_datetime"
    )
    silver = lake.silver.read()
    return reconcile(
        bronze,
        {"silver": silver, "quarantine": lake.quarantine.read_or_empty(silver.schema)},
    )
