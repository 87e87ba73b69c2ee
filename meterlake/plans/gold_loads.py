"""Plans that publish and refresh the gold layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import finite_or_null
from meterlake.lakehouse import star
from meterlake.lakehouse.gold import MonthlyTotals, get_dashboard_series, publish_views
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.operators.schemas import union_by_name
from meterlake.sources.dataset import (
    JUNE,
    MAY,
    RAW_TRIPS,
    open_landing_folder,
    open_landing_file,
    read_raw_trips,
    taxi_zones,
    read_valid_trips,
)
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.versions import VersionedTable
from meterlake.trips import YELLOW_SPEC


def gold_views_publish(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5
) -> DataFrame:
    """Write and register silver, publish both business metrics as views over it, and return the dashboard series."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    lake.silver.overwrite(read_valid_trips(spark, data_dir))
    publish_views(lake, year, month)
    return get_dashboard_series(lake).select("view_name", "label", "average")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored monthly averages with a corrected May file and a June file delivered twice."""
    totals = MonthlyTotals(
        VersionedTable(spark, scratch_folder(spark, "monthly-totals"))
    )
    may, june = open_landing_folder(spark, data_dir, MAY, JUNE).files()
    totals.add(RAW_TRIPS, read_valid_trips(spark, data_dir))
    totals.replace_month(may.name, YELLOW_SPEC.passing(may.read()), 2023, 5)
    for file in (june, june):
        totals.add(file.name, YELLOW_SPEC.passing(file.read()))
    return totals.averages()


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and then June into a star schema, and return each dimension member's key, trip count and revenue."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    zones = taxi_zones(spark, data_dir)
    for load_id, raw_df in enumerate(
        (
            read_raw_trips(spark, data_dir),
            open_landing_file(spark, data_dir, JUNE).read(),
        ),
        start=1,
    ):
        star.load_star_schema(
            lake, lake.spec.passing(raw_df, *star.RAW_COLUMNS), zones, load_id
        )
    star.validate_referential_integrity(lake)

    metrics = F.count("*").alias("trip_count"), F.sum(
        finite_or_null("total_amount")
    ).alias("revenue")
    totals = star.aggregate_by_foreign_key(lake.trip_facts.read(), *metrics).where(
        F.col("key") != "dropoff_zone_key"
    )
    dimensions = [
        star.get_dimension_table(lake, name).read().withColumn("dimension", F.lit(name))
        for name in star.DIMENSIONS
    ]
    return (
        union_by_name(dimensions, allow_missing=True)
        .join(totals, ["dimension", "member_key"], "left")
        .select(
            "dimension",
            "member",
            "member_key",
            "first_load",
            "borough",
            "trip_count",
            "revenue",
        )
        .fillna({"trip_count": 0, "revenue": 0.0})
    )
