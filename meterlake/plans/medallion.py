"""End-to-end plans: initial load, full refresh, restart, format migration and reopening in a new session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.lakehouse import Lakehouse
from meterlake.lakehouse.bronze import load_bronze
from meterlake.lakehouse.gold import (
    MONTHLY_MEANS,
    get_dashboard_series,
    store_monthly_means,
)
from meterlake.lakehouse.issues import ingest_file
from meterlake.lakehouse.migration import migrate
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.operators.schemas import union_by_name, union_with_label
from meterlake.sources.dataset import (
    JULY,
    JUNE,
    MAY,
    YELLOW_FILES,
    open_landing_folder,
    read_raw_trips,
)
from meterlake.sources.literals import literal_table
from meterlake.sources.scratch import scratch_folder
from meterlake.tasks import run_task
from meterlake.trips import MONTH, pickup_month, pickup_span


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for May to July and return both business metrics with each layer's row count."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    run_task(lake, "Extract", "2023", "5", "7")
    bronze_rows = run_task(lake, "Bronze")
    silver_rows, quarantine_rows = run_task(lake, "Silver")
    run_task(lake, "Gold", "2023", "5")
    rows_written = {
        "bronze": bronze_rows,
        "silver": silver_rows,
        "quarantine": quarantine_rows,
    }
    layer_counts = [
        ("rows_written", layer, row_count) for layer, row_count in rows_written.items()
    ]
    metrics_df = get_dashboard_series(lake).select(
        "measure", "label", F.col("average").alias("figure")
    )
    return literal_table(spark, layer_counts, metrics_df.schema).unionByName(metrics_df)


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from June and July, rebuild them from May and June, and count rows per layer and month."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    for file_names in ((JUNE, JULY), (MAY, JUNE)):
        load_bronze(open_landing_folder(spark, data_dir, *file_names), lake.bronze)
        run_task(lake, "Silver")
    layers_df = union_with_label(
        _read_registered_layers(lake), "layer", *pickup_month()
    )
    return layers_df.groupBy("layer", *MONTH).agg(F.count("*").alias("row_count"))


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the silver and quarantine writes, rerun the load, and summarise the three layers."""
    interrupted = create_sandbox_lakehouse(spark, data_dir, registered=True)
    run_task(interrupted, "Load", "2023", "5", "5")

    run_task(interrupted, "Extract", "2023", "5", "7")
    run_task(interrupted, "Bronze")
    interrupted.silver.overwrite(interrupted.spec.passing(interrupted.bronze.read()))

    restarted = Lakehouse(spark, interrupted.settings)
    run_task(restarted, "Load", "2023", "5", "7")
    metrics = (
        F.count("*").alias("row_count"),
        F.sum("passenger_count").alias("passenger_sum"),
        *pickup_span(),
    )
    totals = {
        layer: df.agg(*metrics)
        for layer, df in _read_registered_layers(restarted).items()
    }
    return union_with_label(totals, "layer", "*")


def lakehouse_format_migration(
    spark: SparkSession, data_dir: str, table_format: str = "orc"
) -> DataFrame:
    """Load May and June, migrate to ``table_format``, add July to the copy, and summarise both lakehouses by month."""
    source_lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    *initial_files, july = open_landing_folder(spark, data_dir, *YELLOW_FILES).files()
    for file in initial_files:
        ingest_file(source_lake, file)
    store_monthly_means(source_lake)
    target_lake = migrate(source_lake, scratch_folder(spark, "lakehouse"), table_format)
    ingest_file(target_lake, july)
    store_monthly_means(target_lake)
    return _summarise_stored_months(source_lake).unionByName(
        _summarise_stored_months(target_lake)
    )


def lakehouse_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lakehouse with views, register it in an empty database from a new session, and query it by name."""
    original_lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    original_lake.bronze.overwrite(read_raw_trips(spark, data_dir))
    run_task(original_lake, "Silver")
    run_task(original_lake, "Gold", "2023", "5")

    new_lake = create_sandbox_lakehouse(
        spark.newSession(), data_dir, registered=True, root=original_lake.settings.root
    )
    new_lake.register()
    # Sessions share the catalog, so the result can be built in the caller's session.
    reopened_lake = Lakehouse(spark, new_lake.settings)
    tables = {
        name: reopened_lake.catalog_name(name)
        for name in ("taxi_bronze", "taxi_silver", "taxi_quarantine")
    }
    exprs = F.lit("rows").alias("label"), F.count("*").cast("double").alias("figure")
    counts = {
        name: spark.table(fqn).agg(*exprs)
        for name, fqn in tables.items()
        if spark.catalog.tableExists(fqn)
    }
    return union_with_label(counts, "object_name", "*").union(
        get_dashboard_series(reopened_lake).drop("measure")
    )


def _summarise_stored_months(lake: Lakehouse) -> DataFrame:
    layers = {
        "bronze": lake.spec.conform(lake.bronze.read()),
        "silver": lake.silver.read(),
        "quarantine": lake.quarantine.read(),
    }
    trips = union_with_label(layers, "layer", *pickup_month(), "pickup_datetime")
    return (
        union_by_name(
            [trips, lake.gold_table(MONTHLY_MEANS).read()], allow_missing=True
        )
        .groupBy(F.lit(lake.settings.table_format).alias("table_format"), *MONTH)
        .agg(
            *(
                F.count_if(F.col("layer") == layer).alias(f"{layer}_rows")
                for layer in layers
            ),
            F.max(F.when(F.col("layer") == "bronze", F.col("pickup_datetime"))).alias(
                "last_pickup"
            ),
            F.max("average_total_amount").alias("average_total_amount"),
        )
    )


def _read_registered_layers(lake: Lakehouse) -> dict[str, DataFrame]:
    """Read the three layers from the catalog with conformed columns. A missing quarantine table is read as empty."""
    silver = lake.spark.table(lake.silver.name)
    return {
        "bronze": lake.spec.conform(lake.spark.table(lake.bronze.name)),
        "silver": silver,
        "quarantine": (
            lake.spark.table(lake.quarantine.name)
            if lake.quarantine.exists()
            else silver.limit(0)
        ),
    }
