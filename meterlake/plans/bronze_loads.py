"""Plans that land monthly files and load them into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.lakehouse.bronze import (
    load_bronze,
    load_conforming_files,
    load_new_files,
)
from meterlake.lakehouse.extract import land_months
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.operators.schemas import union_by_name, union_with_label
from meterlake.sources.dataset import (
    GREEN_MAY,
    JUNE,
    MAY,
    YELLOW_FILES,
    open_landing_folder,
    read_raw_trips,
)
from meterlake.sources.landing import SOURCE_COLUMN, SUFFIX, union_files
from meterlake.sources.literals import literal_table
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.versions import VersionedTable
from meterlake.trips import RAW_PICKUP, pickup_month, pickup_span


def landing_month_range(
    spark: SparkSession,
    data_dir: str,
    source: str = "yellow_tripdata",
    year: int = 2023,
    first_month: int = 4,
    last_month: int = 6,
) -> DataFrame:
    """Land a range of months in a folder that already contains the yellow May file and report each month's status."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    land_months(lake, 2023, 5, 5)
    results = land_months(lake, year, first_month, last_month, source)
    status_rows = [(result.month, result.name, result.status) for result in results]
    status_df = literal_table(
        spark, status_rows, "file_month int, source_table string, status string"
    )
    row_counts = union_by_name([file.row_count() for file in lake.landing.files()])
    file_name = F.concat(SOURCE_COLUMN, F.lit(SUFFIX)).alias("file_name")
    return status_df.join(row_counts, SOURCE_COLUMN, "left").select(
        "file_month", file_name, "status", "row_count"
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow files into ``taxi_bronze``, handling drift in column names, order and types, and read it back."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    load_bronze(open_landing_folder(spark, data_dir, *YELLOW_FILES), lake.bronze)
    return lake.bronze.read()


def bronze_schema_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze from one fleet, reload it with the merged schema of both fleets, and read it from the catalog."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    load_bronze(
        open_landing_folder(spark, data_dir, MAY), lake.bronze, with_source=True
    )
    load_bronze(
        open_landing_folder(spark, data_dir, MAY, GREEN_MAY),
        lake.bronze,
        with_source=True,
        allow_missing=True,
    )
    return spark.table(lake.bronze.name)


def landing_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files whose columns match the bronze schema; report each file's validation result and row counts."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    landing = open_landing_folder(spark, data_dir, *YELLOW_FILES, GREEN_MAY)
    audit_table = lake.audit_table("schema_verdicts")
    files = landing.files()
    load_conforming_files(
        files, read_raw_trips(spark, data_dir).schema, lake.bronze, audit_table
    )
    loaded_counts = (
        lake.bronze.read().groupBy(SOURCE_COLUMN).agg(F.count("*").alias("rows_loaded"))
    )
    return (
        audit_table.read()
        .drop("colliding_columns")
        .join(union_by_name([file.row_count() for file in files]), SOURCE_COLUMN)
        .join(loaded_counts, SOURCE_COLUMN, "left")
        .fillna({"rows_loaded": 0})
    )


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental bronze loads, the last with no new files, and summarise the stored rows per file."""
    bronze = create_sandbox_lakehouse(spark, data_dir).bronze
    for file_names in ((MAY, JUNE), YELLOW_FILES, YELLOW_FILES):
        load_new_files(open_landing_folder(spark, data_dir, *file_names), bronze)
    load_records = [
        (record["load_id"], record["loaded_in_run"]) for record in bronze.loads()
    ]
    file_stats = (
        bronze.read()
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            *pickup_span(RAW_PICKUP),
            F.sum("trip_distance").alias("distance_sum")
        )
    )
    loads_df = literal_table(
        spark, load_records, "source_table string, loaded_in_run int"
    )
    return loads_df.join(file_stats, SOURCE_COLUMN, "left").fillna({"row_count": 0})


def bronze_version_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a versioned bronze table, roll it back, and summarise every version by month."""
    bronze = VersionedTable(spark, scratch_folder(spark, "bronze"))
    initial_version = bronze.write(read_raw_trips(spark, data_dir))
    bronze.write(
        union_files(open_landing_folder(spark, data_dir, *YELLOW_FILES).files())
    )
    bronze.restore(initial_version.number)
    snapshots = [
        bronze.read(version.number).select(
            F.lit(version.number).alias("table_version"), RAW_PICKUP, "total_amount"
        )
        for version in bronze.history()
    ]
    return (
        union_by_name(snapshots)
        .groupBy("table_version", *pickup_month(RAW_PICKUP))
        .agg(
            F.count("*").alias("row_count"),
            F.max("total_amount").alias("max_total_amount"),
        )
    )


def bronze_version_expiry(
    spark: SparkSession, data_dir: str, keep: int = 2
) -> DataFrame:
    """Create five bronze versions, including a rollback, expire all but the latest ``keep``, and summarise each."""
    bronze = VersionedTable(spark, scratch_folder(spark, "bronze"))
    files = open_landing_folder(spark, data_dir, *YELLOW_FILES).files()
    initial_version = bronze.write(read_raw_trips(spark, data_dir))
    bronze.write(union_files(files[:1]))
    bronze.write(union_files(files[:2]))
    bronze.restore(initial_version.number)
    bronze.write(union_files(files))
    bronze.expire(keep)

    first_readable = bronze.first_readable()
    history = [
        (version.number, version.rows_written, version.number >= first_readable)
        for version in bronze.history()
    ]
    metrics = F.count("*").alias("row_count"), *pickup_span(RAW_PICKUP)
    retained_stats = {
        number: bronze.read(number).agg(*metrics)
        for number, _, readable in history
        if readable
    }
    history_df = literal_table(
        spark, history, "table_version int, rows_written bigint, readable boolean"
    )
    return history_df.join(
        union_with_label(retained_stats, "table_version", "*"), "table_version", "left"
    )
