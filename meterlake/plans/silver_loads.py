"""Plans that validate raw rows and write them to silver and quarantine."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.lakehouse import Lakehouse
from meterlake.lakehouse.silver import (
    append_batches,
    load_silver,
    publish_passing_files,
    replace_month,
)
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.operators.quality import Field, QualitySpec, Rule
from meterlake.operators.schemas import union_by_name
from meterlake.sources.dataset import (
    GREEN_MAY,
    JULY,
    JUNE,
    MAY,
    YELLOW_FILES,
    open_landing_folder,
    open_landing_file,
    read_raw_trips,
    read_table,
)
from meterlake.sources.landing import SOURCE_COLUMN, union_files
from meterlake.sources.scratch import materialize, scratch_folder
from meterlake.sources.tables import Table
from meterlake.trips import GREEN_SPEC, MONTH

LINEITEM_SPEC = QualitySpec(
    fields=(),
    rules=(
        Rule("invalid_discount", "l_discount <= 0"),
        Rule("invalid_tax", "l_tax <= 0"),
        Rule("null_shipdate", "l_shipdate IS NULL"),
    ),
    time_column="l_shipdate",
    year_column="ship_year",
    month_column="ship_month",
)


def build_loaded_lakehouse(
    spark: SparkSession, data_dir: str, registered: bool = False
) -> Lakehouse:
    """Create a sandbox lakehouse and run the silver job on ``raw_trips``."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered)
    load_silver(
        read_raw_trips(spark, data_dir), lake.spec, lake.silver, lake.quarantine
    )
    return lake


def silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and read the valid trips back from ``taxi_silver``."""
    return build_loaded_lakehouse(spark, data_dir, registered=True).silver.read()


def quarantine_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze, write invalid rows with all failure reasons to ``taxi_quarantine``, and read them back."""
    lake = create_sandbox_lakehouse(spark, data_dir, registered=True)
    invalid_df = lake.spec.failing(read_raw_trips(spark, data_dir))
    with lake.quarantine.overwriting_if_any(invalid_df) as invalid_count:
        if not invalid_count:
            return invalid_df.limit(0)
    return lake.quarantine.read()


def green_conform_lenient(
    spark: SparkSession, data_dir: str, spec: QualitySpec = GREEN_SPEC
) -> DataFrame:
    """Load the green fleet with its own column mapping, quarantining rows with values that cannot be cast."""
    return _split_and_read_back(
        open_landing_file(spark, data_dir, GREEN_MAY).read(), spec
    )


def lineitem_quality_split(
    spark: SparkSession,
    data_dir: str,
    spec: QualitySpec = LINEITEM_SPEC,
    price_column: str = "l_extendedprice",
) -> DataFrame:
    """Run the silver job on line items; return the row count and average price by month and failure reasons.

    Line items have their own quality rules. They are not sorted by time, so they are rebalanced by month before
    writing. Columns that the spec does not conform are passed through unchanged.
    """
    line_items = read_table(spark, data_dir, "lineitem")
    passthrough_fields = (
        Field(name, name)
        for name in line_items.columns
        if name not in spec.source_columns
    )
    year = F.year(spec.time_column).alias(spec.year_column)
    month = F.month(spec.time_column).alias(spec.month_column)
    return (
        _split_and_read_back(
            line_items,
            replace(spec, fields=(*spec.fields, *passthrough_fields)),
            rebalance=True,
        )
        .groupBy(year, month, "dq_failures", "dq_status")
        .agg(
            F.count("*").alias("row_count"), F.avg(price_column).alias("average_price")
        )
    )


def silver_append_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append June and July to a loaded silver table, redeliver July, and report monthly row counts before and after."""
    lake = build_loaded_lakehouse(spark, data_dir)
    initial_counts = materialize(
        lake.silver.read().groupBy(*MONTH).agg(F.count("*").alias("rows_before"))
    )
    files = open_landing_folder(spark, data_dir, JUNE, JULY).files()
    for delivered_files in (files, files[-1:]):
        append_batches(
            {file.name: file.read() for file in delivered_files},
            lake.spec,
            lake.silver,
            lake.quarantine,
        )
    added_counts = (
        lake.spec.passing(union_files(files))
        .groupBy(*MONTH)
        .agg(F.count("*").alias("rows_added"))
    )
    return (
        lake.silver.read()
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("rows_after"),
            F.avg("total_amount").alias("average_total_amount"),
        )
        .join(initial_counts, list(MONTH), "left")
        .join(added_counts, list(MONTH), "left")
        .fillna({"rows_before": 0, "rows_added": 0})
        .select(
            *MONTH, "rows_before", "rows_added", "rows_after", "average_total_amount"
        )
    )


def silver_month_replace(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5
) -> DataFrame:
    """Overwrite one monthly partition of silver from the republished May file, and read the full table back."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    lake.silver.overwrite(lake.spec.passing(read_raw_trips(spark, data_dir)))
    replace_month(
        open_landing_file(spark, data_dir, MAY).read(),
        lake.spec,
        lake.silver,
        year,
        month,
    )
    return lake.silver.read()


def quality_gate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only files with at most 10% invalid rows; report each file's silver and quarantine row counts."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    files = open_landing_folder(spark, data_dir, *YELLOW_FILES).files()
    audit_table = lake.audit_table("quality_verdicts")
    publish_passing_files(files, lake.spec, lake.silver, lake.quarantine, audit_table)
    report = audit_table.read().drop("failed_rows")
    for table, metric in (
        (lake.silver, "silver_rows"),
        (lake.quarantine, "quarantine_rows"),
    ):
        counts = (
            table.read_or_empty(f"{SOURCE_COLUMN} string")
            .groupBy(SOURCE_COLUMN)
            .agg(F.count("*").alias(metric))
        )
        report = report.join(counts, SOURCE_COLUMN, "left").fillna({metric: 0})
    return report


def _split_and_read_back(
    raw_df: DataFrame, spec: QualitySpec, rebalance: bool = False
) -> DataFrame:
    """Write valid and invalid rows to two new tables, and return their union with failure reasons and status."""
    spark = raw_df.sparkSession
    folder = scratch_folder(spark, "split")
    silver = Table(
        spark, f"{folder}/silver", spec.partition_columns, rebalance=rebalance
    )
    quarantine = Table(spark, f"{folder}/quarantine", keep_replaced=True)
    counts = load_silver(raw_df, spec, silver, quarantine)
    valid_df = (
        silver.read()
        .drop(*spec.partition_columns)
        .selectExpr("*", "'' AS dq_failures", "'PASS' AS dq_status")
    )
    return union_by_name([valid_df, quarantine.read()]) if counts.failed else valid_df
