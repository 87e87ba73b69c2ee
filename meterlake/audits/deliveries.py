"""Audits of landing files: schema drift, out-of-month records, and overlap between files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import month_number
from meterlake.functions.hashing import merge_bucket, row_hash
from meterlake.functions.quoting import quoted_name
from meterlake.operators.quality import QualitySpec, fails_any_rule
from meterlake.operators.schemas import normal_name, union_by_name, widest_type
from meterlake.sources.dataset import (
    GREEN_MAY,
    RAW_TRIPS,
    YELLOW_FILES,
    open_landing_folder,
)
from meterlake.sources.landing import SOURCE_COLUMN, LandingFile
from meterlake.sources.literals import literal_rows, literal_table
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.tables import Table
from meterlake.trips import RAW_DROPOFF, RAW_KEY, RAW_PICKUP, ROUTE, YELLOW_SPEC

# 2^16 registers: about 32 KB per sketch and a standard error of 0.4%.
SKETCH_PRECISION = 16

_DRIFT_SCHEMA = "column_name string, raw_name string, column_position int, data_type string, widest_type string"


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's raw name, position, type and null count across the landing files."""
    return detect_schema_drift(
        open_landing_folder(spark, data_dir, *YELLOW_FILES, GREEN_MAY).files()
    )


def stray_pickup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows in each monthly file belong to other months, and how many of those reach silver."""
    return count_pickups_by_month_offset(
        open_landing_folder(spark, data_dir, *YELLOW_FILES).files(), YELLOW_SPEC
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trips per landing file and overall from persisted sketches."""
    sketches = Table(spark, scratch_folder(spark, "trip-sketches"))
    sketches.overwrite(
        build_trip_sketches(
            open_landing_folder(spark, data_dir, RAW_TRIPS, *YELLOW_FILES).files()
        )
    )
    return estimate_distinct_trips(sketches.read())


def detect_schema_drift(files: Sequence[LandingFile]) -> DataFrame:
    """Return one row per file and column, covering every column found in any file.

    Null counts take one scan; everything else comes from the file footers.
    """
    types_by_name: dict[str, list] = {}
    for file in files:
        for field in file.schema:
            types_by_name.setdefault(normal_name(field.name), []).append(field.dataType)
    widest = {name: widest_type(types) for name, types in types_by_name.items()}

    def profile_file(file: LandingFile) -> DataFrame:
        fields = {
            normal_name(field.name): (
                field.name,
                position,
                field.dataType.simpleString(),
            )
            for position, field in enumerate(file.schema, start=1)
        }
        rows = [
            (name, *fields.get(name, (None,) * 3), dtype and dtype.simpleString())
            for name, dtype in widest.items()
        ]
        null_counts = F.expr(
            f"array({', '.join(f'count_if({quoted_name(name)} IS NULL)' for name in fields)})"
        )
        return (
            file.read()
            .agg(null_counts.alias("nulls"))
            .select(
                F.lit(file.name).alias(SOURCE_COLUMN),
                "nulls",
                F.inline(literal_rows(rows, _DRIFT_SCHEMA)),
            )
        )

    null_count = F.get("nulls", F.col("column_position") - 1).alias("null_count")
    return union_by_name([profile_file(file) for file in files]).select(
        SOURCE_COLUMN,
        "column_name",
        "raw_name",
        "column_position",
        "data_type",
        null_count,
        "widest_type",
    )


def count_pickups_by_month_offset(
    files: Sequence[LandingFile], spec: QualitySpec
) -> DataFrame:
    """Count rows per file and ``month_offset``, the pickup month minus the month in the file name."""

    def compute_offsets(file: LandingFile) -> DataFrame:
        year, month = file.year_and_month()
        return spec.conform(file.read()).select(
            F.lit(file.name).alias(SOURCE_COLUMN),
            (month_number("pickup_datetime") - (year * 12 + month - 1)).alias(
                "month_offset"
            ),
            (~fails_any_rule(spec.rules)).alias("valid"),
        )

    return (
        union_by_name([compute_offsets(file) for file in files])
        .groupBy(SOURCE_COLUMN, "month_offset")
        .agg(F.count("*").alias("row_count"), F.count_if("valid").alias("valid_rows"))
        .withColumn(
            "file_share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy(SOURCE_COLUMN)),
        )
    )


def build_trip_sketches(files: Sequence[LandingFile]) -> DataFrame:
    """Return each file's ``row_count`` and a HyperLogLog ``sketch`` of its trip keys (null for an empty file).

    Ids are cast to bigint before hashing, so a trip has the same hash in files that use different integer types.
    """
    key_exprs = [
        RAW_PICKUP,
        RAW_DROPOFF,
        *(f"bigint({column}) AS {column}" for column in ("vendorid", *ROUTE)),
    ]
    keys = union_by_name(
        [
            file.read_with_source().selectExpr(SOURCE_COLUMN, *key_exprs)
            for file in files
        ]
    )
    zero_counts = literal_table(
        keys.sparkSession,
        [(file.name, 0) for file in files],
        "source_table string, rows bigint",
    )
    return (
        keys.select(SOURCE_COLUMN, merge_bucket(), row_hash(*RAW_KEY).alias("trip"))
        .groupBy(SOURCE_COLUMN, "merging_task")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("trip", SKETCH_PRECISION).alias("part"),
        )
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            F.when(F.sum("rows") > 0, F.hll_union_agg("part")).alias("sketch"),
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Return row counts and distinct trip estimates per sketch and overall (``'all'``), without rescanning trips."""
    return (
        sketches.withColumn(
            SOURCE_COLUMN, F.explode(F.array(SOURCE_COLUMN, F.lit("all")))
        )
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_trips"),
        )
    )
