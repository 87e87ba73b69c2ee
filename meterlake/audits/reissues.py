"""Audits of reissued files and late-arriving trips: row and column corrections, and restated monthly averages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from meterlake.functions.clock import in_months
from meterlake.functions.numbers import finite_or_null, rounded_sql
from meterlake.functions.quoting import quoted_name, quote_string_literal
from meterlake.operators.keyed import diff_rows
from meterlake.operators.schemas import union_with_label
from meterlake.sources.dataset import JULY, JUNE, MAY, RAW_TRIPS, open_landing_folder
from meterlake.sources.landing import SOURCE_COLUMN
from meterlake.trips import MONTH, RAW_KEY, RAW_PICKUP, YELLOW_SPEC


def reissue_changes(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5
) -> DataFrame:
    """Diff the reissued May file against bronze, returning the raw rows added or removed in the given month."""
    bronze, reissued = (
        file.read()
        for file in open_landing_folder(spark, data_dir).open([RAW_TRIPS, MAY])
    )
    in_month = in_months(RAW_PICKUP, year, month)
    return diff_rows(bronze.where(in_month), reissued.where(in_month))


def reissue_corrections(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5
) -> DataFrame:
    """Report the columns corrected by the reissued May file, with the number of affected trips and the net change."""
    return summarize_column_corrections(
        reissue_changes(spark, data_dir, year, month), RAW_KEY
    )


def late_trip_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report previously published monthly averages affected by late-arriving trips in the June and July files."""
    files = open_landing_folder(spark, data_dir).open([RAW_TRIPS, JUNE, JULY])
    return compute_restatements(
        {file.name: YELLOW_SPEC.passing(file.read()) for file in files}
    )


def summarize_column_corrections(
    changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Summarize the output of ``diff_rows`` by column.

    A trip counts as corrected if its key has exactly one version whose row count decreased and one whose count
    increased; with more versions the pairing is ambiguous. ``filled_trips`` counts changes from null and
    ``cleared_trips`` counts changes to null. ``net_change`` sums the finite differences of a numeric column.
    """
    fields = [
        field
        for field in changes.schema
        if field.name not in (*key_cols, "old_count", "new_count")
    ]
    version = F.struct(*(quoted_name(field.name) for field in fields))
    is_removal = F.col("new_count") < F.col("old_count")
    corrections = (
        changes.groupBy(*key_cols)
        .agg(
            F.count("*").alias("versions"),
            F.max(F.when(is_removal, version)).alias("old"),
            F.max(F.when(~is_removal, version)).alias("new"),
        )
        .where("versions = 2 AND old IS NOT NULL AND new IS NOT NULL")
    )

    comparisons = []
    for field in fields:
        old = f"old.{quoted_name(field.name)}"
        new = f"new.{quoted_name(field.name)}"
        change = (
            f"double({new}) - {old}"
            if isinstance(field.dataType, NumericType)
            else "double(NULL)"
        )
        comparisons.append(
            f"{quote_string_literal(field.name)}, {old} <=> {new}, {old} IS NULL, {new} IS NULL, {change}"
        )
    stack_expr = f"stack({len(fields)}, {', '.join(comparisons)}) AS (column_name, same, was_null, is_null, change)"
    return (
        corrections.selectExpr(stack_expr)
        .where("NOT same")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("corrected_trips"),
            F.count_if("was_null").alias("filled_trips"),
            F.count_if("is_null").alias("cleared_trips"),
            F.sum(finite_or_null("change")).alias("net_change"),
        )
    )


def compute_restatements(trips_by_batch: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per batch of silver trips and month that already had trips in an earlier batch.

    Batches are applied in the order given. Averages are rounded to their published precision, and a month is
    ``restated`` if its rounded average changes.
    """
    arrival_order = F.array_position(F.lit(list(trips_by_batch)), F.col(SOURCE_COLUMN))
    running_window = Window.partitionBy(*MONTH).orderBy(arrival_order)
    return (
        union_with_label(trips_by_batch, SOURCE_COLUMN, *MONTH, "total_amount")
        .groupBy(SOURCE_COLUMN, *MONTH)
        .agg(
            F.count("*").alias("trips_added"),
            F.count("total_amount").alias("amounts"),
            F.sum("total_amount").alias("takings"),
        )
        .withColumn(
            "trips_before",
            F.sum("trips_added").over(running_window) - F.col("trips_added"),
        )
        .withColumn(
            "mean",
            F.try_divide(
                F.sum("takings").over(running_window),
                F.sum("amounts").over(running_window),
            ),
        )
        .withColumn("average_after", F.expr(rounded_sql("mean")))
        .withColumn("average_before", F.lag("average_after").over(running_window))
        .where("trips_before > 0")
        .select(
            SOURCE_COLUMN,
            *MONTH,
            "trips_before",
            "trips_added",
            "average_before",
            "average_after",
        )
        .withColumn("restated", F.expr("NOT average_before <=> average_after"))
    )
