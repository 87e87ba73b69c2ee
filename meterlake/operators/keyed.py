"""Deduplicate, merge and compare tables by key. All key comparisons are null-safe.

Spark sorts by a prefix of the first key column, so list the highest-cardinality key column first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.hashing import checksum
from meterlake.functions.quoting import quoted_name
from meterlake.operators.schemas import union_by_name


class RowMismatchError(RuntimeError):
    """Raised when a rewrite or copy does not preserve every row."""


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Return one row per key: the ``ranking`` columns of its highest-ranked row, and its row count as ``copies``.

    Rows are compared column by column; null ranks lowest and NaN highest. This uses an aggregate rather than a window,
    so duplicates of a hot key are partially aggregated before the shuffle.
    """
    deduplicated_df = df.groupBy(*keys).agg(
        F.max(F.struct(*ranking)).alias("_best"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*keys, "_best.*", "copies")


def merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, both unique by ``keys``, and record each key's outcome in ``merge_action``.

    The action is ``inserted``, ``updated`` or ``unchanged``. Other columns of ``target`` are kept, null where inserted.
    """
    other_cols = [
        column for column in target.columns if column not in (*keys, *value_cols)
    ]
    flagged_target = target.withColumn("_is_stored", F.lit(True)).alias("stored")
    flagged_source = source.select(
        *keys, *value_cols, F.lit(True).alias("_is_offered")
    ).alias("offered")

    def build_match_sql(columns: Sequence[str]) -> str:
        return " AND ".join(
            f"stored.{name} <=> offered.{name}" for name in map(quoted_name, columns)
        )

    merged_exprs = (
        f"if(_is_offered, offered.{name}, stored.{name}) AS {name}"
        for name in map(quoted_name, (*keys, *value_cols))
    )
    action_sql = f"""
        CASE WHEN _is_stored IS NULL THEN 'inserted'
             WHEN _is_offered AND NOT ({build_match_sql(value_cols)}) THEN 'updated'
             ELSE 'unchanged' END AS merge_action
    """
    return flagged_target.join(
        flagged_source, F.expr(build_match_sql(keys)), "full"
    ).selectExpr(*merged_exprs, *map(quoted_name, other_cols), action_sql)


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables, with ``old_count`` and ``new_count``.

    One aggregate over both sides replaces two ``exceptAll`` calls and combines duplicates before the shuffle.
    """
    combined_df = union_by_name(
        [
            old_df.withColumn("_is_new", F.lit(False)),
            new_df.withColumn("_is_new", F.lit(True)),
        ]
    )
    return (
        combined_df.groupBy(*map(quoted_name, old_df.columns))
        .agg(
            F.count_if(~F.col("_is_new")).alias("old_count"),
            F.count_if("_is_new").alias("new_count"),
        )
        .where(F.col("old_count") != F.col("new_count"))
    )


def require_same_rows(original: DataFrame, copy: DataFrame, description: str) -> None:
    """Raise unless both DataFrames have the same columns, row count and checksum. Neither is shuffled."""
    summaries = [
        df.agg(F.count("*"), checksum(*original.columns)) for df in (original, copy)
    ]
    if (
        original.dtypes != copy.dtypes
        or len(set(summaries[0].union(summaries[1]).collect())) > 1
    ):
        raise RowMismatchError(f"{description} would change its rows")
