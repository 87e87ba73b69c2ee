"""Exact per-column statistics for any table with a flat schema."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from meterlake.functions.quoting import quoted_name
from meterlake.operators.schemas import union_by_name
from meterlake.sources.literals import literal_table

# Each value goes into the value column whose type represents it losslessly.
_VALUE_COLUMN_TYPES = {
    "whole": "BIGINT",
    "fraction": "DOUBLE",
    "time": "TIMESTAMP_NTZ",
    "text": "STRING",
    "other": "STRING",
}


def value_counts(df: DataFrame) -> DataFrame:
    """Return one row per column ``position`` and distinct value, including null, with its count as ``copies``.

    The value is in one of the columns ``whole``, ``fraction``, ``time``, ``text`` and ``other``. Columns of one type
    are unpivoted and counted together, so every column is read once and only narrow, partially aggregated rows are
    shuffled. One ``count(DISTINCT)`` per column would widen every row instead.
    """
    positions_by_type = defaultdict(list)
    for position, field in enumerate(df.schema):
        positions_by_type[field.dataType].append(position)

    def count_values(data_type: DataType, positions: list[int]) -> DataFrame:
        columns_sql = ", ".join(
            quoted_name(df.columns[position]) for position in positions
        )
        value_cols = _get_value_columns(data_type)
        value_exprs = (
            f"CAST({'value' if name in value_cols else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in _VALUE_COLUMN_TYPES.items()
        )
        return (
            df.selectExpr(f"posexplode(array({columns_sql})) AS (index, value)")
            .groupBy("index", "value")
            .count()
            .selectExpr(
                f"array({', '.join(map(str, positions))})[index] AS position",
                *value_exprs,
                "count AS copies",
            )
        )

    return union_by_name(
        [
            count_values(data_type, positions)
            for data_type, positions in positions_by_type.items()
        ]
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, numeric or time range, and max string length.

    ``0.0`` and ``-0.0`` count as one value, as do all NaNs. Ranges exclude NaN. An empty table still lists its columns.
    """
    is_null = " AND ".join(f"{name} IS NULL" for name in _VALUE_COLUMN_TYPES)
    numeric_value = F.expr("coalesce(double(whole), nanvl(fraction, NULL))")
    zero_counts = [(position, 0) for position in range(len(df.columns))]
    zero_counts_df = literal_table(
        df.sparkSession, zero_counts, "position int, copies bigint"
    )
    return (
        value_counts(df)
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr(f"sum(if({is_null}, copies, 0))").alias("null_count"),
            F.expr(f"count_if(NOT ({is_null}))").alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.max(F.length("text")).alias("max_length"),
        )
        .select(
            F.lit(df.columns)[F.col("position")].alias("column_name"),
            F.expr("* EXCEPT (position)"),
        )
    )


def _get_value_columns(data_type: DataType) -> tuple[str, ...]:
    match data_type:
        case IntegralType():
            return ("whole",)
        case DecimalType():
            return ("fraction", "other")
        case FractionalType():
            return ("fraction",)
        case TimestampNTZType() | TimestampType() | DateType():
            return ("time",)
        case StringType():
            return ("text",)
    return ("other",)
