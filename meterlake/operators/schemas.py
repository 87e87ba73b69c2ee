"""Align tables to one schema, handling drift in column names, column order and numeric types."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from meterlake.functions.quoting import quoted_name

_INTEGRAL_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())
_FLOATING_POINT_TYPES = (FloatType(), DoubleType())


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target schema."""


def normal_name(name: str) -> str:
    """Normalize a column name by lowercasing it and replacing spaces with underscores."""
    return name.lower().replace(" ", "_")


def find_name_collisions(names: Iterable[str]) -> list[str]:
    """Return the normalized names that more than one of ``names`` maps to."""
    return sorted(
        name for name, count in Counter(map(normal_name, names)).items() if count > 1
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalize every column name, raising if any names would collide."""
    if collisions := find_name_collisions(df.columns):
        raise SchemaMismatchError(
            f"column names collide once normalised: {', '.join(collisions)}"
        )
    return df.toDF(*map(normal_name, df.columns))


def widest_type(types: Iterable[DataType]) -> DataType | None:
    """Return the common type that all ``types`` widen to, or ``None`` if they differ in more than numeric width."""
    distinct_types = set(types)
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if distinct_types <= set(_INTEGRAL_TYPES):
        return max(distinct_types, key=_INTEGRAL_TYPES.index)
    if distinct_types <= {*_INTEGRAL_TYPES, *_FLOATING_POINT_TYPES}:
        return DoubleType()
    return None


def union_by_name(dfs: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; numeric types are widened and the first DataFrame sets the column order.

    A column missing from any input raises an error, or is filled with nulls if ``allow_missing`` is set. Inputs are
    unioned as a balanced tree, so that Spark does not re-analyse a growing plan once per DataFrame.
    """
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("there is nothing to unite")
    middle = len(dfs) // 2
    left = union_by_name(dfs[:middle], allow_missing)
    right = union_by_name(dfs[middle:], allow_missing)
    if not allow_missing and (
        mismatched_cols := set(left.columns) ^ set(right.columns)
    ):
        raise SchemaMismatchError(
            f"some inputs lack these columns: {', '.join(sorted(mismatched_cols))}"
        )
    return left.unionByName(right, allowMissingColumns=allow_missing)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str, *columns: Column | str
) -> DataFrame:
    """Union the same ``columns`` of several DataFrames, with each input's name in a leading ``label_col`` column."""
    return union_by_name(
        [
            df.select(F.lit(name).alias(label_col), *columns)
            for name, df in dfs_by_name.items()
        ]
    )


def widen_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast ``df`` to match ``schema``, raising on missing or extra columns and on narrowing casts."""
    actual_types = {field.name: field.dataType for field in df.schema}
    if mismatched_cols := set(actual_types) ^ set(schema.names):
        raise SchemaMismatchError(
            f"columns are missing or unexpected: {', '.join(sorted(mismatched_cols))}"
        )
    if incompatible_cols := [
        f.name
        for f in schema
        if widest_type([actual_types[f.name], f.dataType]) != f.dataType
    ]:
        raise SchemaMismatchError(
            f"columns do not fit their stored type: {', '.join(incompatible_cols)}"
        )
    return df.selectExpr(
        *(
            f"CAST({quoted_name(f.name)} AS {f.dataType.simpleString()}) AS {quoted_name(f.name)}"
            for f in schema
        )
    )


def require_same_columns(
    existing_schema: StructType, incoming_schema: StructType
) -> None:
    """Raise unless both schemas have the same column names and types, in any order."""
    expected, actual = (
        {f"{f.name} {f.dataType.simpleString()}" for f in schema}
        for schema in (existing_schema, incoming_schema)
    )
    if expected != actual:
        raise SchemaMismatchError(
            f"the table has {sorted(expected - actual)} where the new rows have {sorted(actual - expected)}"
        )
