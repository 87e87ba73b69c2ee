"""Build small tables from driver-side values, such as job parameters or report rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(rows: Iterable[Sequence], schema: StructType | str) -> Column:
    """Build a literal array of structs from rows of numeric, string and boolean values."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return F.from_json(
        F.lit(records_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from :func:`literal_rows`.

    Unlike ``createDataFrame``, this needs no Python workers on the executors, and the optimizer knows it is small.
    """
    return spark.range(1, numPartitions=1).select(F.inline(literal_rows(rows, schema)))
