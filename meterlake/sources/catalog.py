"""Register and unregister external tables in the Spark catalog."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterlake.functions.quoting import quoted_name, quote_string_literal
from meterlake.sources.storage import Storage


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
    file_format: str,
) -> None:
    """Register ``path`` as an external table if needed, and sync its catalog metadata.

    Raise ``ValueError`` if ``name`` refers to other data, to avoid replacing that table or silently querying it.
    """
    is_registered = spark.catalog.tableExists(name)
    if is_registered:
        _require_external_table_at(spark, name, path)
        if _catalog_columns(spark.table(name).schema, partition_by) != _catalog_columns(
            schema, partition_by
        ):
            spark.sql(f"DROP TABLE {name}")
            is_registered = False
    if not is_registered:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted_name, partition_by))})"
            if partition_by
            else ""
        )
        storage_clause = f"USING {quoted_name(file_format)} {partition_clause} LOCATION {quote_string_literal(path)}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) {storage_clause}"
        )
    if partition_by:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    else:
        spark.catalog.refreshTable(name)


def unregister_table(spark: SparkSession, name: str, path: str) -> None:
    """Drop the external table at ``path``, keeping its files. Raise ``ValueError`` if ``name`` refers to other data."""
    if spark.catalog.tableExists(name):
        _require_external_table_at(spark, name, path)
        spark.sql(f"DROP TABLE {name}")


def _catalog_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[tuple[str, str]]:
    """Return column names and types in catalog order, with partition columns last."""
    names = [name for name in schema.names if name not in partition_by]
    names += [name for name in partition_by if name in schema.names]
    return [(name, schema[name].dataType.simpleString()) for name in names]


def _require_external_table_at(spark: SparkSession, name: str, path: str) -> None:
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    location = metadata.get("Location", "")
    storage = Storage(spark)
    location_variants = {location, unquote(location)}
    if metadata.get("Type") != "EXTERNAL" or storage.qualified(path) not in map(
        storage.qualified, location_variants
    ):
        raise ValueError(
            f"{name} is already registered, and not as the external table at {path}"
        )
