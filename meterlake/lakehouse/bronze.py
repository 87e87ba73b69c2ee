"""Bronze layer: all landed rows in one raw table, with normalized column names and no cleaning. Loads never shuffle."""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions.quoting import quoted_name
from meterlake.operators.schemas import (
    find_name_collisions,
    normal_name,
    union_by_name,
    widen_to_schema,
)
from meterlake.sources.landing import (
    SOURCE_COLUMN,
    LandingFile,
    LandingFolder,
    union_files,
)
from meterlake.sources.literals import literal_table
from meterlake.sources.tables import Append, Table, append_all
from meterlake.trips import BRONZE_SCHEMA

log = logging.getLogger(__name__)


class SchemaCheckResult(NamedTuple):
    """Result of checking a file for the expected columns. Column lists are sorted and comma-separated."""

    source_table: str
    accepted: bool
    missing_columns: str
    extra_columns: str
    colliding_columns: str


_CHECK_RESULT_SCHEMA = """
    source_table string, accepted boolean, missing_columns string, extra_columns string, colliding_columns string
"""


def load_bronze(
    landing: LandingFolder,
    bronze: Table,
    with_source: bool = False,
    allow_missing: bool = False,
) -> int:
    """Overwrite bronze and its schema with the union of all landing files, and return the number of rows written.

    Nothing is written if the folder is empty, column names collide, or a file lacks a column that another has; with
    ``allow_missing``, missing columns are null-filled instead. Existing columns keep their order, followed by new ones.
    ``with_source`` adds each row's source file name as the last column, ``source_table``.
    """
    load_id = landing.fingerprint()
    files = landing.files()
    raw_df = union_files(files, with_source, allow_missing)
    existing_columns = (bronze.schema() or StructType()).names
    ordered_columns = [
        name
        for name in dict.fromkeys([*existing_columns, *raw_df.columns])
        if name in raw_df.columns
    ]
    ordered_columns.sort(key=lambda name: name == SOURCE_COLUMN)
    rows_written = bronze.overwrite(
        raw_df.selectExpr(*map(quoted_name, ordered_columns)), replace_schema=True
    )
    bronze.record_load(load_id, rows_written, files=[file.name for file in files])
    return rows_written


def is_current(landing: LandingFolder, bronze: Table) -> bool:
    """Return whether a completed :func:`load_bronze` loaded exactly the files currently in the landing folder."""
    bronze.recover()
    return [load_record["load_id"] for load_record in bronze.loads()] == [
        landing.fingerprint()
    ]


def load_new_files(
    landing: LandingFolder, bronze: Table, schema_ddl: str = BRONZE_SCHEMA
) -> dict[str, int]:
    """Append landing files that are not in bronze's load records, and return the number of rows added per file.

    Existing rows are never rewritten, so every file is widened to the same ``schema_ddl``. Each run that loads a file
    gets a sequence number, stored in the load records as ``loaded_in_run``.
    """
    loaded_files = bronze.loaded_files()
    run_number = 1 + max(
        (load_record.get("loaded_in_run", 0) for load_record in bronze.loads()),
        default=0,
    )
    appends = [
        Append(
            bronze,
            to_bronze_rows(file, schema_ddl),
            file.name,
            {"files": [file.name], "loaded_in_run": run_number},
        )
        for file in landing.open(
            name for name in landing.names() if name not in loaded_files
        )
    ]
    return {
        append.load_id: row_count
        for append, row_count in zip(appends, append_all(appends))
    }


def to_bronze_rows(file: LandingFile, schema_ddl: str) -> DataFrame:
    """Read a file, widen it to ``schema_ddl``, and add its name as ``source_table``."""
    return widen_to_schema(file.read(), StructType.fromDDL(schema_ddl)).withColumn(
        SOURCE_COLUMN, F.lit(file.name)
    )


def check_schema(
    file: LandingFile, expected_names: Collection[str]
) -> SchemaCheckResult:
    """Check that a file has exactly the expected normalized column names, each once. Order and types are ignored."""
    actual = set(map(normal_name, file.schema.names))
    expected = set(map(normal_name, expected_names))
    violations = [
        sorted(expected - actual),
        sorted(actual - expected),
        find_name_collisions(file.schema.names),
    ]
    return SchemaCheckResult(
        file.name, not any(violations), *(",".join(names) for names in violations)
    )


def load_conforming_files(
    files: Sequence[LandingFile],
    expected_schema: StructType,
    bronze: Table,
    results_table: Table,
) -> int:
    """Overwrite bronze with the files that match ``expected_schema``, skipping the rest instead of failing the load.

    The check reads only Parquet footers. Each file's result and any rejection reasons are written to ``results_table``.
    """
    check_results = [check_schema(file, expected_schema.names) for file in files]
    for result in check_results:
        if not result.accepted:
            log.warning("refused %s", result)
    results_table.overwrite(
        literal_table(bronze.spark, check_results, _CHECK_RESULT_SCHEMA)
    )
    empty_df = (
        literal_table(bronze.spark, [], expected_schema)
        .limit(0)
        .withColumn(SOURCE_COLUMN, F.lit(""))
    )
    accepted_dfs = [
        file.read_with_source()
        for file, result in zip(files, check_results)
        if result.accepted
    ]
    return bronze.overwrite(
        union_by_name([empty_df, *accepted_dfs]), replace_schema=True
    )
