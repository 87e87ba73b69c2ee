"""Read landing files with schema drift in column names, order and types.

A landing file is either a single Parquet file or a Spark-style directory of part files, named the same way.
"""

import hashlib
import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from meterlake.functions.hashing import checksum, checksum_of_hashes, row_hash
from meterlake.functions.quoting import quoted_glob
from meterlake.operators.schemas import (
    SchemaMismatchError,
    find_name_collisions,
    normalize_names,
    union_by_name,
)
from meterlake.session import run_concurrently
from meterlake.sources.storage import FileEntry, Storage, is_hidden

SUFFIX = ".parquet"
SOURCE_COLUMN = "source_table"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingFile:
    """A source file and its original schema. ``name`` excludes the file extension."""

    spark: SparkSession
    name: str
    paths: tuple[str, ...]
    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows, normalizing column names and preserving source types."""
        return _scan([self])

    def read_with_source(self) -> DataFrame:
        """Return :meth:`read` with an added column holding the source file name."""
        return self.read().withColumn(SOURCE_COLUMN, F.lit(self.name))

    def issue(self) -> str:
        """Return a fingerprint of the schema and data, to distinguish a corrected file from a duplicate delivery."""
        df = self.read()
        return _compute_fingerprint(
            df, df.agg(F.count("*"), checksum(*df.columns)).first()
        )

    def observed(self) -> "ObservedFile":
        """Return a single-use view of this file that computes :meth:`issue` while all its rows are written."""
        return ObservedFile(
            self.spark, self.name, self.paths, self.schema, Observation()
        )

    def year_and_month(self) -> tuple[int, int]:
        """Parse the reporting year and month from the end of the file name."""
        if not (match := re.search(r"_(\d{4})[-_](\d{2})$", self.name)):
            raise ValueError(f"{self.name} does not end in a year and a month")
        return int(match[1]), int(match[2])

    def row_count(self) -> DataFrame:
        """Return the file name and row count as one row. Reads no columns, so it tolerates column name collisions."""
        no_columns_df = self.spark.read.schema(StructType()).parquet(
            *map(quoted_glob, self.paths)
        )
        return no_columns_df.agg(
            F.lit(self.name).alias(SOURCE_COLUMN), F.count("*").alias("row_count")
        )


@dataclass(frozen=True)
class ObservedFile(LandingFile):
    """A landing file that is read exactly once and fingerprinted from observed metrics, avoiding a second scan."""

    content: Observation

    def read(self) -> DataFrame:
        """Read all rows with an observation that collects the row count and checksum."""
        df = super().read()
        metrics = F.count("*").alias("rows"), checksum_of_hashes(
            F.col("_row hash")
        ).alias("checksum")
        # Normalized names never contain spaces, so this column cannot collide with a source column.
        return (
            df.withColumn("_row hash", row_hash(*df.columns))
            .observe(self.content, *metrics)
            .drop("_row hash")
        )

    def issue(self) -> str:
        """Return the same fingerprint as :meth:`LandingFile.issue`. Blocks until the :meth:`read` result is written."""
        metrics = self.content.get
        return _compute_fingerprint(
            super().read(), (metrics["rows"], metrics["checksum"])
        )


@dataclass(frozen=True)
class LandingFolder:
    """A directory of landing files, listed non-recursively and filtered by the glob ``patterns``."""

    spark: SparkSession
    path: str
    patterns: tuple[str, ...] = ("*",)

    def names(self) -> list[str]:
        """Return the sorted file names without their extension."""
        return [entry.name.removesuffix(SUFFIX) for entry in self._entries()]

    def fingerprint(self) -> str:
        """Return a hash of the directory listing that changes when a file is added, removed or replaced."""
        listing = [
            (entry.name, entry.size, entry.modified) for entry in self._entries()
        ]
        return hashlib.sha256(json.dumps(listing).encode()).hexdigest()

    def files(self) -> list[LandingFile]:
        """Return all matching files with their schemas. Raise ``FileNotFoundError`` if there are none."""
        if not (names := self.names()):
            raise FileNotFoundError(f"{self.path} holds no Parquet file")
        return self.open(names)

    def open(self, names: Iterable[str]) -> list[LandingFile]:
        """Return the named files with their schemas."""
        return open_files(
            self.spark, {name: [f"{self.path}/{name}{SUFFIX}"] for name in names}
        )

    def _entries(self) -> list[FileEntry]:
        entries = Storage(self.spark).entries(self.path, hidden=True)
        matched = [
            e
            for e in entries
            if any(fnmatchcase(e.name, pattern + SUFFIX) for pattern in self.patterns)
        ]
        if hidden_names := [entry.name for entry in matched if is_hidden(entry.name)]:
            log.warning(
                "not loading %s: Spark hides names that start with _ or a dot",
                ", ".join(hidden_names),
            )
        return [entry for entry in matched if not is_hidden(entry.name)]


def open_files(
    spark: SparkSession, paths_by_name: dict[str, list[str]]
) -> list[LandingFile]:
    """Open landing files concurrently, reading their schemas from the Parquet footers."""

    def open_file(name: str) -> LandingFile:
        paths = tuple(paths_by_name[name])
        return LandingFile(spark, name, paths, _read_source_schema(spark, paths[0]))

    return run_concurrently(spark, open_file, paths_by_name)


def union_files(
    files: Sequence[LandingFile], with_source: bool = False, allow_missing: bool = False
) -> DataFrame:
    """Union ``files`` by normalized column name, widening numeric types.

    Unless ``with_source`` is set, files with the same schema share one scan, so the query plan grows with the number
    of distinct schemas rather than the number of files.
    """
    if with_source:
        return union_by_name([file.read_with_source() for file in files], allow_missing)
    files_by_schema = defaultdict(list)
    for file in files:
        files_by_schema[file.schema.json()].append(file)
    return union_by_name(
        [_scan(group) for group in files_by_schema.values()], allow_missing
    )


def _scan(files: Sequence[LandingFile]) -> DataFrame:
    first = files[0]
    if collisions := find_name_collisions(first.schema.names):
        raise SchemaMismatchError(
            f"column names of {first.name} collide once normalised: {', '.join(collisions)}"
        )
    paths = [quoted_glob(path) for file in files for path in file.paths]
    return normalize_names(first.spark.read.schema(first.schema).parquet(*paths))


def _compute_fingerprint(df: DataFrame, metrics: Sequence) -> str:
    return hashlib.sha256(json.dumps([df.dtypes, metrics]).encode()).hexdigest()


def _read_source_schema(spark: SparkSession, path: str) -> StructType:
    """Read the file's schema, falling back to untyped column names if it has duplicates.

    Spark cannot read a file with duplicate column names, but validation still needs the names to reject it.
    """
    try:
        return spark.read.parquet(quoted_glob(path)).schema
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return StructType(
            [
                StructField(name, NullType())
                for name in Storage(spark).parquet_column_names(path)
            ]
        )
