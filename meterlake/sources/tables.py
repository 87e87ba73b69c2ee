"""File-based tables with idempotent writes: retrying after a failure never loses or duplicates rows.

A plain Spark overwrite can be recovered by rerunning it. Appends, and rewrites that read from the table itself, cannot
simply be rerun. They are written once to a staging directory next to the table and then committed by moving the files
(see :mod:`meterlake.sources.staging`). A run that finds an interrupted commit completes it before starting its own.

A table supports one writer at a time, and readers are not isolated from it.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterlake.functions.quoting import quoted_glob, quoted_name
from meterlake.operators.schemas import require_same_columns
from meterlake.session import run_concurrently, default_setting
from meterlake.sources.catalog import register_table
from meterlake.sources.literals import literal_table
from meterlake.sources.scratch import materialize_with_metric
from meterlake.sources.staging import WHOLE_TABLE, StagedChange, StagingArea
from meterlake.sources.storage import FileEntry, Storage

# Rows arrive roughly in time order, so each task sees only a few months. Keeping a writer open per month avoids the
# sort that Spark otherwise adds before a partitioned write. A task that exceeds this limit falls back to sorting.
OPEN_FILES_PER_TASK = 32

# By default, file streams skip files a week older than the newest, but a moved file keeps its old modification time.
UNLIMITED_FILE_AGE = "36500d"

FILE_COLUMN = "stored_file"

_SCHEMA_FILE = "_schema.json"
_COMMIT_MARKER_DIR = "_loads"

Partition = tuple[int, ...]
"""The values of a table's integer partition columns, such as year and month."""

log = logging.getLogger(__name__)


class StagedWrite(NamedTuple):
    """Data that is fully written to staging but not yet committed to the table."""

    stored: "Table"
    row_count: int
    change: StagedChange


@dataclass(frozen=True)
class Table:
    """A directory of files in a ``format`` such as Parquet or ORC. If ``name`` is set, writes also update the catalog.

    Writes return the row count observed during the write. They do not shuffle unless ``rebalance`` is set, which
    produces evenly sized files where each task would otherwise write a small file to every partition.
    With ``keep_replaced``, overwrites are also staged, so a failed overwrite leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    name: str | None = None
    rebalance: bool = False
    keep_replaced: bool = False
    format: str = "parquet"

    # Reading

    def schema(self) -> StructType | None:
        """Return the stored schema, or ``None`` if the table does not exist.

        The schema is saved in a metadata file because an empty partitioned table has no data file to infer it from.
        """
        if metadata := self._marker():
            return StructType.fromJson(metadata)
        if any(self._storage.data_files(self.path)):
            return self.spark.read.load(self.path, self.format).schema
        return None

    def build_id(self) -> str:
        """Return an ID that changes on every full-table overwrite, and only then."""
        return self._marker().get("build", "")

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.schema() is not None

    def read(self) -> DataFrame:
        """Read the current table contents, preserving the column order they were written in."""
        return self._scan(self.spark.read)

    def read_stream(self, max_bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read an append-only table as a stream."""
        options = {
            "maxBytesPerTrigger": max_bytes_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        return self._scan(self.spark.readStream.options(**options))

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else literal_table(self.spark, [], schema)

    def in_partitions(self, partitions: Iterable[Partition]) -> Column:
        """Build a filter that prunes a scan of this table to the given partitions."""
        if not (
            values := ", ".join(
                f"array({', '.join(map(str, partition))})" for partition in partitions
            )
        ):
            return F.lit(False)
        return F.expr(
            f"array({', '.join(map(quoted_name, self.partition_by))}) IN ({values})"
        )

    def read_with_file(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only ``files``, adding each row's table-relative file path as ``stored_file``."""
        df = self.read() if files is None else self.read_files(files)
        partition_dirs = (
            F.concat(F.lit(f"{column}="), F.col(quoted_name(column)))
            for column in self.partition_by
        )
        return df.withColumn(
            FILE_COLUMN, F.concat_ws("/", *partition_dirs, "_metadata.file_name")
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read files by their table-relative paths, without listing or opening any others."""
        if not files:
            return self.read().limit(0)
        paths = [f"{self.path}/{quoted_glob(file)}" for file in files]
        return self._scan(self.spark.read.option("basePath", self.path), paths)

    def files(self) -> list[str]:
        """List the current data files as table-relative paths."""
        return list(self._storage.data_files(self.path))

    def file_origins(self) -> dict[str, str | None]:
        """Map each data file to the origin in its commit marker, if any. Rewritten files get new names."""
        origins = {
            file: marker["origin"]
            for marker in self.loads()
            for file in marker.get("own_files", ())
        }
        return {file: origins.get(file) for file in self.files()}

    def has_load(self, load_id: str) -> bool:
        """Return whether this load has a commit marker, after recovering any interrupted append."""
        self.recover()
        return self._storage.exists(f"{self.path}/{_commit_marker_path(load_id)}")

    def loads(self) -> list[dict[str, Any]]:
        """Return the commit markers since the last overwrite, each with ``load_id``, ``rows`` and any details."""
        entries = self._storage.entries(f"{self.path}/{_COMMIT_MARKER_DIR}")
        cache = self._receipts_read
        unread = [entry for entry in entries if entry not in cache]
        cache.update(
            zip(
                unread,
                run_concurrently(
                    self.spark,
                    lambda entry: self._storage.read_json(entry.path),
                    unread,
                ),
            )
        )
        return [cache[entry] for entry in entries]

    def loaded_files(self, ignoring_feed: str | None = None) -> set[str]:
        """Return the landing files listed under ``files`` in commit markers, after recovering any interrupted append.

        A stream may load the parts of one file across several batches, so it ignores markers from its own ``feed``.
        """
        self.recover()
        markers = (
            marker for marker in self.loads() if marker.get("feed", "") != ignoring_feed
        )
        return {name for marker in markers for name in marker.get("files", ())}

    def replaced_before(self, cutoff: datetime) -> list[str]:
        """List the backup directories holding data replaced before ``cutoff``. Nothing reads these backups."""
        return self._staging.replaced_before(cutoff)

    # Overwriting

    def overwrite(self, df: DataFrame, replace_schema: bool = False) -> int:
        """Overwrite the whole table. Changing its columns or types requires ``replace_schema``."""
        self.recover()
        if not replace_schema:
            self.require_fit(df)
        if not (self.keep_replaced and self._storage.exists(self.path)):
            return self._announce(self._write([df], "static"))
        with self._draft([df]) as staged:
            self._staging.commit(staged.change, [WHOLE_TABLE], [WHOLE_TABLE])
        return self._announce(staged.row_count)

    @contextmanager
    def overwriting_if_any(self, df: DataFrame) -> Iterator[int]:
        """Materialize ``df`` and yield its row count, then overwrite the table on exit unless ``df`` is empty."""
        self.recover()
        if self.keep_replaced:
            with self._draft([df]) as staged:
                yield staged.row_count
                if staged.row_count:
                    self.require_fit(df)
                    self._staging.commit(staged.change, [WHOLE_TABLE], [WHOLE_TABLE])
                    self._announce(staged.row_count)
        else:
            materialized_df, row_count = materialize_with_metric(df, F.count("*"))
            yield row_count
            if row_count:
                self.overwrite(materialized_df)

    def republish(self, df: DataFrame) -> int:
        """Overwrite the table through staging without accumulating backups, so it can run on every micro-batch.

        The replaced version is dropped if this instance published it, and kept as a backup otherwise.
        """
        self.recover()
        is_own_build = self.build_id() in self._published_builds and not self.loads()
        with self.draft(df) as staged:
            self._staging.commit(
                staged.change, [WHOLE_TABLE], [WHOLE_TABLE], keep=not is_own_build
            )
        self._published_builds[:] = [self.build_id()]
        return self._announce(staged.row_count)

    def overwrite_partition(self, df: DataFrame, partition: Partition) -> int:
        """Overwrite only ``partition`` with the matching rows of ``df``, clearing it if there are none."""
        self.recover()
        self.require_fit(df)
        df = df.where(self.in_partitions([partition]))
        if self.keep_replaced:
            with self._draft([df]) as staged:
                self.swap_partitions(staged, [partition])
            return staged.row_count
        if not (row_count := self._write([df], "dynamic")):
            self.drop_partitions([partition])
        return self._announce(row_count)

    def copy_from(self, source: "Table") -> int:
        """Replace this table with a copy of ``source``, with its build ID and commit markers so loads can resume."""
        self.recover()
        with self._staging.change() as change:
            staging_table = replace(self, path=change.new_files, name=None)
            row_count = staging_table._write(
                [source.read()], "static", source.build_id()
            )
            for marker in source.loads():
                self._storage.write_json(
                    f"{staging_table.path}/{_commit_marker_path(marker['load_id'])}",
                    marker,
                )
            self._staging.commit(change, [WHOLE_TABLE], [WHOLE_TABLE])
        return self._announce(row_count)

    def record_load(self, load_id: str, row_count: int, **details: Any) -> None:
        """Write the commit marker for a load whose rows have been written."""
        marker = {**details, "load_id": load_id, "rows": row_count}
        self._storage.write_json(f"{self.path}/{_commit_marker_path(load_id)}", marker)

    # Appending and rewriting

    def append_once(self, df: DataFrame, load_id: str, **details: Any) -> int:
        """Append ``df`` without modifying existing files, unless this load is already committed."""
        return append_all([Append(self, df, load_id, details)])[0]

    def rewrite(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Replace all rows with data derived from the table itself, preserving its commit markers.

        ``validate`` receives the staged data and can raise to leave the table unchanged.
        """
        with self.draft(df) as staged:
            if validate:
                validate(staged.stored.read())
            to_add, to_remove = (
                [e.name for e in self._storage.entries(table.path)]
                for table in (staged.stored, self)
            )
            self._commit(staged, to_add, to_remove)
        return staged.row_count

    def draft(self, *dfs: DataFrame) -> AbstractContextManager[StagedWrite]:
        """Stage ``dfs`` for the duration of a ``with`` block. The DataFrames must not share a table partition.

        Call :meth:`recover` before reading any data from this table that will be staged.
        """
        if self._staging.unfinished():
            raise RuntimeError(
                f"{self.path} has an unfinished write; recover it before reading rows to rewrite"
            )
        self.require_fit(*dfs)
        return self._draft(dfs)

    def add(
        self,
        staged: StagedWrite,
        load_id: str,
        files_to_replace: Sequence[str] = (),
        **details: Any,
    ) -> None:
        """Commit a staged write, replacing any given files. The commit marker moves last to signal completion."""
        staged.stored.record_load(load_id, staged.row_count, **details)
        self._commit(
            staged,
            [*self._staging.new_paths(staged.change), _commit_marker_path(load_id)],
            files_to_replace,
        )
        log.info(
            "added %d rows to %s as load %s",
            staged.row_count,
            self.name or self.path,
            load_id,
        )

    def swap_partitions(
        self, staged: StagedWrite, partitions: Iterable[Partition]
    ) -> None:
        """Replace the given partitions with their staged versions, discarding any other staged data."""
        partition_dirs = [self._folder_of(partition) for partition in partitions]
        staged_dirs = [
            folder
            for folder in partition_dirs
            if self._storage.exists(f"{staged.stored.path}/{folder}")
        ]
        self._commit(staged, staged_dirs, partition_dirs)

    def swap_files(self, staged: StagedWrite, files: Iterable[str]) -> None:
        """Replace ``files``, given as table-relative paths, with all the staged files."""
        self._commit(staged, list(self._staging.new_paths(staged.change)), list(files))

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions, leaving all others unchanged."""
        self.recover()
        with self._staging.change() as change:
            self._staging.commit(
                change, [], [self._folder_of(partition) for partition in partitions]
            )
        self.register()

    # Recovery, catalog registration and validation

    def recover(self) -> None:
        """Complete any commit that was interrupted while moving staged files into the table."""
        for change in self._staging.unfinished():
            log.warning("finishing the interrupted write staged at %s", change.folder)
            self._staging.finish(change)
            self.register()

    def register(self) -> None:
        """Sync the catalog with the stored schema, partitions and files, if the table has a name."""
        if self.name:
            location = self._storage.qualified(self.path)
            register_table(
                self.spark,
                self.name,
                location,
                self._stored_schema(),
                self.partition_by,
                self.format,
            )

    def require_fit(self, *dfs: DataFrame) -> None:
        """Raise if the table exists and any of ``dfs`` has different columns or types."""
        if (stored_schema := self.schema()) is not None:
            for df in dfs:
                require_same_columns(stored_schema, df.schema)

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark)

    @cached_property
    def _staging(self) -> StagingArea:
        return StagingArea(self._storage, self.path)

    @cached_property
    def _receipts_read(self) -> dict[FileEntry, dict[str, Any]]:
        """Commit marker cache. A stream writes one marker per batch and must not reread them all on every batch."""
        return {}

    @cached_property
    def _published_builds(self) -> list[str]:
        return []

    def _marker(self) -> dict[str, Any]:
        path = f"{self.path}/{_SCHEMA_FILE}"
        metadata = self._storage.read_json(path) if self._storage.exists(path) else {}
        if metadata.get("format", self.format) != self.format:
            raise ValueError(
                f"{self.path} is stored as {metadata['format']}, not as {self.format}"
            )
        return metadata

    def _stored_schema(self) -> StructType:
        if (schema := self.schema()) is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return schema

    def _folder_of(self, partition: Partition) -> str:
        return "/".join(
            f"{column}={value:d}"
            for column, value in zip(self.partition_by, partition, strict=True)
        )

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, paths: list[str] | None = None
    ) -> DataFrame:
        schema = self._stored_schema()
        return reader.load(paths or self.path, self.format, schema).selectExpr(
            *map(quoted_name, schema.names)
        )

    def _write(
        self, dfs: Sequence[DataFrame], overwrite_mode: str, build_id: str | None = None
    ) -> int:
        def write_and_count(df: DataFrame) -> int:
            observation = Observation()
            output_df = (
                df.hint("rebalance", *self.partition_by) if self.rebalance else df
            )
            writer = output_df.observe(observation, F.count("*").alias("rows")).write
            writer.option("partitionOverwriteMode", overwrite_mode).save(
                self.path,
                self.format,
                mode="overwrite",
                partitionBy=list(self.partition_by) or None,
            )
            return observation.get["rows"]

        spark = dfs[0].sparkSession
        with default_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
        ):
            row_count = sum(run_concurrently(spark, write_and_count, dfs))
        if not self._storage.exists(schema_path := f"{self.path}/{_SCHEMA_FILE}"):
            build_metadata = {
                "format": self.format,
                "build": uuid.uuid4().hex if build_id is None else build_id,
            }
            self._storage.write_json(
                schema_path, dfs[0].schema.toNullable().jsonValue() | build_metadata
            )
        return row_count

    @contextmanager
    def _draft(self, dfs: Sequence[DataFrame]) -> Iterator[StagedWrite]:
        with self._staging.change() as change:
            table = replace(self, path=change.new_files, name=None)
            yield StagedWrite(
                table,
                table._write(dfs, "static" if len(dfs) == 1 else "dynamic"),
                change,
            )

    def _commit(
        self, staged: StagedWrite, to_add: Sequence[str], to_remove: Sequence[str]
    ) -> None:
        self._staging.commit(staged.change, [_SCHEMA_FILE, *to_add], to_remove)
        self.register()

    def _announce(self, row_count: int) -> int:
        self.register()
        log.info("wrote %d rows to %s", row_count, self.name or self.path)
        return row_count


@dataclass(frozen=True)
class Append:
    """Rows to append to a table as a single load, with optional ``details`` for its commit marker.

    Pass a detail that is only known after the write as a callable; it is evaluated once all appends are staged.
    Existing rows that match ``replaces`` are deleted in the same commit. Only files containing them are rewritten.

    A load with an ``origin`` lists its data files in its commit marker, and ``replaces`` must match exactly the earlier
    rows from that origin. Listed files are then removed or kept without being read; only untracked files, such as
    compacted ones, are scanned.
    """

    table: Table
    rows: DataFrame
    load_id: str
    details: Mapping[str, Any] = field(default_factory=dict)
    replaces: Column | None = None
    origin: str | None = None


def list_files_containing(df: DataFrame) -> list[str]:
    """List the files containing the rows of ``df``, which must come from :meth:`Table.read_with_file`."""
    return sorted(
        file for (file,) in df.select(FILE_COLUMN).dropna().distinct().collect()
    )


def append_all(appends: Sequence[Append]) -> list[int]:
    """Run the appends that are not yet committed, and return the number of rows each one wrote.

    All appends are staged concurrently before any is committed, so bad data that fails one leaves all tables unchanged.
    They are then committed in the given order.
    """
    first_index_by_load: dict[tuple[str, str], int] = {}
    for index, append in enumerate(appends):
        if append.table.has_load(append.load_id):
            log.info("%s already holds load %s", append.table.path, append.load_id)
            # The run that committed this load may have stopped just before updating the catalog.
            append.table.register()
        else:
            first_index_by_load.setdefault((append.table.path, append.load_id), index)
    row_counts = [0] * len(appends)
    if not (
        pending := {index: appends[index] for index in first_index_by_load.values()}
    ):
        return row_counts

    rewrite_paths = [
        append.table.path for append in pending.values() if append.replaces is not None
    ]
    if len(set(rewrite_paths)) < len(rewrite_paths):
        raise ValueError(
            "loads that replace rows of one table could rewrite the same file, and must run in turn"
        )

    with ExitStack() as stack:

        def stage_append(
            append: Append,
        ) -> tuple[StagedWrite, list[str], dict[str, Any]]:
            table = append.table
            df = append.rows
            owned = []
            shared = []
            if append.replaces is not None:
                table.require_fit(df)
                owned, shared = _find_replaced_files(append)
                df = df.unionByName(
                    table.read_files(shared).where(~append.replaces.eqNullSafe(True))
                )
            staged = stack.enter_context(table.draft(df))
            lineage = (
                {"origin": append.origin, "own_files": staged.stored.files()}
                if append.origin and not shared
                else {}
            )
            return staged, owned + shared, lineage

        staged_appends = run_concurrently(
            appends[0].table.spark, stage_append, pending.values()
        )
        for (index, append), (staged, files_to_replace, lineage) in zip(
            pending.items(), staged_appends
        ):
            append.table.require_fit(append.rows)
            details = {
                key: value() if callable(value) else value
                for key, value in append.details.items()
            }
            append.table.add(
                staged, append.load_id, files_to_replace, **details, **lineage
            )
            row_counts[index] = staged.row_count
    return row_counts


def _find_replaced_files(append: Append) -> tuple[list[str], list[str]]:
    """Return the files with rows to replace: those known to contain only such rows, and those that may have others."""
    owned_files, untracked_files = [], None
    if append.origin:
        origins = append.table.file_origins()
        owned_files = [
            file for file, origin in origins.items() if origin == append.origin
        ]
        untracked_files = [file for file, origin in origins.items() if origin is None]
    return owned_files, list_files_containing(
        append.table.read_with_file(untracked_files).where(append.replaces)
    )


def _commit_marker_path(load_id: str) -> str:
    return f"{_COMMIT_MARKER_DIR}/load-{quote(load_id, safe='')}.json"
