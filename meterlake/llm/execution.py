"""Helpers for running Python code in Spark tasks with bounded memory and low disk usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.session import default_setting
from meterlake.sources.scratch import session_scratch_folder
from meterlake.sources.storage import Storage

SLICE_BYTES = 4 << 20

_PACKAGE_NAME = __name__.partition(".")[0]


def map_batches(
    rows: DataFrame, func: Callable, outputs: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` after shipping this library, so it does not need to be installed on the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(func, outputs)


def map_slices(
    rows: DataFrame,
    func: Callable[..., Iterable[tuple]],
    inputs: Sequence[Column | str],
    outputs: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the passthrough columns in ``keep``, followed by the ``outputs`` columns computed by ``func``.

    ``func`` receives one list of values per input, a few megabytes of rows at a time, and returns one tuple per row.
    Integer arrays are passed as NumPy arrays.
    """
    passthrough_schema = rows.select(*keep).schema
    output_schema = StructType.fromDDL(outputs)
    schema = StructType([*passthrough_schema, *output_schema])
    output_types = to_arrow_schema(output_schema).types
    n_passthrough = len(passthrough_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = zip(*func(*map(_to_pylist, batch.columns[n_passthrough:])))
            output_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(results, output_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[:n_passthrough], *output_arrays], names=schema.names
            )

    by_position = rows.select(*keep, *inputs).toDF(
        *(f"column_{n}" for n in range(n_passthrough + len(inputs)))
    )
    return map_batches(by_position, process_batches, schema)


def map_rows(
    rows: DataFrame,
    func: Callable[..., tuple],
    inputs: Sequence[Column | str],
    outputs: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Like :func:`map_slices`, but call ``func`` once per row."""
    return map_slices(rows, lambda *columns: map(func, *columns), inputs, outputs, keep)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most :data:`SLICE_BYTES` of string and binary data, excluding its first row."""
    for batch in batches:
        row_bytes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        _, starts, lengths = np.unique(
            np.cumsum(row_bytes) // SLICE_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Enable zstd compression and eager shuffle file cleanup for steps materialized within this context.

    Materialized steps are never recomputed, so their shuffle files are safe to delete. Explicit session settings take
    precedence.
    """
    with (
        default_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        default_setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        yield


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to current and future executors through the shared scratch folder."""
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_modules(files(_PACKAGE_NAME), _PACKAGE_NAME):
            archive.writestr(name, source.read_bytes())
    storage = Storage(spark)
    path = f"{session_scratch_folder(spark, 'code')}/{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualified(path))


def _iter_modules(folder: Traversable, name: str) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry


def _to_pylist(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return [
            row.values.drop_null().to_numpy() if row.is_valid else None
            for row in column
        ]
    return column.to_pylist()
