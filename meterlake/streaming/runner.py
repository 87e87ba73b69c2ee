"""Start checkpointed streaming queries and replay stored tables through them."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from types import MappingProxyType
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.quoting import looks_like_glob, quoted_glob
from meterlake.session import session_settings
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.storage import Storage
from meterlake.sources.tables import UNLIMITED_FILE_AGE

Trigger = Mapping[str, Any]
"""Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "1 minute"}``."""

AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# Cap the micro-batch size to limit how much data is reprocessed after a failure.
MAX_FILES_PER_BATCH = 10_000

# The first run of a replay lists its files in a single glob pattern, which must stay short.
_FILES_BEFORE_STOP = 100


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], Any],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
    settings: Mapping[str, str] = MappingProxyType({}),
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its load id.

    The load id is stable across retries and unique across streams because it includes the query id, which persists
    for the lifetime of the checkpoint. ``settings`` apply to this stream only.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = Storage(batch_df.sparkSession).read_json(f"{checkpoint}/metadata")[
            "id"
        ]
        write_batch(batch_df, f"stream-{query_id}-{batch_id:010d}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, settings):
        return writer.foreachBatch(process_batch).start()


def get_stream_prefix(load_id: str) -> str:
    """Return the load id prefix shared by all micro-batches of a stream."""
    return load_id.rpartition("-")[0]


def replay(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay ``columns`` of an entire Parquet table through a streaming job in several micro-batches.

    The job runs twice against the same checkpoint, like a scheduled stream: first on a subset of the files, then on
    all of them. Files are streamed in place unless there are fewer than ``num_batches`` or their paths contain glob
    characters, in which case the columns are first copied to a scratch directory.
    """
    source_df = spark.read.parquet(path).select(*columns)
    files = source_df.inputFiles()
    if len(files) < num_batches or any(
        looks_like_glob(unquote(file)) for file in files
    ):
        path = scratch_folder(spark, "replay")
        source_df.write.option(
            "maxRecordsPerFile", ceil(source_df.count() / num_batches)
        ).parquet(path)
        files = spark.read.schema(source_df.schema).parquet(path).inputFiles()
    files_per_batch = min(ceil(len(files) / num_batches), MAX_FILES_PER_BATCH)

    escaped_names = sorted(
        quoted_glob(unquote(file.rpartition("/")[2])) for file in files
    )
    first_run_glob = (
        "{" + ",".join(escaped_names[: min(files_per_batch, _FILES_BEFORE_STOP)]) + "}"
    )
    for glob_filter in (first_run_glob, "*"):
        reader = spark.readStream.schema(source_df.schema).options(
            pathGlobFilter=glob_filter,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        start_query(reader.parquet(path)).awaitTermination()
