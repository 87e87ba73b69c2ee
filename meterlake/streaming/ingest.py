"""Exactly-once streaming ingestion from landing files to bronze, and from bronze to silver and quarantine."""

from collections import defaultdict
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.quoting import quoted_glob
from meterlake.lakehouse import Lakehouse
from meterlake.lakehouse.bronze import to_bronze_rows
from meterlake.lakehouse.silver import append_batches, append_files
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.operators.schemas import union_by_name
from meterlake.sources.dataset import (
    JUNE,
    MAY,
    RAW_TRIPS,
    YELLOW_FILES,
    open_landing_folder,
    table_path,
)
from meterlake.sources.landing import SOURCE_COLUMN, SUFFIX, LandingFolder, open_files
from meterlake.sources.storage import Storage
from meterlake.sources.tables import UNLIMITED_FILE_AGE
from meterlake.streaming.runner import (
    MAX_FILES_PER_BATCH,
    AVAILABLE_NOW,
    Trigger,
    get_stream_prefix,
    replay,
    start_stream,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream May and June into bronze, restart the stream after July arrives, and return the bronze table."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    for available_files in ((MAY, JUNE), YELLOW_FILES):
        start_bronze_stream(
            lake, open_landing_folder(spark, data_dir, *available_files)
        ).awaitTermination()
    return lake.bronze.read()


def stream_silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and quarantine across a restart, and return their union with a ``layer`` column."""
    lake = create_sandbox_lakehouse(spark, data_dir)
    replay(
        spark,
        table_path(data_dir, RAW_TRIPS),
        lake.spec.source_columns,
        partial(start_silver_stream, lake=lake),
    )
    layers = {"silver": lake.silver, "quarantine": lake.quarantine}
    layer_dfs = [
        table.read().select(F.lit(layer).alias("layer"), "*")
        for layer, table in layers.items()
    ]
    return union_by_name(layer_dfs, allow_missing=True).drop("dq_status")


def start_bronze_stream(
    lake: Lakehouse,
    landing: LandingFolder | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each new landing file to bronze, widened to its fleet's schema and with its name as ``source_table``.

    ``landing`` defaults to the lakehouse's landing folder. A Parquet stream needs a fixed schema, but schemas can drift
    between files. The stream therefore only discovers new files, without opening them, and each batch reads its files
    with their own schemas. Every batch records its files and row count in a commit marker. Files listed in another
    loader's commit markers are skipped.
    """
    landing = landing or lake.landing
    landing_dir = Storage(lake.spark).qualified(landing.path)
    files_loaded_by_others = cache(lake.bronze.loaded_files)

    def load_batch(paths_df: DataFrame, load_id: str) -> None:
        feed = get_stream_prefix(load_id)
        parts = defaultdict(list)
        # Collects at most MAX_FILES_PER_BATCH files. Deduplicate, as Spark lists them twice if a name looks like a glob.
        for path in sorted({row.path for row in paths_df.collect()}):
            name = (
                path.removeprefix(f"{landing_dir}/")
                .partition("/")[0]
                .removesuffix(SUFFIX)
            )
            if name not in files_loaded_by_others(feed):
                parts[name].append(path)
        if parts:
            df = union_by_name(
                [
                    to_bronze_rows(file, lake.bronze_columns)
                    for file in open_files(lake.spark, parts)
                ]
            )
            lake.bronze.append_once(df, load_id, files=sorted(parts), feed=feed)

    new_files_df = (
        lake.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE)
        .load(f"{quoted_glob(landing_dir)}/{{{','.join(landing.patterns)}}}{SUFFIX}")
        .select("path")
    )
    return start_stream(
        new_files_df, load_batch, lake.stream_checkpoint("bronze"), trigger
    )


def start_silver_stream(
    bronze: DataFrame, lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Validate a bronze stream and append each row to silver or quarantine. Replaying a batch is idempotent.

    If the stream has a ``source_table`` column, rows from files that another loader wrote to silver are skipped.
    """

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        if SOURCE_COLUMN in batch_df.columns:
            files = [
                name for (name,) in batch_df.select(SOURCE_COLUMN).distinct().collect()
            ]
            append_files(
                batch_df,
                files,
                lake.spec,
                lake.silver,
                lake.quarantine,
                load_id,
                get_stream_prefix(load_id),
            )
        else:
            append_batches({load_id: batch_df}, lake.spec, lake.silver, lake.quarantine)

    return start_stream(bronze, route_batch, lake.stream_checkpoint("silver"), trigger)
