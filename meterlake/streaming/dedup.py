"""Streaming deduplication of valid trip records, with no limit on how late a duplicate can arrive."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.quality import QualitySpec
from meterlake.sources.dataset import RAW_TRIPS, read_raw_trips, table_path
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.tables import Table
from meterlake.streaming.runner import AVAILABLE_NOW, Trigger, replay, start_stream
from meterlake.trips import ROUTE, TRIP_KEY, YELLOW_SPEC

DEDUP_COLUMNS = (*TRIP_KEY, "passenger_count", "total_amount")

# About 2 GB of state, small enough to restore quickly after an executor is lost.
RECORDS_PER_STATE_PARTITION = 40_000_000

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Without a watermark, state has one entry per distinct record. Keep it on disk and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a table of deduplicated valid records across a restart, and return it."""
    scratch_dir = scratch_folder(spark, "distinct-records")
    output = Table(spark, f"{scratch_dir}/records")
    start_query = partial(
        start_deduplication,
        spec=YELLOW_SPEC,
        output=output,
        checkpoint=f"{scratch_dir}/checkpoint",
        expected_records=read_raw_trips(spark, data_dir).count(),
    )
    replay(
        spark,
        table_path(data_dir, RAW_TRIPS),
        [*YELLOW_SPEC.source_columns, *ROUTE],
        start_query,
    )
    return output.read()


def start_deduplication(
    bronze: DataFrame,
    spec: QualitySpec,
    output: Table,
    checkpoint: str,
    expected_records: int = 0,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each distinct valid record to ``output`` in the batch where it first appears.

    Streaming ``dropDuplicates`` shuffles every duplicate of a record to one task, whereas an aggregation combines them
    map-side. The aggregation tracks the timestamps of the first and last batch containing each record, and a record is
    new when the two are equal.

    The state partition count is fixed on the first run: enough for ``expected_records``, and at least one per core.
    """
    num_cores = bronze.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, ceil(expected_records / RECORDS_PER_STATE_PARTITION)
    )
    new_records_df = (
        spec.passing(bronze, *ROUTE)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*DEDUP_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        if output.has_load(load_id):
            # This replayed batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            output.append_once(batch_df, load_id)

    settings = {
        **_ROCKSDB_STATE_CONF,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return start_stream(
        new_records_df, append_batch, checkpoint, trigger, "update", settings
    )
