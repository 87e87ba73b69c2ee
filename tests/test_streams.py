"""Tests for streaming queries across restarts and replayed micro-batches."""

from datetime import datetime
from math import nan
from pathlib import Path

import pytest

from meterlake.sources.tables import Table
from meterlake.streaming.aggregates import (
    ALARM_TABLE,
    HOURLY_TABLE,
    MONTHLY_TABLE,
    start_borough_hours,
    start_monthly_average,
    start_quality_alarms,
)
from meterlake.streaming.dedup import start_deduplication
from meterlake.streaming.ingest import start_bronze_stream, start_silver_stream
from meterlake.streaming.runner import AVAILABLE_NOW, replay, start_stream
from meterlake.trips import BRONZE_SCHEMA, YELLOW_SPEC
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    make_trip,
    write_parquet,
)

FILE_NAME_CASES = [
    ["only"],
    ["a,b", "c d", "e 100%", "f+g", "h"],
    ["a,b", "{c}", "d 100%", "e+f", "[g]"],
]


class StreamSourceDir:
    """A streaming source directory that tests add raw files to between runs."""

    def __init__(self, spark, source_dir: Path) -> None:
        source_dir.mkdir()
        self._folder = source_dir
        self.stream = spark.readStream.schema(BRONZE_SCHEMA).parquet(str(source_dir))

    def deliver(self, *trips: dict) -> None:
        write_parquet(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet", trips
        )


@pytest.fixture
def inbox(spark, tmp_path) -> StreamSourceDir:
    return StreamSourceDir(spark, tmp_path / "inbox")


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("names", FILE_NAME_CASES)
def test_replay_delivers_rows_exactly_once_across_batches_and_restart(
    spark, tmp_path, names
):
    for vendor_id, name in enumerate(names):
        write_parquet(
            tmp_path / "table" / f"{name}.parquet", [make_trip(vendorid=vendor_id)] * 6
        )
    output_table = Table(spark, str(tmp_path / "output"))
    load_counts_at_start = []

    def start_query(stream_df):
        load_counts_at_start.append(len(output_table.loads()))
        return start_stream(
            stream_df,
            output_table.append_once,
            str(tmp_path / "checkpoint"),
            AVAILABLE_NOW,
        )

    replay(spark, str(tmp_path / "table"), ["vendorid"], start_query)
    assert collect_sorted_rows(output_table.read()) == [
        (vendor_id,) for vendor_id in range(len(names)) for _ in range(6)
    ]
    assert load_counts_at_start == [0, 1] and len(output_table.loads()) == 3


def test_bronze_stream_ingests_files_on_arrival_and_logs_each_batch(lake):
    write_parquet(f"{lake.landing.path}/first file.parquet", [make_trip()] * 2)
    query = start_bronze_stream(lake, trigger={"processingTime": "100 milliseconds"})
    try:
        query.processAllAvailable()
        Path(write_parquet(f"{lake.landing.path}/upload.tmp", [make_trip()])).rename(
            f"{lake.landing.path}/second.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(lake.stream_checkpoint("bronze"))
    start_bronze_stream(lake).awaitTermination()
    assert collect_sorted_rows(lake.bronze.read(), "source_table") == [
        ("first file",),
        ("first file",),
        ("second",),
    ]
    assert [load_record["rows"] for load_record in lake.bronze.loads()] == [2, 1]


def test_landing_file_with_glob_characters_in_name_is_loaded_once(lake):
    names = ("may 2", "may [2]", "may%202")
    for name in names:
        write_parquet(
            f"{lake.landing.path}/{name}.parquet", [make_trip(store_and_fwd_flag=name)]
        )
    start_bronze_stream(lake).awaitTermination()
    assert collect_sorted_rows(
        lake.bronze.read(), "source_table", "store_and_fwd_flag"
    ) == [(name, name) for name in names]


def test_replayed_batch_creates_no_duplicates_in_silver_or_quarantine(lake, inbox):
    inbox.deliver(make_trip(), make_trip(seconds=0))
    start_silver_stream(inbox.stream, lake).awaitTermination()
    delete_last_commit(lake.stream_checkpoint("silver"))
    inbox.deliver(make_trip())
    start_silver_stream(inbox.stream, lake).awaitTermination()
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (2, 1)


def test_late_trips_are_not_dropped_after_far_future_event_time(spark, lake, inbox):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    inbox.deliver(make_trip(), make_trip(datetime(2036, 2, 7)))
    start_monthly_average(inbox.stream, lake).awaitTermination()
    delete_last_commit(lake.stream_checkpoint(MONTHLY_TABLE))
    inbox.deliver(make_trip(total_amount=10.01))
    start_monthly_average(inbox.stream, lake).awaitTermination()
    assert collect_sorted_rows(lake.gold_table(MONTHLY_TABLE).read()) == [
        (2023, 5, 2, 15.01),
        (2036, 2, 1, 20.0),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_later_valid_rows_clear_quality_alarm(lake, inbox):
    inbox.deliver(*[make_trip()] * 8, *[make_trip(seconds=0)] * 2)
    start_quality_alarms(inbox.stream, lake).awaitTermination()
    assert (
        collect_sorted_rows(
            lake.gold_table(ALARM_TABLE).read(), "row_count", "failed_rows"
        )
        == [(10, 2)] * 4
    )
    inbox.deliver(make_trip())
    start_quality_alarms(inbox.stream, lake).awaitTermination()
    assert lake.gold_table(ALARM_TABLE).read().isEmpty()


@pytest.mark.parametrize("name", [MONTHLY_TABLE, HOURLY_TABLE, ALARM_TABLE])
def test_failed_batch_leaves_gold_table_unchanged(spark, lake, inbox, name):
    start_query = {
        MONTHLY_TABLE: lambda: start_monthly_average(inbox.stream, lake),
        HOURLY_TABLE: lambda: start_borough_hours(
            inbox.stream, make_df(spark, locationid=[1], borough=["North"]), lake
        ),
        ALARM_TABLE: lambda: start_quality_alarms(inbox.stream, lake),
    }[name]
    inbox.deliver(*[make_trip()] * 8, *[make_trip(seconds=0)] * 2)
    start_query().awaitTermination()
    published_rows = collect_sorted_rows(lake.gold_table(name).read())
    inbox.deliver(make_trip(passenger_count=nan))
    with pytest.raises(Exception, match="does not fit"):
        start_query().awaitTermination()
    assert (
        published_rows
        and collect_sorted_rows(lake.gold_table(name).read()) == published_rows
    )


def test_deduplication_state_persists_across_restart_and_replay(spark, inbox, tmp_path):
    output_table = Table(spark, str(tmp_path / "records"))
    checkpoint = str(tmp_path / "checkpoint")
    inbox.deliver(
        *[make_trip()] * 50,
        make_trip(total_amount=nan),
        make_trip(vendorid=None, total_amount=None),
    )
    start_deduplication(
        inbox.stream, YELLOW_SPEC, output_table, checkpoint
    ).awaitTermination()
    assert output_table.read().count() == 3
    delete_last_commit(checkpoint)
    inbox.deliver(
        make_trip(),
        make_trip(total_amount=-nan),
        make_trip(vendorid=None, total_amount=None),
        make_trip(total_amount=23.0),
    )
    start_deduplication(
        inbox.stream, YELLOW_SPEC, output_table, checkpoint
    ).awaitTermination()
    assert_same_rows(
        collect_sorted_rows(output_table.read(), "total_amount"),
        [(None,), (20.0,), (23.0,), (nan,)],
    )
