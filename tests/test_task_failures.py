"""Tests that retries after mid-task failures, such as executor loss, neither lose nor duplicate rows or counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterlake.lakehouse.silver import append_batches, load_silver
from meterlake.lakehouse.unique_trips import deduplicate_trips, write_unique_trips
from meterlake.sources.dataset import read_raw_trips
from meterlake.trips import ROUTE, YELLOW_SPEC
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, with each task failing its first attempt after emitting all of its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.repartition(3).mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def raw(spark) -> DataFrame:
    return read_raw_trips(spark, get_data_dir("sf0.001"))


@pytest.mark.parametrize("appending", [False, True])
def test_silver_and_quarantine_rows_are_written_and_counted_exactly_once(
    lake, raw, appending
):
    if appending:
        counts = append_batches(
            {"batch": fail_first_task_attempt(raw)},
            YELLOW_SPEC,
            lake.silver,
            lake.quarantine,
        )
    else:
        counts = load_silver(
            fail_first_task_attempt(raw), YELLOW_SPEC, lake.silver, lake.quarantine
        )
    valid_rows = collect_sorted_rows(YELLOW_SPEC.passing(raw))
    invalid_rows = collect_sorted_rows(YELLOW_SPEC.failing(raw))
    assert counts == (len(valid_rows), len(invalid_rows))
    assert_same_rows(collect_sorted_rows(lake.silver.read()), valid_rows)
    assert_same_rows(collect_sorted_rows(lake.quarantine.read()), invalid_rows)


def test_retried_rows_are_not_counted_as_duplicates(lake, raw):
    trips_df = YELLOW_SPEC.passing(raw, *ROUTE)
    deduplicated_df = deduplicate_trips(trips_df)
    assert (
        write_unique_trips(fail_first_task_attempt(trips_df), lake.unique_trips)
        == trips_df.count() - deduplicated_df.count()
    )
    assert_same_rows(
        collect_sorted_rows(lake.unique_trips.read(), *deduplicated_df.columns),
        collect_sorted_rows(deduplicated_df),
    )
