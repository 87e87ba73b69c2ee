"""Tests for the next-pickup wait time report: edge case results and shuffle count."""

import re
from datetime import timedelta

import pytest

from meterlake.reports import zone_next_pickup_waits
from meterlake.sql_definitions import load_sql_definition
from tests.made_up_tables import write_empty_folder
from tests.support import (
    NOON,
    assert_matches_sql,
    capture_physical_plans,
    make_trip,
    write_parquet,
)

# Synthetic trips, spaced out so that no hour is skewed. Many dropoffs coincide with another trip's pickup.
EVENLY_SPACED_TRIPS = [
    make_trip(
        NOON + timedelta(minutes=15 * n),
        pulocationid=[1, 2, 1, None][n % 4],
        dolocationid=[1, 2, 3, None, 4][n % 5],
    )
    for n in range(1_000)
]
EDGE_CASE_TRIPS = [
    make_trip(NOON + timedelta(days=400), pulocationid=3),
    make_trip(NOON + timedelta(seconds=900.5), pulocationid=1),
    make_trip(NOON, 900.75, dolocationid=1),
    make_trip(None),
    *EVENLY_SPACED_TRIPS[:50],
]


@pytest.mark.parametrize(
    "trips",
    [
        [],
        EVENLY_SPACED_TRIPS + EDGE_CASE_TRIPS,
        EVENLY_SPACED_TRIPS + EDGE_CASE_TRIPS + EVENLY_SPACED_TRIPS[:2] * 300,
    ],
    ids=["none", "even", "crowded"],
)
def test_waits_match_sql_with_null_zones_tied_timestamps_and_duplicates(
    spark, tmp_path, trips
):
    data_dir = write_empty_folder(tmp_path)
    write_parquet(f"{data_dir}/raw_trips.parquet", trips)
    assert_matches_sql(
        zone_next_pickup_waits(spark, data_dir),
        data_dir,
        load_sql_definition(zone_next_pickup_waits),
    )


def test_pickups_and_dropoffs_are_shuffled_once_when_data_is_not_skewed(
    spark, tmp_path
):
    write_parquet(tmp_path / "raw_trips.parquet", EVENLY_SPACED_TRIPS)
    plan = capture_physical_plans(lambda: zone_next_pickup_waits(spark, str(tmp_path)))
    assert len(re.findall(r"Exchange hashpartitioning\(.*\btime#", plan)) == 1
