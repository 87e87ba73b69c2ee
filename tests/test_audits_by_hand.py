"""Test audits and reports against hand-calculated results for a few synthetic trips."""

from datetime import date, datetime, timedelta

from meterlake.audits.billing import compute_net_revenue
from meterlake.audits.clock_changes import count_dst_affected_trips
from meterlake.audits.commits import find_stale_tables
from meterlake.audits.completeness import summarize_null_patterns
from meterlake.audits.reissues import summarize_column_corrections, compute_restatements
from meterlake.operators.keyed import diff_rows
from meterlake.reports.revenue import mix_and_price_effects
from meterlake.trips import RAW_KEY, YELLOW_SPEC
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    make_raw_trips_df,
    collect_sorted_rows,
    make_trip,
)

APRIL = datetime(2023, 4, 10)


def test_net_revenue_deduplicates_charges_and_caps_refunds(spark):
    amounts_by_vendor = {
        1: [20.0, 20.0, 23.0],
        2: [23.0, -20.0],
        4: [10.0, -15.0, -15.0],
        7: [-9.0],
    }
    raw_trips = [
        make_trip(vendorid=vendor, total_amount=amount)
        for vendor, amounts in amounts_by_vendor.items()
        for amount in amounts
    ]
    assert collect_sorted_rows(
        compute_net_revenue(make_raw_trips_df(spark, raw_trips), YELLOW_SPEC)
    ) == [(2023, 5, 5, 3, 2, 9_600, 4_000, 3_000, 2_600)]


def test_dst_transitions_use_given_time_zone(spark):
    spring_trips = [
        make_trip(datetime(2023, 3, 26, 1, 55), 4_200),
        make_trip(datetime(2023, 3, 26, 1, 55), 600),
    ]
    autumn_trips = [make_trip(datetime(2023, 10, 29, 2, 55), 600, passenger_count=0.0)]
    raw_df = make_raw_trips_df(
        spark,
        [
            *spring_trips,
            *autumn_trips,
            make_trip(),
            make_trip(datetime(2023, 3, 12, 2, 30)),
        ],
    )
    assert collect_sorted_rows(
        count_dst_affected_trips(raw_df, YELLOW_SPEC, "Europe/Berlin")
    ) == [
        (2, date(2023, 3, 26), 1, 0, 1, 3_600, 0),
        (2, date(2023, 10, 29), 0, 1, 0, 0, 1),
    ]


def test_ambiguous_timestamps_resolve_to_shortest_positive_duration(spark):
    # Vendor ID -> (pickup time in minutes after midnight, wall-clock duration in minutes).
    timings_by_vendor = {
        1: (110, -40),
        2: (110, 20),
        3: (50, 20),
        4: (30, 120),
        5: (70, 3),
        6: (73, -3),
    }
    midnight = datetime(2023, 11, 5)
    raw_trips = [
        make_trip(midnight + timedelta(minutes=offset), 60 * duration, vendorid=vendor)
        for vendor, (offset, duration) in timings_by_vendor.items()
    ]
    result_df = count_dst_affected_trips(
        make_raw_trips_df(spark, raw_trips), YELLOW_SPEC, "America/New_York"
    )
    assert collect_sorted_rows(
        result_df,
        "vendor_id",
        "ambiguous_rows",
        "spanning_rows",
        "excess_seconds",
        "failed_rows",
    ) == [
        (1, 1, 1, -3_600, 1),
        (2, 1, 0, 0, 0),
        (3, 1, 0, 0, 0),
        (4, 0, 1, -3_600, 0),
        (5, 1, 0, 0, 0),
        (6, 1, 1, -3_600, 1),
    ]


def test_table_freshness_considers_only_write_commits(spark):
    history_df = make_df(
        spark,
        table_name=[
            "a.b.raw",
            "a.b.clean",
            "a.b.clean",
            "fresh.raw",
            "fresh.clean",
            "new.raw",
            "orphan.clean",
        ],
        operation_name=[
            "WRITE",
            "WRITE",
            "OPTIMIZE",
            "WRITE",
            "WRITE",
            "WRITE",
            "WRITE",
        ],
        commit_time=[
            NOON,
            NOON.replace(hour=11),
            NOON.replace(hour=13),
            NOON,
            NOON,
            NOON,
            NOON,
        ],
    )
    stale_df = find_stale_tables(history_df, "raw", "clean")
    assert collect_sorted_rows(stale_df, "database_name", "seconds_behind") == [
        ("a.b", 3_600),
        ("new", None),
    ]


def test_null_patterns_list_raw_columns_in_schema_order(spark):
    raw_trips = [
        make_trip(),
        make_trip(seconds=None),
        *[make_trip(airport_fee=None, passenger_count=None)] * 2,
    ]
    patterns = collect_sorted_rows(
        summarize_null_patterns(make_raw_trips_df(spark, raw_trips), YELLOW_SPEC),
        "null_columns",
        "row_count",
        "valid_rows",
    )
    assert patterns == [
        ("passenger_count,airport_fee", 2, 2),
        ("tpep_dropoff_datetime", 1, 0),
    ]


def test_corrections_exclude_deleted_inserted_and_ambiguous_trips(spark):
    existing_trips = [
        make_trip(vendorid=None, passenger_count=None),
        make_trip(vendorid=1),
        make_trip(vendorid=4),
    ]
    reissued_trips = [
        make_trip(vendorid=None, tip_amount=4.5, store_and_fwd_flag=None),
        make_trip(vendorid=7),
    ]
    reissued_trips += [
        make_trip(vendorid=4, extra=2.0),
        make_trip(vendorid=4, extra=3.0),
    ]
    assert collect_sorted_rows(
        summarize_column_corrections(
            diff_rows(
                make_raw_trips_df(spark, existing_trips),
                make_raw_trips_df(spark, reissued_trips),
            ),
            RAW_KEY,
        )
    ) == [
        ("passenger_count", 1, 1, 0, None),
        ("store_and_fwd_flag", 1, 0, 1, None),
        ("tip_amount", 1, 0, 0, 1.5),
    ]


def test_month_is_restated_only_if_published_average_changes(spark):
    batches = {
        "start": [make_trip(APRIL)],
        "next": [make_trip(APRIL, total_amount=30.0), make_trip()],
        "last": [make_trip()],
    }
    result_df = compute_restatements(
        {
            name: YELLOW_SPEC.passing(make_raw_trips_df(spark, trips))
            for name, trips in batches.items()
        }
    )
    assert collect_sorted_rows(result_df) == [
        ("last", 2023, 5, 1, 1, 20.0, 20.0, False),
        ("next", 2023, 4, 1, 1, 20.0, 25.0, True),
    ]


def test_mix_and_price_effects_sum_to_change_in_average(spark):
    april_trips = [make_trip(APRIL, total_amount=10.0)] * 3 + [
        make_trip(APRIL, ratecodeid=2.0, total_amount=70.0)
    ]
    may_trips = [
        make_trip(total_amount=14.0),
        make_trip(ratecodeid=None, total_amount=50.0),
    ]
    trips_df = YELLOW_SPEC.passing(
        make_raw_trips_df(spark, april_trips + may_trips), "ratecodeid"
    )
    effects = collect_sorted_rows(
        mix_and_price_effects(trips_df, "ratecodeid"),
        "ratecodeid",
        "mix_effect",
        "price_effect",
    )
    assert_same_rows(effects, [(None, 25.0, 0.0), (1.0, -3.0, 2.5), (2.0, -17.5, 0.0)])
    assert sum(mix + price for _, mix, price in effects) == 32.0 - 25.0
