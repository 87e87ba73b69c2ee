"""Boundary tests for schema conformance and the six data quality rules."""

from datetime import datetime, timedelta
from math import inf, nan

import pytest

from meterlake.audits.selftest import RuleSelfTestError, validate_rules
from meterlake.operators.quality import Rule, with_dq_labels
from meterlake.reports.answers import monthly_average
from meterlake.session import session_settings
from meterlake.trips import (
    GREEN_SPEC,
    RAW_DROPOFF,
    RAW_PICKUP,
    TRIP_RULES,
    YELLOW_SPEC,
    build_fleet_spec,
)
from tests.support import (
    NOON,
    to_green_schema,
    make_df,
    make_raw_trips_df,
    collect_sorted_rows,
    make_trip,
)

SECONDS_PER_DAY = 86_400
SUBSECOND_OFFSET = timedelta(seconds=0.9)

CASES = [
    (make_trip(), []),
    (make_trip(total_amount=-5.0), ["invalid_total_amount"]),
    (make_trip(total_amount=0.0), ["invalid_total_amount"]),
    (make_trip(total_amount=nan), []),
    (make_trip(total_amount=None, passenger_count=None), []),
    (make_trip(passenger_count=0.0), ["invalid_passenger_count"]),
    (make_trip(passenger_count=0.5), ["invalid_passenger_count"]),
    (make_trip(pickup=None), ["null_pickup_datetime"]),
    (make_trip(seconds=None), ["null_dropoff_datetime"]),
    (
        make_trip(pickup=None, seconds=None),
        ["null_pickup_datetime", "null_dropoff_datetime"],
    ),
    (make_trip(seconds=-300), ["invalid_trip_duration"]),
    (make_trip(seconds=0), ["invalid_trip_duration"]),
    (make_trip(seconds=0.000001), []),
    (make_trip(seconds=SECONDS_PER_DAY), []),
    (make_trip(seconds=SECONDS_PER_DAY + 0.9), []),
    (
        make_trip(NOON + SUBSECOND_OFFSET, SECONDS_PER_DAY + 0.1),
        ["trip_duration_too_long"],
    ),
    (
        make_trip(datetime(1969, 12, 31, 12) + SUBSECOND_OFFSET, SECONDS_PER_DAY + 0.1),
        ["trip_duration_too_long"],
    ),
    (
        make_trip(datetime(2023, 3, 11, 12), SECONDS_PER_DAY + 60),
        ["trip_duration_too_long"],
    ),
    (make_trip(datetime(2023, 11, 4, 12), SECONDS_PER_DAY), []),
    (make_trip(datetime(2023, 3, 12, 2, 50), 900), []),
    (make_trip(seconds=2 * SECONDS_PER_DAY), ["trip_duration_too_long"]),
    (
        make_trip(seconds=-300, total_amount=-5.0, passenger_count=0.0),
        ["invalid_total_amount", "invalid_passenger_count", "invalid_trip_duration"],
    ),
]


@pytest.fixture(scope="module")
def cases(spark):
    return make_raw_trips_df(
        spark, [row | {"vendorid": case_id} for case_id, (row, _) in enumerate(CASES)]
    )


def test_labels_failure_reasons_in_rule_order(cases):
    expected = [
        (case_id, reasons, "FAIL" if reasons else "PASS")
        for case_id, (_, reasons) in enumerate(CASES)
    ]
    assert (
        collect_sorted_rows(
            YELLOW_SPEC.labelled(cases), "vendor_id", "dq_failures", "dq_status"
        )
        == expected
    )


def test_every_row_is_either_passing_or_failing(cases):
    reasons_by_case = {
        case_id: ",".join(reasons) for case_id, (_, reasons) in enumerate(CASES)
    }
    assert collect_sorted_rows(YELLOW_SPEC.passing(cases), "vendor_id") == [
        (case_id,) for case_id in reasons_by_case if not reasons_by_case[case_id]
    ]
    assert collect_sorted_rows(
        YELLOW_SPEC.failing(cases), "vendor_id", "dq_failures"
    ) == [item for item in reasons_by_case.items() if item[1]]


def test_preserves_timezone_aware_timestamp_type(spark):
    raw_df = make_raw_trips_df(
        spark, [make_trip(), make_trip(seconds=2 * SECONDS_PER_DAY)]
    )
    tz_aware_df = raw_df.withColumns(
        {name: raw_df[name].cast("timestamp") for name in (RAW_PICKUP, RAW_DROPOFF)}
    )
    labelled_df = YELLOW_SPEC.labelled(tz_aware_df)
    assert dict(labelled_df.dtypes)["pickup_datetime"] == "timestamp"
    assert collect_sorted_rows(labelled_df, "dq_failures") == [
        ([],),
        (["trip_duration_too_long"],),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "misfit", [{"passenger_count": nan}, {"passenger_count": 3e9}, {"vendorid": 2**31}]
)
def test_uncastable_value_fails_job_even_when_unused(spark, ansi, misfit):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="does not fit int"
    ):
        monthly_average(
            YELLOW_SPEC.passing(
                make_raw_trips_df(
                    spark, [make_trip(), make_trip(total_amount=-1.0, **misfit)]
                )
            )
        ).collect()


def test_lenient_spec_quarantines_uncastable_values(spark):
    trips = [
        make_trip(passenger_count=inf, vendorid=2**40, seconds=0),
        make_trip(passenger_count=None),
    ]
    assert collect_sorted_rows(
        GREEN_SPEC.labelled(to_green_schema(make_raw_trips_df(spark, trips))),
        "vendor_id",
        "passenger_count",
        "dq_failures",
    ) == [
        (None, None, ["uncastable_value", "invalid_trip_duration"]),
        (2, None, []),
    ]


def test_labels_any_dataframe_with_custom_or_empty_rules(spark):
    df = make_df(spark, price=[1, -1, None])
    custom_rule = Rule("owner's loss", "price < 0")
    assert collect_sorted_rows(with_dq_labels(df, [custom_rule]), "dq_failures") == [
        ([],),
        ([],),
        (["owner's loss"],),
    ]
    assert collect_sorted_rows(with_dq_labels(df, []), "dq_status") == [("PASS",)] * 3


def test_rejects_duplicate_reasons_and_reasons_with_commas():
    with pytest.raises(ValueError, match="reason of its own"):
        YELLOW_SPEC.with_rules(TRIP_RULES[0])
    with pytest.raises(ValueError, match="commas"):
        Rule("a,b", "true")


def test_self_test_detects_missing_rule(cases):
    validate_rules(cases, YELLOW_SPEC)
    validate_rules(to_green_schema(cases), GREEN_SPEC)
    with pytest.raises(RuleSelfTestError, match="trip_duration_too_long"):
        validate_rules(
            cases, build_fleet_spec(RAW_PICKUP, RAW_DROPOFF, rules=TRIP_RULES[:-1])
        )
