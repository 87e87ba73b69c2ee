"""Test the timestamp, numeric, hashing and SQL quoting helpers."""

from datetime import datetime, timedelta
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    epoch_micros,
    epoch_seconds,
    in_months,
    start_of_hour,
)
from meterlake.functions.hashing import checksum, row_hash
from meterlake.functions.numbers import to_cents, exact_product, rounded_mean
from meterlake.functions.quoting import quoted_name, quote_string_literal
from tests.support import make_df, collect_sorted_rows

EDGE_CASE_TIMESTAMPS = [
    datetime(1901, 1, 1, 0, 0, 0, 1),
    datetime(1969, 12, 31, 23, 59, 58),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2023, 3, 12, 2, 30, 0, 999_999),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(9999, 12, 31, 23, 59, 59, 1),
]


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    result_df = make_df(spark, t=EDGE_CASE_TIMESTAMPS).select(
        epoch_seconds("t"), epoch_micros("t"), start_of_hour("t")
    )
    epoch_offsets = {
        timestamp: timestamp - datetime(1970, 1, 1)
        for timestamp in EDGE_CASE_TIMESTAMPS
    }
    hour_start_fields = {"minute": 0, "second": 0, "microsecond": 0}
    assert collect_sorted_rows(result_df) == [
        (
            offset // timedelta(seconds=1),
            offset // timedelta(microseconds=1),
            timestamp.replace(**hour_start_fields),
        )
        for timestamp, offset in epoch_offsets.items()
    ]


def test_month_range_can_end_in_december(spark):
    assert collect_sorted_rows(
        make_df(spark, t=EDGE_CASE_TIMESTAMPS).where(in_months("t", 2023, 11, 12))
    ) == [(EDGE_CASE_TIMESTAMPS[4],), (EDGE_CASE_TIMESTAMPS[5],)]


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = [
        (0.125, 13),
        (-0.125, -13),
        (0.025, 3),
        (1.005, 100),
        (19.99, 1999),
        (-0.0, 0),
    ]
    expected += [(nan, None), (-inf, None)]
    amounts_df = make_df(
        spark,
        position=list(range(len(expected))),
        amount=[amount for amount, _ in expected],
    )
    assert collect_sorted_rows(
        amounts_df.select("position", to_cents("amount"))
    ) == list(enumerate(cents for _, cents in expected))


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1.0, 1.01], 1.01),
        ([2.675 - 5e-10], 2.68),
        ([2.675 - 5e-9], 2.67),
        ([-1.0, -1.01], -1.01),
    ],
)
def test_rounded_mean_treats_near_ties_as_ties(spark, values, mean):
    assert (
        make_df(spark, value=[*values, None]).agg(rounded_mean("value")).first()[0]
        == mean
    )


def test_products_of_large_counts_are_exact(spark):
    count = 10**13 + 1
    assert (
        spark.range(1).select(exact_product(F.lit(count), F.lit(count))).first()[0]
        == count * count
    )


def test_row_hash_distinguishes_null_positions(spark):
    assert (
        make_df(spark, a=[1, None], b=[None, 1])
        .select(row_hash("a", "b"))
        .distinct()
        .count()
        == 2
    )


def test_checksum_ignores_row_order_and_duplicates_do_not_cancel(spark):
    original, reordered, changed = (
        make_df(spark, n=values).agg(checksum("n")).first()
        for values in ([1, 2, 2], [2, 1, 2], [1, 3, 3])
    )
    assert original == reordered != changed


def test_quoting_preserves_special_characters(spark):
    text = "it's a \\ ${spark.app.name}\n"
    name = "a.b `c`"
    assert spark.sql(
        f"SELECT {quote_string_literal(text)} AS {quoted_name(name)}"
    ).first().asDict() == {name: text}
