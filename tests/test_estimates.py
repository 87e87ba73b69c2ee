"""Test that sketch and sample estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt
from statistics import fmean, pstdev

import pytest

from meterlake import audits, reports
from meterlake.audits.failures import sample_per_reason
from meterlake.reports.estimates import amount_quantiles, frequent_routes
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["sf0.01", "awkward", "empty"])
def data_dir(request, folder_of) -> str:
    return folder_of(request.param)


def monthly_amounts(data_dir: str) -> dict[tuple, list[float]]:
    query = """
        SELECT pickup_year, pickup_month, list(total_amount ORDER BY total_amount)
        FROM valid_trips WHERE isfinite(total_amount) GROUP BY ALL
    """
    return {
        (year, month): amounts
        for year, month, amounts in fetch_sql_rows(data_dir, query)
    }


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    amounts_by_month = monthly_amounts(data_dir)
    result = collect_sorted_rows(reports.approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*month, p) for month in sorted(amounts_by_month) for p in (25, 50, 75, 90, 99)
    ]
    for year, month, percentile, count, amount in result:
        amounts = amounts_by_month[year, month]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 1 + count / 1000
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_single_month_quantiles_avoid_per_partition_sketches(spark):
    trips_df = spark.range(30_000, numPartitions=300).selectExpr(
        "2023 AS pickup_year",
        "5 AS pickup_month",
        "double(1 + id * 7 % 30000) AS total_amount",
    )
    quantiles_df = amount_quantiles(trips_df, (25, 99))
    assert "percentile_approx" not in get_physical_plan(quantiles_df)
    assert collect_sorted_rows(quantiles_df) == [
        (2023, 5, 25, 30_000, 7_500.0),
        (2023, 5, 99, 30_000, 29_700.0),
    ]


def test_approx_distinct_trip_count_is_within_three_percent(spark, data_dir):
    query = """
        SELECT coalesce(source_table, 'all'), count(*),
               count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid))
        FROM yellow_rows GROUP BY ROLLUP (source_table)
    """
    exact_counts = {name: counts for name, *counts in fetch_sql_rows(data_dir, query)}
    result = collect_sorted_rows(audits.approx_distinct_trips(spark, data_dir))
    assert len(result) == 5
    for name, row_count, estimate in result:
        exact_rows, exact_distinct = exact_counts.get(name, (0, 0))
        assert row_count == exact_rows and abs(estimate - exact_distinct) <= max(
            2, 0.03 * exact_distinct
        )


def assert_heavy_hitter_routes(result_df, route_counts: Counter) -> None:
    estimates = {
        (pickup_id, dropoff_id): estimate
        for pickup_id, dropoff_id, estimate in collect_sorted_rows(result_df)
    }
    max_error = route_counts.total() / 800
    assert {
        route for route, count in route_counts.items() if count >= 2 * max_error
    } <= estimates.keys()
    assert all(
        route_counts[route] >= max_error
        and abs(route_counts[route] - estimate) <= max_error
        for route, estimate in estimates.items()
    )


def test_finds_all_heavy_hitter_routes(spark, data_dir):
    query = "SELECT pulocationid, dolocationid FROM valid_trips WHERE pulocationid + dolocationid IS NOT NULL"
    assert_heavy_hitter_routes(
        reports.approx_heavy_routes(spark, data_dir),
        Counter(fetch_sql_rows(data_dir, query)),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    routes = (
        [(-1, 2**40)] * 251
        + [(pickup_id, 0) for pickup_id in range(99_625)]
        + [(5, 5)] * 124
    )
    trips_df = make_df(
        spark,
        pulocationid=[pickup_id for pickup_id, _ in routes],
        dolocationid=[dropoff_id for _, dropoff_id in routes],
    )
    assert_heavy_hitter_routes(
        frequent_routes(trips_df.coalesce(2), 1 / 400), Counter(routes)
    )


def test_sampled_monthly_average_is_within_sampling_error(spark, data_dir):
    amounts_by_month = monthly_amounts(data_dir)
    result = collect_sorted_rows(reports.sampled_monthly_average(spark, data_dir))
    assert [row[:2] for row in result] == sorted(amounts_by_month)
    for year, month, count, rate, sample_size, estimate in result:
        amounts = amounts_by_month[year, month]
        assert count == len(amounts) and rate == pytest.approx(
            min(1, max(0.1, 200 / count))
        )
        assert abs(sample_size - count * rate) <= 6 * sqrt(count * rate * (1 - rate))
        max_error = 0 if rate == 1 else 6 * pstdev(amounts) / sqrt(sample_size)
        assert estimate == pytest.approx(fmean(amounts), abs=max_error + 1e-9)


def test_samples_up_to_twenty_rows_per_failure_combination(spark, data_dir):
    query = """
        SELECT dq_failures, count(*) OVER (PARTITION BY dq_failures),
               vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount
        FROM bronze_trips WHERE NOT is_valid
    """
    quarantined_rows = fetch_sql_rows(data_dir, query)
    sampled_rows = collect_sorted_rows(audits.quarantine_review_sample(spark, data_dir))
    assert Counter(row[0] for row in sampled_rows) == {
        reasons: min(group_size, 20) for reasons, group_size, *_ in quarantined_rows
    }
    assert Counter(map(repr, sampled_rows)) <= Counter(map(repr, quarantined_rows))


def test_samples_rows_uniformly_within_groups(spark):
    df = spark.range(10_000, numPartitions=3).selectExpr(
        "string(id % 50) AS dq_failures", "id"
    )
    decile_counts = Counter(
        row_id // 1_000
        for (row_id,) in collect_sorted_rows(sample_per_reason(df), "id")
    )
    assert len(decile_counts) == 10 and all(
        60 <= count <= 140 for count in decile_counts.values()
    )
