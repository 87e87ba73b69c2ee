"""Compare generic operators with brute-force results on small random inputs with skewed keys and nulls."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from math import ceil, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake import audits, reports
from meterlake.operators.clipping import sigma_clip
from meterlake.operators.components import connected_components
from meterlake.operators.intervals import daily_peak_overlap
from meterlake.operators.keyed import deduplicate_by_key, diff_rows, merge
from meterlake.operators.lookup import Lookup
from meterlake.operators.ordered import (
    exact_quantiles,
    gaps,
    magnitude_block,
    with_next_marked,
    with_previous,
)
from meterlake.operators.page_rank import page_rank
from meterlake.operators.profile import column_profile
from meterlake.operators.proximity import cluster_by_proximity
from meterlake.sources.scratch import materialize
from tests.support import (
    NOON,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)


def make_skewed_rows(seed: int, values: range, count: int = 400) -> list[tuple]:
    choice = random.Random(seed).choice
    return [
        (choice(["hot", "hot", "hot", "cold", None]), choice(values))
        for _ in range(count)
    ]


def make_df_from_rows(spark, rows: list[tuple], *column_names: str):
    return make_df(spark, **dict(zip(column_names, map(list, zip(*rows)))))


def sort_values_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def expected_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


@pytest.mark.parametrize("blocked", [False, True])
def test_exact_quantiles(spark, blocked):
    rows = make_skewed_rows(1, range(-300, 300))
    quantiles = {
        "first": Fraction(1, 1000),
        "half": Fraction(1, 2),
        "most": Fraction(9, 10),
        "last": Fraction(1),
    }
    block = magnitude_block("value", 4) if blocked else None
    df_with_null = make_df_from_rows(spark, [*rows, ("hot", None)], "key", "value")
    result = exact_quantiles(df_with_null, ["key"], "value", quantiles, block)
    expected = [
        (
            key,
            len(values),
            *(values[ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for key, values in sort_values_by_key(rows).items()
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("blocked", [False, True])
def test_histogram_quantiles_match_row_quantiles_with_single_shuffle(spark, blocked):
    rows = [*make_skewed_rows(6, range(-30, 30)), ("hot", None), ("only null", None)]
    quantiles = {"half": Fraction(1, 2), "most": Fraction(9, 10)}
    block = magnitude_block("value", 4) if blocked else None
    histogram_df = make_df_from_rows(
        spark,
        [(*row, count) for row, count in Counter(rows).items()],
        "key",
        "value",
        "count",
    )
    result = exact_quantiles(
        materialize(histogram_df),
        ["key"],
        "value",
        quantiles,
        block,
        "count",
        counted=True,
    )
    expected = exact_quantiles(
        make_df_from_rows(spark, rows, "key", "value"),
        ["key"],
        "value",
        quantiles,
        block,
    )
    assert_same_rows(map(tuple, result.collect()), collect_sorted_rows(expected))
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1 and not re.search(
        r"HashAggregate\(keys=\[key#\d+, value#", final_plan
    )


def test_previous_rows_are_found_across_blocks(spark):
    rows = list(set(make_skewed_rows(2, range(2_000))))
    result = with_previous(
        make_df_from_rows(spark, rows, "key", "at"),
        ["key"],
        "at",
        [],
        F.expr("at div 20"),
    )
    expected = [
        (key, current, previous)
        for key, values in sort_values_by_key(rows).items()
        for previous, current in pairwise([None, *values])
    ]
    assert_same_rows(
        collect_sorted_rows(result.selectExpr("key", "at", "previous.at AS before")),
        expected,
    )


def test_next_marked_rows_are_found_across_blocks_with_null_keys_and_sort_values(spark):
    def find_next_marked(key: str | None, position: int | None) -> int | None:
        return min(
            (
                p
                for k, p, marked in rows
                if marked and k == key and (position is None or p > position)
            ),
            default=None,
        )

    rows = [
        (key, position, {0: True, 1: None}.get(position % 7, False))
        for key, position in set(make_skewed_rows(5, range(2_000)))
    ]
    rows += [("hot", None, False), ("never marked", 3, False)]
    df = make_df_from_rows(spark, rows, "key", "at", "marked").withColumn(
        "stretch", F.expr("at div 20")
    )
    result = with_next_marked(df, ["key"], "at", "marked", F.col("stretch"))
    assert_same_rows(
        collect_sorted_rows(result.drop("stretch")),
        [(*row, find_next_marked(*row[:2])) for row in rows],
    )


@pytest.mark.parametrize(("repeats", "copies"), [(2, [1, 1]), (100, [100])])
def test_duplicate_rows_are_aggregated_only_if_a_block_is_skewed(
    spark, repeats, copies
):
    rows = [("key", position, True) for position in range(400)] + [
        ("key", 7, False)
    ] * repeats
    df = make_df_from_rows(spark, rows, "key", "at", "marked")
    result = with_next_marked(
        df, ["key"], "at", "marked", F.expr("at div 4"), copies="copies"
    )
    assert collect_sorted_rows(result.where("NOT marked"), "next_marked", "copies") == [
        (8, count) for count in copies
    ]


def test_gaps(spark):
    rows = make_skewed_rows(3, range(-1_000, 1_000))
    expected = [
        (key, a, b)
        for key, values in sort_values_by_key(rows).items()
        for a, b in pairwise(values)
        if b - a > 10
    ]
    assert_same_rows(
        collect_sorted_rows(
            gaps(make_df_from_rows(spark, rows, "key", "at"), ["key"], "at", 10)
        ),
        expected,
    )


def test_daily_peak_overlap_handles_adjacent_and_multi_day_intervals(spark):
    def make_ts(day: int, hour: int) -> datetime:
        return datetime(2023, 3, day, hour)

    intervals = [
        (make_ts(11, 9), make_ts(14, 0)),
        (make_ts(12, 1), make_ts(12, 2)),
        (make_ts(12, 2), make_ts(12, 3)),
        (make_ts(13, 5), make_ts(13, 5)),
    ]
    assert collect_sorted_rows(
        daily_peak_overlap(
            make_df_from_rows(spark, intervals, "opens", "closes"), "opens", "closes"
        )
    ) == [
        (date(2023, 3, 11), 1, make_ts(11, 9), 1),
        (date(2023, 3, 12), 2, make_ts(12, 1), 3),
        (date(2023, 3, 13), 1, make_ts(13, 0), 1),
    ]


def test_deduplicate_by_key_ranks_null_lowest_and_nan_highest(spark):
    rows = [
        (None, 5.0, 1),
        (None, nan, None),
        (1, None, 9),
        (1, 2.0, None),
        (1, 2.0, 3),
        (2, None, None),
    ]
    deduplicated_df = deduplicate_by_key(
        make_df_from_rows(spark, rows, "key", "amount", "heads"),
        ["key"],
        ["amount", "heads"],
    )
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [(None, nan, None, 2), (1, 2.0, 3, 3), (2, None, None, 1)],
    )


def test_merge_matches_null_keys_and_compares_null_values(spark):
    target_df = make_df(spark, key=[None, 1, 2, 3, 4], value=[1.0, None, nan, 3.0, 4.0])
    source_df = make_df(
        spark, key=[None, 1, 2, 3, 5], value=[2.0, None, nan, None, None]
    )
    expected = [(None, 2.0, "updated"), (1, None, "unchanged"), (2, nan, "unchanged")]
    expected += [(3, None, "updated"), (4, 4.0, "unchanged"), (5, None, "inserted")]
    assert_same_rows(
        collect_sorted_rows(merge(target_df, source_df, ["key"], ["value"])), expected
    )


def test_diff_rows_compares_numbers_by_value(spark):
    old_df = make_df(spark, n=[0, 1, 1, None])
    new_df = make_df(spark, n=[-0.0, 1.0, None, 2.5])
    assert collect_sorted_rows(diff_rows(old_df, new_df)) == [(1.0, 2, 1), (2.5, 0, 1)]


@pytest.mark.parametrize(
    ("limit_bytes", "join"), [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit_bytes, join):
    rows = make_skewed_rows(4, range(9))
    names = {"hot": "x" * 2_000, "unused": "y"}
    lookup = Lookup.of(
        make_df_from_rows(spark, list(names.items()), "key", "name"), limit_bytes
    )
    joined_df = lookup.join_to(
        make_df_from_rows(spark, rows, "key", "value").repartition(5), ["key"]
    )
    assert join in get_physical_plan(joined_df)
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(key, value, names.get(key)) for key, value in rows],
    )


def test_column_profile_counts_distinct_large_integers_and_decimals_without_precision_loss(
    spark,
):
    df = make_df(
        spark,
        big=[2**60, 2**60 + 1],
        exact=[Decimal(2**70), Decimal(2**70 + 1)],
        flag=[True, None],
    )
    profile = collect_sorted_rows(
        column_profile(df), "column_name", "null_count", "distinct_count"
    )
    assert profile == [("big", 0, 2), ("exact", 0, 2), ("flag", 1, 1)]


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(300), 300)
    edges = [*pairwise(nodes[:120]), *((nodes[120], leaf) for leaf in nodes[121:220])]
    edges += [
        *pairwise([*nodes[220:230], nodes[220]]),
        (nodes[240], nodes[240]),
        edges[0],
    ]
    expected = [
        (node, min(members))
        for members in expected_connected_components(nodes, edges)
        for node in members - {min(members)}
    ]
    assert_same_rows(
        collect_sorted_rows(
            connected_components(make_df_from_rows(spark, edges, "a", "b"))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("seed", "spread", "step"), [(1, 60, 1), (2, 400, 0.25), (3, 9_000_000, 0.00001)]
)
@pytest.mark.parametrize(
    ("corner", "hours"),
    [(NOON, 1), (datetime(1970, 1, 1), 1), (datetime(1970, 1, 1), 0)],
)
def test_cluster_by_proximity_across_hour_boundaries(
    spark, corner, hours, seed, spread, step
):
    rng = random.Random(seed)

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(
            seconds=rng.randint(-spread // 2, spread // 2) * step
        )

    records = [
        (
            rng.choice([1, 1, None]),
            add_jitter(corner),
            add_jitter(corner + timedelta(hours=hours)),
        )
        for _ in range(260)
    ]
    records += records[:15]

    def are_neighbors(a: tuple, b: tuple) -> bool:
        return a[0] == b[0] and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= timedelta(
            seconds=5
        )

    indices = range(len(records))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if are_neighbors(records[a], records[b])
    ]
    clusters = [
        [records[i] for i in members]
        for members in expected_connected_components(indices, edges)
    ]
    expected = [
        (*min(cluster), max(cluster)[1], len(cluster))
        for cluster in clusters
        if len(cluster) > 1
    ]
    result = cluster_by_proximity(
        make_df_from_rows(spark, records, "key", "opens", "closes"),
        ["key"],
        "opens",
        "closes",
        5,
    )
    assert_same_rows(collect_sorted_rows(result), expected)


def test_multi_hour_chain_forms_single_cluster(spark):
    starts = [NOON + timedelta(seconds=5 * i) for i in range(9_000)]
    df = make_df(
        spark,
        key=[1] * len(starts),
        opens=starts,
        closes=[s + timedelta(minutes=7) for s in starts],
    )
    clusters = collect_sorted_rows(
        cluster_by_proximity(df, ["key"], "opens", "closes", 5)
    )
    assert clusters == [(1, NOON, NOON + timedelta(minutes=7), starts[-1], len(starts))]


def expected_page_rank(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)), dtype=int)
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = transition_matrix / transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15) / len(nodes),
    )
    return list(
        zip(
            nodes,
            weights.sum(axis=1).tolist(),
            weights.sum(axis=0).tolist(),
            scores.tolist(),
        )
    )


@pytest.mark.parametrize(
    "edges", [[(7, 7, 1)], [(1, 2, 3)], [(1, 2, 1), (2, 1, 1), (3, 1, 5), (3, 4, 1)]]
)
def test_page_rank_with_self_loops_dangling_nodes_and_cycles(spark, edges):
    assert_same_rows(
        collect_sorted_rows(
            page_rank(make_df_from_rows(spark, edges, "source", "target", "weight"))
        ),
        expected_page_rank(edges),
    )


@pytest.mark.parametrize("tables", ["sf0.001", "awkward", "empty"])
def test_zone_flow_rank_matches_closed_form_page_rank(spark, folder_of, tables):
    routes_sql = "SELECT pulocationid, dolocationid, 1 FROM valid_trips WHERE pulocationid + dolocationid IS NOT NULL"
    expected = expected_page_rank(fetch_sql_rows(folder_of(tables), routes_sql))
    assert_same_rows(
        collect_sorted_rows(reports.zone_flow_rank(spark, folder_of(tables))), expected
    )


def expected_clipping_results(rows: list[tuple], max_passes: int = 20) -> list[tuple]:
    results = []
    for key, values in sort_values_by_key(rows).items():
        value_counts = Counter(map(Fraction, values))
        for passes in range(max_passes + 1):
            mean = (
                sum(value * count for value, count in value_counts.items())
                / value_counts.total()
            )
            variance = (
                sum(
                    (value - mean) ** 2 * count for value, count in value_counts.items()
                )
                / value_counts.total()
            )
            inlier_counts = Counter(
                {
                    value: count
                    for value, count in value_counts.items()
                    if (value - mean) ** 2 <= 16 * variance
                }
            )
            if inlier_counts == value_counts or passes == max_passes:
                break
            value_counts = inlier_counts
        results.append(
            (
                key,
                len(values),
                value_counts.total(),
                passes,
                float(mean),
                float(min(value_counts)),
                float(max(value_counts)),
            )
        )
    return results


def test_sigma_clip_edge_cases(spark):
    groups = {
        "all equal": [0.1] * 70,
        "exactly four sigmas": [70.0] * 16 + [70.01],
        "exactly four sigmas below": [52.3] * 32 + [7.7] * 2,
        "huge sentinel": [10.0, 10.5, 11.0] * 30 + [1e15],
        "low outlier": [1e6, 1e6 + 0.01] * 40 + [0.01],
        "never settles": [1.0] * 50 + [10.0**power for power in range(1, 9)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = sigma_clip(
        make_df_from_rows(spark, rows, "key", "amount"),
        "key",
        "amount",
        sigmas=4,
        max_passes=3,
    )
    assert_same_rows(
        collect_sorted_rows(result), expected_clipping_results(rows, max_passes=3)
    )


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_zone_amount_clipping_matches_exact_arithmetic(spark, folder_of, tables):
    amounts_sql = "SELECT pulocationid, total_amount FROM valid_trips WHERE pulocationid NOTNULL AND isfinite(total_amount)"
    expected = expected_clipping_results(fetch_sql_rows(folder_of(tables), amounts_sql))
    assert_same_rows(
        collect_sorted_rows(audits.zone_amount_clipping(spark, folder_of(tables))),
        expected,
    )
