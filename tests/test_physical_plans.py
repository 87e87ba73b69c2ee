"""Physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from meterlake import audits, models, reports
from meterlake.session import session_settings
from tests.support import get_data_dir, get_physical_plan, capture_physical_plans

READ_ONLY_QUERIES = [
    getattr(package, name)
    for package in (audits, reports, models)
    for name in package.__all__
]


def get_query_plan(spark, query) -> str:
    return get_physical_plan(query(spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_plans_avoid_cross_joins_python_udfs_and_single_partition_sorts(spark, query):
    plan = capture_physical_plans(lambda: query(spark, get_data_dir("sf0.001")))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_monthly_average_total_prunes_scan_to_five_conformed_columns(spark):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(spark, reports.monthly_average_total),
    )
    assert len(read_schema.split(",")) == 5


def test_hourly_average_passengers_pushes_down_month_filter(spark):
    [pushed_filters] = re.findall(
        r"PushedFilters: \[(.*?)\]",
        get_query_plan(spark, reports.hourly_average_passengers),
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-05-01" in pushed_filters
    assert "LessThan(tpep_pickup_datetime,2023-06-01" in pushed_filters


def test_trip_quality_labels_uses_single_codegen_stage(spark):
    plan_nodes = re.findall(
        ".*(?:Project|Filter) .*", get_query_plan(spark, audits.trip_quality_labels)
    )
    assert plan_nodes and all("*(1)" in node for node in plan_nodes)


@pytest.mark.parametrize(
    "query",
    [
        audits.fare_component_audit,
        audits.missing_value_patterns,
        audits.reissue_changes,
        models.trip_anomaly_scores,
    ],
)
def test_widest_queries_stay_within_jit_method_size_limit(spark, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_physical_plan(
            query(spark, get_data_dir("sf0.001")), "codegen"
        )
    # The JVM does not JIT-compile methods larger than 8000 bytes, which makes their stages several times slower.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) <= 8_000
    )


@pytest.mark.parametrize(
    "query", [reports.monthly_top_routes, audits.quarantine_review_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, query):
    assert re.search(r"WindowGroupLimit .* Partial", get_query_plan(spark, query))
