"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from importlib.resources import files

import pytest

from meterlake import audits, plans, reports, streaming
from meterlake.operators import lookup
from meterlake.queries import all_queries
from meterlake.session import session_settings
from meterlake.sql_definitions import (
    has_sql_definition,
    inline_trip_views,
    load_sql_definition,
)
from tests.support import assert_matches_sql, collect_sorted_rows

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if has_sql_definition(query)
]

QUERIES_WITHOUT_QUARANTINE = [
    plans.green_conform_lenient,
    plans.lakehouse_reopen,
    plans.layer_reconciliation,
    plans.medallion_full_refresh,
    plans.medallion_restart,
    plans.quarantine_ingest,
    plans.quarantine_replay,
    plans.silver_archive_strays,
    plans.silver_upsert_reissue,
    streaming.stream_silver_quarantine,
]

FILE_DEPENDENT_QUERIES = [
    audits.landing_schema_drift,
    plans.bronze_ingest,
    plans.landing_month_range,
    streaming.stream_landing_to_bronze,
    streaming.stream_silver_quarantine,
    streaming.stream_trip_dedup,
]

QUERIES_WITH_LOOKUP = [
    audits.near_duplicate_trip_groups,
    audits.zone_amount_outliers,
    reports.borough_flow_matrix,
    streaming.stream_borough_hourly_passengers,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_query_matches_sql_definition(spark, folder_of, tables, query):
    assert_matches_sql(
        query(spark, folder_of(tables)), folder_of(tables), load_sql_definition(query)
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_QUARANTINE)
def test_query_matches_sql_on_clean_data(spark, folder_of, query):
    assert_matches_sql(
        query(spark, folder_of("spotless")),
        folder_of("spotless"),
        load_sql_definition(query),
    )


@pytest.mark.parametrize("query", FILE_DEPENDENT_QUERIES)
def test_query_matches_sql_on_multi_file_tables(spark, folder_of, query):
    assert_matches_sql(
        query(spark, folder_of("in_parts")),
        folder_of("in_parts"),
        load_sql_definition(query),
    )


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUP)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, folder_of, monkeypatch, query
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            query(spark, folder_of("awkward")),
            folder_of("awkward"),
            load_sql_definition(query),
        )


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_dimension_members_match_sql_and_have_unique_non_null_keys(
    spark, folder_of, tables
):
    members_df = plans.gold_star_schema(spark, folder_of(tables))
    expected_sql = inline_trip_views(
        files(plans).joinpath("sql", "star_members_without_keys.sql").read_text()
    )
    assert_matches_sql(members_df.drop("member_key"), folder_of(tables), expected_sql)
    keys = collect_sorted_rows(members_df, "dimension", "member_key")
    assert len(set(keys)) == len(keys) and all(key is not None for _, key in keys)
