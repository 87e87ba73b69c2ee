"""Test that corpus queries with a SQL definition match the result of running that SQL in DuckDB."""

import pytest

from meterlake.llm import queries
from meterlake.sql_definitions import load_sql_definition
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, PAGE_SCHEMA
from tests.support import assert_matches_sql, get_data_dir, write_parquet

pytestmark = pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.warc_round_trip]
)


def test_query_matches_sql_on_shared_tables(spark, query):
    assert_matches_sql(
        query(spark, get_data_dir("sf0.01")),
        get_data_dir("sf0.01"),
        load_sql_definition(query),
    )


def test_query_matches_sql_on_null_empty_long_and_duplicate_texts(
    spark, tmp_path, query
):
    rows = list(enumerate(text for _, text in EDGE_CASE_DOCUMENTS))
    write_parquet(
        tmp_path / "documents.parquet",
        [{"doc_id": n, "text": text} for n, text in rows],
        DOCUMENT_SCHEMA,
    )
    write_parquet(
        tmp_path / "pages.parquet",
        [{"page_id": n, "html": text} for n, text in rows],
        PAGE_SCHEMA,
    )
    assert_matches_sql(
        query(spark, str(tmp_path)), str(tmp_path), load_sql_definition(query)
    )
