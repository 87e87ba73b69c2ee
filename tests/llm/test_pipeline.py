"""End-to-end tests for the corpus pipeline stages. The email address used here is fake."""

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from meterlake.llm import queries
from meterlake.llm.tokenization import decode_documents
from meterlake.sources.scratch import materialize
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    LABEL_SCHEMA,
    replace_words,
    make_low_quality_text,
    make_prose,
    table,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = make_prose(999, 30)


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(docs_df: DataFrame, labels: list[tuple]) -> str:
        labels_df = table(spark, labels, LABEL_SCHEMA)
        benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
        for name, df in {
            "documents": docs_df,
            "labels": labels_df,
            "benchmark": benchmark_df,
        }.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_inputs


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, folder_with):
    clean_docs = [(n, make_prose(n, 80 + n)) for n in range(60)]
    low_quality_docs = [(n, make_low_quality_text(n)) for n in range(100, 130)]
    duplicates = [
        (200, clean_docs[3][1]),
        (201, replace_words(clean_docs[50][1], [40])),
    ]
    contaminated_doc = (202, f"{make_prose(202)} {BENCHMARK_ITEM}")
    pii_doc = (203, f"{make_prose(203)} ann@example.org")
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 120)]
    data_dir = folder_with(
        table(
            spark,
            [*clean_docs, *low_quality_docs, *duplicates, contaminated_doc, pii_doc],
        ),
        labels,
    )
    corpus_pipeline.main([data_dir, f"{data_dir}/tokens"])
    decoded_df = decode_documents(
        spark.read.parquet(f"{data_dir}/tokens"), queries.tokenizer_path()
    )
    assert collect_sorted_rows(decoded_df) == [
        *clean_docs,
        (203, f"{make_prose(203)} [EMAIL]"),
    ]


def test_stages_handle_edge_cases_and_filters_preserve_schema(
    spark, folder_with, odd_docs, odd_rows
):
    data_dir = folder_with(odd_docs, [])
    docs_df = odd_docs
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == odd_docs.dtypes
    expected = [None, -10, 1, 4, 5, 6, 6, 7, 8, 9] if odd_rows else []
    assert collect_sorted_rows(encode(spark, docs_df, data_dir), "doc_id") == [
        (doc_id,) for doc_id in expected
    ]
