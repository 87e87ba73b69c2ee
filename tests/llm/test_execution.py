"""Test that the operators have scalable physical plans, bounded batch sizes and correct results after task retries."""

import re

import pyarrow as pa
import pytest

from meterlake.llm import execution, queries
from meterlake.llm.substring_dedup import remove_duplicate_substrings
from meterlake.llm.warc import read_archives, write_archives
from tests.llm.brute_force import remove_repeated_windows
from tests.llm.corpus import PAGE_SCHEMA, make_prose, table
from tests.support import get_data_dir, capture_physical_plans, collect_sorted_rows
from tests.test_task_failures import fail_first_task_attempt

JVM_ONLY_QUERIES = [queries.risk_controlled_quality, queries.url_verdicts]
QUERIES_WITH_JOINS = [
    queries.near_duplicates,
    queries.language_model_scores,
    queries.repeated_passages,
]


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + QUERIES_WITH_JOINS)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(spark, query):
    plans = capture_physical_plans(lambda: query(spark, get_data_dir("sf0.001")))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plans
    )
    assert bool(re.search("Python|Pandas|Arrow", plans)) == (
        query not in JVM_ONLY_QUERIES
    )


def test_slice_batches_splits_by_byte_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(execution, "SLICE_BYTES", 10)
    texts = ["abcd", None, "efgh", "ijkl", "x" * 100, "", "mnop"]
    slices = [
        batch["text"].to_pylist()
        for batch in execution.slice_batches([pa.record_batch({"text": texts})])
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:]]


def test_task_retries_do_not_write_duplicate_records(spark, tmp_path):
    pages_df = table(
        spark,
        [(n, f"http://a.example/{n}", make_prose(n % 10)) for n in range(30)],
        PAGE_SCHEMA,
    )
    write_archives(
        fail_first_task_attempt(pages_df), str(tmp_path / "crawl"), archive_bytes=1
    )
    records = collect_sorted_rows(
        read_archives(spark, str(tmp_path / "crawl")), "page_id", "refers_to"
    )
    assert records == [(n, 20 + n % 10 if n < 20 else None) for n in range(30)]


def test_task_retries_do_not_affect_substring_deduplication(spark):
    rows = [(n, f"{make_prose(n, 120)} {make_prose(100, 30)}") for n in range(30)]
    removed_counts = collect_sorted_rows(
        remove_duplicate_substrings(fail_first_task_attempt(table(spark, rows))),
        "doc_id",
        "n_removed",
    )
    assert removed_counts == [
        (n, 150 - len(remaining_words))
        for n, remaining_words in enumerate(remove_repeated_windows(rows, 20))
    ]
