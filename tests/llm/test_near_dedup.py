"""Test Order MinHash sketches and compare near-duplicate clusters with brute-force pairwise alignment."""

import random

import numpy as np
import pytest

from meterlake.llm import near_dedup, queries
from meterlake.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from meterlake.llm.order_minhash import OrderMinHash
from tests.llm import brute_force
from tests.llm.corpus import replace_words, make_prose, read_shared_rows, table
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


def expected_cluster_labels(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, brute_force.near_duplicate_clusters(rows))
    ]


def make_near_duplicate_docs() -> list[tuple]:
    """Generate documents by applying a few word edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = [make_prose(seed, 160) for seed in range(4)]
    for i in range(200):
        words = rng.choice(texts).split()
        for position in rng.sample(range(len(words)), rng.randint(1, 6)):
            words[position : position + rng.randint(0, 2)] = [f"new{i}"] * rng.randint(
                0, 2
            )
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_clusters_match_brute_force_on_shared_corpus(spark):
    expected = expected_cluster_labels(
        read_shared_rows("sf0.01", "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_sorted_rows(queries.near_duplicates(spark, get_data_dir("sf0.01"))),
        expected,
    )


def test_clusters_match_brute_force_on_chained_edits(spark):
    rows = make_near_duplicate_docs()
    assert collect_sorted_rows(
        cluster_near_duplicates(table(spark, rows))
    ) == expected_cluster_labels(rows)


@pytest.fixture
def one_bucket() -> OrderMinHash:
    """Return a worst-case MinHash that assigns every text to the same bucket."""

    class SingleBucketMinHash(OrderMinHash):
        def sketch(self, text: str) -> np.ndarray:
            return np.zeros(1, np.int64)

    return SingleBucketMinHash()


@pytest.fixture
def aligned(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs aligned in each verification step."""

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return pair_counts


def test_clusters_match_brute_force_when_all_texts_share_one_bucket(
    spark, one_bucket, aligned, monkeypatch
):
    monkeypatch.setattr(near_dedup, "FIRST_PROBES", 1)
    rows = make_near_duplicate_docs()
    assert collect_sorted_rows(
        cluster_near_duplicates(table(spark, rows), one_bucket)
    ) == expected_cluster_labels(rows)
    assert len(aligned) > 2


def test_unrelated_bucket_representative_does_not_cause_all_pairs_comparison(
    spark, one_bucket, aligned
):
    rows = [
        (0, "short"),
        *(
            (n, f"{make_prose(1, 100)} {make_prose(n + 1, n % 12)}")
            for n in range(1, 600)
        ),
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(table(spark, rows), one_bucket)
    ) == [(n, min(n, 1)) for n in range(600)]
    assert sum(aligned) < 20 * len(rows)


def test_large_clusters_and_shared_boilerplate_need_few_alignments(spark, aligned):
    exact_duplicates = [(n, make_prose(1)) for n in range(600)]
    variants = [
        (n, replace_words(make_prose(2), [n % 120], n)) for n in range(600, 1200)
    ]
    boilerplate_docs = [
        (n, f"{make_prose(3, 80)} {make_prose(n, 40)}") for n in range(1200, 1800)
    ]
    cluster_labels = collect_sorted_rows(
        cluster_near_duplicates(
            table(spark, exact_duplicates + variants + boilerplate_docs)
        )
    )
    assert cluster_labels == [
        (n, n if n >= 1200 else n // 600 * 600) for n in range(1800)
    ]
    assert sum(aligned) < 10 * len(cluster_labels)


def test_sketches_and_verification_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=400)
    parts = [make_prose(seed, 200) for seed in range(6)]
    text = " ".join(parts)
    variants = {
        "edited": replace_words(text, range(0, 1200, 200)),
        "reversed": " ".join(parts[::-1]),
        "twice": f"{text} {text}",
    }
    match_rates = {
        name: (minhash.sketch(text) == minhash.sketch(variant)).mean()
        for name, variant in variants.items()
    }
    assert (
        match_rates["edited"] > 0.75
        and match_rates["reversed"] < 0.1
        and match_rates["twice"] < 0.2
    )
    assert [minhash.are_near(text, variant) for variant in variants.values()] == [
        True,
        False,
        False,
    ]


def test_pairs_at_threshold_are_near_duplicates_and_share_a_bucket():
    minhash = OrderMinHash()
    texts = [make_prose(seed, 139) for seed in range(300)]
    threshold_pairs = [(text, replace_words(text, [10, 50, 90])) for text in texts]
    assert all(minhash.are_near(*pair) for pair in threshold_pairs)
    assert not any(
        minhash.are_near(text, replace_words(text, [0, 10, 50, 90])) for text in texts
    )
    assert (
        sum((minhash.sketch(a) == minhash.sketch(b)).any() for a, b in threshold_pairs)
        == 300
    )


def test_assigns_a_cluster_to_every_edge_case_row(odd_docs, odd_rows):
    expected = [
        (doc_id, doc_id if brute_force.split_words(text) else 1)
        for doc_id, text in odd_rows
    ]
    assert_same_rows(collect_sorted_rows(cluster_near_duplicates(odd_docs)), expected)


def test_dedup_keeps_one_full_row_per_cluster_on_edge_cases(odd_docs, odd_rows):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = {
        (doc_id, text)
        for doc_id, text in odd_rows
        if doc_id == 1 or brute_force.split_words(text)
    }
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "digest"),
        [(*row, "own digest") for row in expected],
    )


def test_long_texts_are_compared_without_truncation():
    text = make_prose(1, 30_000)
    words = text.split()
    assert OrderMinHash().are_near(
        text, " ".join(word for position, word in enumerate(words) if position % 100)
    )
    assert not OrderMinHash().are_near(
        text, " ".join(words[:23_000]) + " " + make_prose(2, 7_000)
    )
