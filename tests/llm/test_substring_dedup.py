"""Test that De Bruijn graph compaction removes the same words as a brute-force check of every window."""

import random

import pytest

from meterlake.llm import queries
from meterlake.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.brute_force import remove_repeated_windows, sha256, split_words
from tests.llm.corpus import make_prose, read_shared_rows, table
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


def assert_matches_brute_force(result: list, rows: list[tuple], width: int) -> None:
    word_counts = [len(split_words(text)) for _, text in rows]
    expected = [
        (row[0], n, n - len(kept_words), kept_words)
        for row, n, kept_words in zip(
            rows, word_counts, remove_repeated_windows(rows, width)
        )
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
            for row in result
        ],
        expected,
    )


def test_dedup_matches_brute_force_on_shared_corpus(spark):
    docs = read_shared_rows("sf0.01", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in zip(docs, remove_repeated_windows(docs, 20))
    ]
    assert_same_rows(
        collect_sorted_rows(queries.repeated_passages(spark, get_data_dir("sf0.01"))),
        expected,
    )


@pytest.mark.parametrize("width, vocabulary", [(2, 60), (5, 5), (12, 2), (20, 3)])
def test_dedup_matches_brute_force_on_graphs_with_branches_and_cycles(
    spark, width, vocabulary
):
    rng, texts = random.Random(width), []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts).split() if texts else []
            start = rng.randint(0, len(source))
            random_words = [f"w{rng.randrange(vocabulary)}" for _ in range(25)]
            copied_words = source[start : start + rng.randint(15, 45)]
            repeated_words = random_words[: rng.randint(1, 9)] * 7
            words += rng.choice([copied_words, random_words, repeated_words])
        texts.append(rng.choice([" ", "\n"]).join(words))
    rows = list(
        zip(
            rng.sample(range(1000), 160),
            texts + texts[:5] + [f" {text}" for text in texts[5:10]],
        )
    )
    result = remove_duplicate_substrings(table(spark, rows), width).collect()
    assert_matches_brute_force(result, rows, width)

    words = {doc_id: text.split() for doc_id, text in rows}
    for doc_id, (start, end, source, source_start) in (
        (row.doc_id, span) for row in result for span in row.spans
    ):
        assert (source, source_start) < (doc_id, start) and end - start >= width
        assert (
            words[doc_id][start:end]
            == words[source][source_start : source_start + end - start]
        )


def test_dedup_matches_brute_force_on_edge_cases(odd_docs, odd_rows):
    assert_matches_brute_force(
        remove_duplicate_substrings(odd_docs).collect(), odd_rows, 20
    )


def test_handles_duplicate_ids_null_ids_and_texts_near_window_size(spark):
    duplicate_id_rows = [
        (1, f"{make_prose(1, 30)} {make_prose(2)}"),
        (1, f"{make_prose(1, 30)} {make_prose(3)}"),
        (1, f"later {make_prose(1, 30)}"),
    ]
    null_id_rows = [
        (None, make_prose(4)),
        (9, make_prose(4)),
        (None, f"x {make_prose(5)}"),
        (None, make_prose(5)),
        (None, make_prose(5)),
    ]
    boundary_rows = [
        (10 * size + copy, make_prose(size, size))
        for size in (19, 20, 21)
        for copy in (0, 1)
    ]
    rows = [
        *duplicate_id_rows,
        *null_id_rows,
        *boundary_rows,
        (300, "a " * 20),
        (301, "b " * 21),
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(table(spark, rows)).collect(), rows, 20
    )


def test_removes_shared_passage_as_one_span_and_preserves_other_line_breaks(spark):
    rows = [
        (n, f"head{n}\n\nintro{n} {make_prose(0, 60)}\ntail{n}\n") for n in range(500)
    ]
    span = {"start": 2, "end": 62, "source_doc_id": 0, "source_start": 2}
    expected = [
        (0, rows[0][1], []),
        *((n, f"head{n}\n\nintro{n} tail{n}\n", [span]) for n in range(1, 500)),
    ]
    assert (
        collect_sorted_rows(
            remove_duplicate_substrings(table(spark, rows)), "doc_id", "text", "spans"
        )
        == expected
    )
