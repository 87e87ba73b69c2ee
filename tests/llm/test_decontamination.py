"""Test that the q-gram filter detects every benchmark leak found by exhaustive alignment."""

import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from meterlake.llm import decontamination, queries
from meterlake.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    Section,
    drop_contaminated,
    find_contamination,
    normalize,
    split_into_sections,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_prose,
    read_shared_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows


def build_index(items: list[str], config: MatchConfig = MatchConfig()) -> PassageIndex:
    sections = [
        Section(n, symbols)
        for n, item in enumerate(items)
        for symbols in split_into_sections(item, config)
    ]
    return PassageIndex(sections, config)


def find_leaks_by_index(index: PassageIndex, text: str) -> dict[int, tuple[int, int]]:
    return {
        item_id: (passages, edits)
        for item_id, _, _, passages, edits in index.leaks(text)
    }


def find_leaks_by_full_alignment(
    items: list[str], text: str
) -> dict[int, tuple[int, int]]:
    """Find leaks using the full edit distance matrix between ``text`` and every 100-character passage of each item."""
    symbols, leaks = normalize(text)[0], {}
    offsets = np.arange(len(symbols) + 1, dtype=np.int16)
    for item_id, item in enumerate(normalize(item)[0] for item in items):
        passages = sliding_window_view(item, min(len(item), 100))
        distances = np.zeros((len(passages), len(offsets)), np.int16)
        for column in passages.T:
            candidate_costs = distances + 1
            candidate_costs[:, 1:] = np.minimum(
                candidate_costs[:, 1:], distances[:, :-1] + (column[:, None] != symbols)
            )
            distances = (
                np.minimum.accumulate(candidate_costs - offsets, axis=1) + offsets
            )
        edits = distances.min(axis=1)
        if num_matches := np.count_nonzero(edits <= passages.shape[1] * 8 // 100):
            leaks[item_id] = (num_matches, edits.min())
    return leaks


def normalize_to_string(text: str) -> str:
    return "".join(map(chr, normalize(text)[0]))


def corrupt_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply up to ``num_edits`` random character insertions, deletions or substitutions to ``text``."""
    characters = list(text)
    for position in rng.sample(range(len(text)), num_edits):
        characters[position : position + rng.randint(0, 1)] = rng.choice(["", "q", "a"])
    return "".join(characters)


@pytest.mark.parametrize("hits_at_once", [decontamination.HITS_AT_ONCE, 40])
def test_qgram_filter_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(7)
    items = [make_prose(1, 7), make_prose(2, 15), make_prose(3, 30), "ha ha ho " * 12]
    index, outcomes = build_index(items), set()
    for seed in range(100, 250):
        item = rng.choice(items)
        leaked_text = corrupt_text(item, rng.randint(0, len(item) // 6), rng)
        text = f"{make_prose(seed, rng.choice([0, 20]))} {leaked_text} {make_prose(-seed, rng.choice([0, 20]))}"
        leaks = find_leaks_by_index(index, text)
        assert leaks == find_leaks_by_full_alignment(items, text)
        outcomes.add(bool(leaks))
    assert outcomes == {True, False}


@pytest.mark.parametrize(
    "passages_per_section", [decontamination.PASSAGES_PER_SECTION, 16]
)
def test_edited_excerpts_match_full_alignment_at_every_offset(
    monkeypatch, passages_per_section
):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_SECTION", passages_per_section)
    rng = random.Random(passages_per_section)
    item = normalize_to_string(make_prose(1, 36))
    index, outcomes = build_index([item]), set()
    for offset in range(len(item) - 99):
        excerpt = corrupt_text(
            item[offset : offset + rng.choice([100, 110, 120])], rng.randint(0, 16), rng
        )
        text = f"{make_prose(offset + 2, rng.choice([0, 5]))} {excerpt} {make_prose(offset + 900, rng.choice([0, 5]))}"
        leaks = find_leaks_by_index(index, text)
        assert leaks == find_leaks_by_full_alignment([item], text)
        outcomes.add(bool(leaks))
    assert outcomes == {True, False}


def test_drops_documents_with_verbatim_excerpt_from_any_offset(spark):
    item = normalize_to_string(make_prose(1, 200))
    rows = [
        (offset, f"{make_prose(2, 9)} {item[offset : offset + 100]} {make_prose(3, 9)}")
        for offset in range(len(item) - 99)
    ]
    clean_df = drop_contaminated(
        table(spark, [*rows, (-1, make_prose(4))]),
        table(spark, [(0, item)], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(-1,)]


def test_detects_leak_at_end_of_long_text_ignoring_case_and_spacing():
    item = make_prose(1, 40)
    prefix = "😀 " + make_prose(2, 100_000) + " "
    leaked_text = item.upper().replace(" ", " -\n ").rstrip(".")
    [(_, start, end, _, edits)] = build_index([item]).leaks(prefix + leaked_text)
    assert (start, end, edits) == (len(prefix), len(prefix + leaked_text), 0)


def test_detects_partial_leak_but_ignores_short_shared_phrase():
    item = make_prose(1, 60)
    assert build_index([item]).leaks(f"{make_prose(2)} {item[90:260]} {make_prose(3)}")
    assert not build_index([item]).leaks(
        f"{make_prose(2)} {item[90:150]} {make_prose(3)}"
    )


def test_detects_all_injected_items_with_few_false_positives(spark):
    items = read_shared_rows("sf0.01", "benchmark", "item_id", "text")
    docs = read_shared_rows("sf0.01", "documents", "doc_id", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    result = queries.benchmark_contamination(spark, get_data_dir("sf0.01")).collect()
    detected = {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
    assert (
        len(result) == len(docs)
        and expected
        and expected <= detected
        and len(detected) <= 1.1 * len(expected)
    )


def test_results_are_independent_of_block_size(spark):
    benchmark_df = table(
        spark, [(n, make_prose(n, 40)) for n in range(3)], BENCHMARK_SCHEMA
    )
    docs_df = table(
        spark,
        [
            (n, f"{make_prose(n + 10)} {make_prose(n, 40)} {make_prose(n + 1, 40)}")
            for n in range(5)
        ],
    )
    single_block_df, multi_block_df = (
        find_contamination(docs_df, benchmark_df, MatchConfig(block_passages=size))
        for size in (100, 4)
    )
    assert collect_sorted_rows(single_block_df) == collect_sorted_rows(multi_block_df)
    assert [len(leaks) for *_, leaks in collect_sorted_rows(single_block_df)] == [
        2,
        2,
        1,
        0,
        0,
    ]


def test_benchmark_is_normalized_and_indexed_only_on_executors(spark, monkeypatch):
    # Python workers re-import the module, so these functions are removed only on the driver.
    monkeypatch.delattr(decontamination, "normalize")
    monkeypatch.delattr(decontamination, "window_hashes")
    benchmark_df = table(
        spark, [(n, make_prose(n, 40)) for n in range(20)], BENCHMARK_SCHEMA
    )
    docs_df = table(spark, [(n, make_prose(n, 40)) for n in range(22)])
    result_df = find_contamination(
        docs_df, benchmark_df, MatchConfig(block_passages=30)
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "contaminated"),
        [(n, n < 20) for n in range(22)],
    )


def test_blocks_are_bounded_and_index_each_passage_once_with_long_item(spark):
    items = [make_prose(1, 3000), *(make_prose(seed, 30) for seed in range(2, 30))]
    indexes = decontamination._build_block_indexes(
        table(spark, enumerate(items), BENCHMARK_SCHEMA), MatchConfig(block_passages=50)
    )
    blocks = [[len(section.symbols) for section in index.sections] for index in indexes]
    assert max(map(sum, blocks)) < 50 * 100 + decontamination.PASSAGES_PER_SECTION + 99
    assert sum(length - 99 for block in blocks for length in block) == sum(
        len(normalize_to_string(item)) - 99 for item in items
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, odd_docs, odd_rows):
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, make_prose(5)),
        (4, make_prose(5)),
        (4, make_prose(60)),
        (None, make_prose(11)),
    ]
    benchmark_df = with_clashing_columns(table(spark, items, BENCHMARK_SCHEMA))
    leaked_texts = {make_prose(5), make_prose(60), make_prose(11)}
    result_df = find_contamination(odd_docs, benchmark_df)
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "contaminated"),
        [(doc_id, text in leaked_texts) for doc_id, text in odd_rows],
    )
    assert collect_sorted_rows(drop_contaminated(odd_docs, benchmark_df)) == [
        row for row in collect_sorted_rows(odd_docs) if row[1] not in leaked_texts
    ]


def test_empty_benchmark_yields_no_contamination(spark):
    assert collect_sorted_rows(
        find_contamination(
            table(spark, [(1, make_prose(1))]), table(spark, [], BENCHMARK_SCHEMA)
        )
    ) == [(1, False, [])]


def test_rejects_config_without_qgram_lemma_guarantee():
    with pytest.raises(ValueError, match="shares no q-gram"):
        MatchConfig(edit_rate=0.2)
