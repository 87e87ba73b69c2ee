"""Test the unigram baseline against a brute-force reference and evaluate context mixing on held-out text."""

import math
import pickle
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import bit_models, context_mixing, queries
from meterlake.llm.context_mixing import ContextMixingModel
from meterlake.llm.fingerprints import KeyIndex
from meterlake.llm.texts import text_digest
from meterlake.llm.unigrams import UnigramModel
from meterlake.session import session_settings
from tests.llm.brute_force import assign_fold, unigram_scores, split_words
from tests.llm.corpus import make_prose, read_shared_rows, table
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows

TRAINING_DOCUMENTS = [(seed, make_prose(seed)) for seed in range(300)]
HELD_OUT_TEXT = make_prose(1000, 2000).encode()


@pytest.fixture(scope="module")
def mixer(spark) -> bit_models.Mixer:
    return ContextMixingModel.fit(table(spark, TRAINING_DOCUMENTS), table_bits=20).mixer


def bits(mixer: bit_models.Mixer, *texts: bytes) -> list[float]:
    return [cost for _, cost in mixer.code_lengths(texts)]


def test_baseline_is_exact_and_mixing_compresses_held_out_text_on_shared_corpus(spark):
    docs = read_shared_rows("sf0.01", "documents", "doc_id", "text")
    scores = unigram_scores(
        [text for doc_id, text in docs if assign_fold(doc_id, 10)],
        [text for _, text in docs],
    )
    result = collect_sorted_rows(
        queries.language_model_scores(spark, get_data_dir("sf0.01"))
    )
    expected = [
        (doc_id, assign_fold(doc_id, 10) == 0, *score)
        for (doc_id, _), score in zip(docs, scores)
    ]
    assert_same_rows([row[:6] for row in result], expected)
    assert (
        np.median(
            [bits_per_byte for _, held_out, *_, bits_per_byte in result if held_out]
        )
        < 2.5
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 50])
def test_baseline_is_exact_on_edge_cases_regardless_of_broadcast_limit(
    odd_docs, odd_rows, broadcast_tokens
):
    scores_df = UnigramModel.fit(odd_docs.where("doc_id < 7")).score_texts(
        odd_docs, broadcast_tokens
    )
    result_df = (
        odd_docs.select("doc_id", text_digest())
        .join(scores_df, "digest")
        .drop("digest")
    )
    training_texts = [
        text for doc_id, text in odd_rows if doc_id is not None and doc_id < 7
    ]
    expected = zip(
        odd_rows, unigram_scores(training_texts, [text for _, text in odd_rows])
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [
            (doc_id, n, n_known, score)
            for (doc_id, _), (n, n_known, _, score) in expected
        ],
    )


def test_edge_cases_get_correct_byte_counts_and_finite_scores(odd_docs, odd_rows):
    result = collect_sorted_rows(
        ContextMixingModel.fit(odd_docs, table_bits=16).score(odd_docs),
        "doc_id",
        "n_bytes",
        "score",
    )
    expected = [
        (doc_id, len(" ".join(split_words(text)).encode()) + 1)
        for doc_id, text in odd_rows
    ]
    assert_same_rows([row[:2] for row in result], expected)
    assert all(-math.inf < score < 0 for *_, score in result)


def test_hash_table_grows_with_corpus_to_limit_collisions(spark):
    # Synthetic random text, so most windows are unique.
    random_docs = [
        (seed, random.Random(seed).randbytes(1500).hex()) for seed in range(100)
    ]
    mixer = ContextMixingModel.fit(table(spark, random_docs)).mixer
    _, confidence = mixer._predictions
    assert 1_000_000 < np.count_nonzero(confidence) < 0.1 * mixer.decisions.slots


def test_broadcast_size_stays_bounded_as_counters_grow(spark):
    # Synthetic random text, where each byte adds about 20 new counters.
    random_docs = [
        (seed, random.Random(seed).randbytes(4000).decode("latin-1"))
        for seed in range(150)
    ]
    model = ContextMixingModel.fit(table(spark, random_docs))
    assert len(pickle.dumps(model.mixer)) < 60e6
    broadcast_count = len(model.mixer.counters.counts) - 1
    assert (
        broadcast_count <= context_mixing.BROADCAST_SLOTS
        and broadcast_count + model.rare_counters.count() > 5_000_000
    )


@pytest.mark.parametrize(
    ("broadcast_slots", "rows_per_batch"), [(0, 10_000), (5_000, 97)]
)
def test_scores_are_independent_of_broadcast_limit(
    spark, mixer, broadcast_slots, rows_per_batch
):
    long_text = " ".join(make_prose(seed, 25_000) for seed in range(3))
    rows = [
        *TRAINING_DOCUMENTS[:9],
        *[(None, make_prose(3))] * 200,
        (None, make_prose(4)),
        (20, None),
        (21, "\t"),
        *[(22, long_text)] * 2,
    ]
    assert len(bit_models.chunk_text_windows(long_text.encode())) > 2
    model = ContextMixingModel.fit(
        table(spark, TRAINING_DOCUMENTS), table_bits=20, broadcast_slots=broadcast_slots
    )
    assert (
        len(model.mixer.counters.counts) - 1
        <= broadcast_slots
        < model.rare_counters.count()
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        result = collect_sorted_rows(model.score(table(spark, rows)), "score", "doc_id")
    costs = bits(mixer, *((text or "").encode() for _, text in rows))
    expected = sorted(
        (-math.log10(2) * cost, str(doc_id)) for (doc_id, _), cost in zip(rows, costs)
    )
    result = sorted((score, str(doc_id)) for score, doc_id in result)
    assert result == [
        (pytest.approx(score, rel=1e-12), doc_id) for score, doc_id in expected
    ]


def test_window_counts_are_exact_with_small_batches(monkeypatch):
    monkeypatch.setattr(context_mixing, "WINDOWS_COUNTED_AT_ONCE", 500)
    monkeypatch.setattr(context_mixing, "COUNTS_SUMMED_AT_ONCE", 2000)
    texts = [
        b"",
        b" \t A  b\r\n\v\f C   \xc3\x89 ",
        *(text.encode() for _, text in TRAINING_DOCUMENTS[:20]),
    ]
    padded = [b"\n" * 5 + b" ".join(text.lower().split()) + b"\n" for text in texts]
    expected = Counter(
        int.from_bytes(text[n : n + 6], "little")
        for text in padded
        for n in range(len(text) - 5)
    )
    batches = context_mixing._merge_bucket_counts(
        context_mixing._count_windows([pa.record_batch({"text": texts})])
    )
    assert (
        sum(
            (Counter(dict(zip(*batch.to_pydict().values()))) for batch in batches),
            Counter(),
        )
        == expected
    )


@pytest.mark.parametrize("bound", [1 << 17, 1 << 31, 1 << 48])
def test_key_index_finds_only_indexed_keys(bound):
    keys = np.array(
        [0, bound - 1, *random.Random(2).sample(range(1, bound - 1), 100_000)]
    )
    for indexed_keys, missing_keys in (
        np.split(keys, [65_000]),
        np.split(keys, [40_000])[::-1],
    ):
        index = KeyIndex.of(indexed_keys, np.arange(1, len(indexed_keys) + 1), bound)
        assert (
            index.numbers(indexed_keys).tolist()
            == list(range(1, len(indexed_keys) + 1))
            and not index.numbers(missing_keys).any()
        )


def test_used_slots_map_to_unique_rows_and_unused_slots_to_zero():
    used_slots = np.array(
        [0, 1023, *range(32, 64), *random.Random(1).sample(range(64, 1023), 200)]
    )
    rows = bit_models.Counters.zeros(1024, np.array_split(used_slots, 3)).rows(
        np.arange(1024)
    )
    assert (
        sorted(rows[used_slots]) == list(range(1, len(used_slots) + 1))
        and not np.delete(rows, used_slots).any()
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = ContextMixingModel.fit(table(spark, []), table_bits=10)
    assert collect_sorted_rows(
        untrained_model.score(table(spark, [(1, "Any text")])), "bits_per_byte"
    ) == [(pytest.approx(8),)]


@pytest.mark.parametrize("context", [b"\n\n\n\n\n", b"kalo ", b" sunt", b"\xffzq#1"])
def test_next_byte_probabilities_sum_to_one(mixer, context):
    windows = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    lengths, inputs = mixer._weighted_inputs(windows)
    inputs_by_byte = np.split(inputs, np.cumsum(lengths)[:-1])
    costs = [
        mixer._code(decisions, np.ones(inputs.shape[1], np.float32))
        for decisions in inputs_by_byte
    ]
    assert sum(2**-cost for cost in costs) == pytest.approx(1)


def test_held_out_text_compresses_better_than_shuffled_bytes(mixer):
    original_bits, shuffled_bits = bits(
        mixer,
        HELD_OUT_TEXT,
        bytes(random.Random(6).sample(HELD_OUT_TEXT, len(HELD_OUT_TEXT))),
    )
    assert (
        original_bits < 2.2 * len(HELD_OUT_TEXT) and shuffled_bits > 2 * original_bits
    )


def test_learned_gated_weights_outperform_uniform_weights(mixer):
    assert bits(mixer, HELD_OUT_TEXT) < bits(
        replace(mixer, weights=np.full_like(mixer.weights, 0.25)), HELD_OUT_TEXT
    )


def test_online_adaptation_improves_compression_of_out_of_distribution_text(
    mixer, monkeypatch
):
    adaptive_bits = bits(mixer, HELD_OUT_TEXT[::-1])[0]
    monkeypatch.setattr(bit_models, "ADAPTING_RATE", 0)
    assert adaptive_bits < 0.8 * bits(mixer, HELD_OUT_TEXT[::-1])[0]


def test_scores_are_independent_of_other_texts_and_batch_size(mixer, monkeypatch):
    texts = [HELD_OUT_TEXT[::-1], make_prose(7, 30_000).encode(), b"", HELD_OUT_TEXT]
    individual_costs = [bits(mixer, text)[0] for text in texts]
    monkeypatch.setattr(bit_models, "WINDOWS_AT_ONCE", 20_000)
    assert bits(mixer, *texts) == pytest.approx(individual_costs)


def test_model_is_independent_of_partitioning_and_robust_to_sharding(
    spark, mixer, monkeypatch
):
    repartitioned_df = table(spark, TRAINING_DOCUMENTS[::-1]).repartition(5)
    assert bits(
        ContextMixingModel.fit(repartitioned_df, table_bits=20).mixer, HELD_OUT_TEXT
    ) == pytest.approx(bits(mixer, HELD_OUT_TEXT))
    monkeypatch.setattr(context_mixing, "WINDOWS_PER_SHARD", 5_000)
    assert bits(
        ContextMixingModel.fit(repartitioned_df, table_bits=20).mixer, HELD_OUT_TEXT
    ) == pytest.approx(bits(mixer, HELD_OUT_TEXT), 0.03)
