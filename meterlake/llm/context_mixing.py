"""A byte-level language model that scores documents by their code length under a context-mixing compressor.

A compressor processes a single stream. To train on a whole corpus in parallel, Spark first counts every byte in its
context. It aggregates those counts into the predictors' hashed counters, trains a mixer online on each shard, and
averages the mixers. The counts and counters grow with the corpus, so the counters are materialized as a table: a
bounded number of frequent counters is broadcast, and the rest are joined to the shards or texts that need them. See
:mod:`meterlake.llm.bit_models`.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm.bit_models import (
    BYTE_SHIFT,
    NUM_LEARNED_VALUES,
    Coding,
    Counters,
    Decisions,
    Mixer,
    train_online,
    find_missing_slots,
    chunk_text_windows,
    iter_window_batches,
)
from meterlake.llm.execution import map_batches, slice_batches, sparing_disk
from meterlake.llm.fingerprints import mix64
from meterlake.llm.texts import text_bytes, text_digest
from meterlake.sources.scratch import materialize, materialize_with_metric

# Each distinct window adds four or five counters, so this many slots per window keeps hash collisions rare.
SLOTS_PER_WINDOW = 64
FIRST_TABLE_BITS = 22
MAX_FIXED_TABLE_BITS = 26
WINDOWS_PER_SHARD = 200_000
WINDOWS_COUNTED_AT_ONCE = 4 << 20
COUNTS_SUMMED_AT_ONCE = 3 << 20

# Limits on how many of the most frequent counters and windows are broadcast. Neither affects scores.
BROADCAST_SLOTS = 1 << 21
BROADCAST_WINDOWS = 1 << 19

_NUM_SHUFFLE_BUCKETS = 1 << 12


@dataclass(frozen=True)
class ContextMixingModel:
    """Language model over normalized text (A-Z lowercased, words single-spaced) followed by an end-of-text marker."""

    mixer: Mixer
    rare_counters: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        table_bits: int | None = None,
        broadcast_slots: int = BROADCAST_SLOTS,
    ) -> "ContextMixingModel":
        """Train on every byte of every row. The ``mixer`` holds at most ``broadcast_slots`` counters.

        By default, the hash table scales with the number of distinct windows in the corpus. Setting ``table_bits``
        fixes it at ``1 << table_bits`` slots, at the cost of collisions between unrelated contexts.

        Null texts are treated as empty, and duplicate rows are all counted. With no training rows, every byte costs
        eight bits. The model is independent of row order and partitioning.
        """
        if table_bits is not None and not 8 <= table_bits <= MAX_FIXED_TABLE_BITS:
            raise ValueError(
                f"table_bits must lie between 8 and {MAX_FIXED_TABLE_BITS}"
            )
        with sparing_disk(docs.sparkSession):
            windows, num_windows = materialize_with_metric(
                _aggregate_window_counts(docs), F.count("*")
            )
            table_bits = table_bits or max(
                (SLOTS_PER_WINDOW * num_windows).bit_length(), FIRST_TABLE_BITS
            )
            decisions = Decisions.of(_count_bytes(windows), table_bits)
            counters = materialize(_build_hashed_counters(windows, decisions))
            cutoff = _find_count_cutoff(counters, broadcast_slots)
            is_rare = F.col("count") <= cutoff
            frequent = _load_counters(
                decisions, counters.where(~is_rare).drop("count").toArrow().to_batches()
            )
            rare = counters.where(is_rare).drop("count")
            stats = _train_mixers(
                windows, num_windows // WINDOWS_PER_SHARD + 1, decisions, frequent, rare
            )
            # A slot's count is at least that of any window using it, so these windows never need a rare slot.
            is_frequent = F.col("count") > max(
                cutoff, _find_count_cutoff(windows, BROADCAST_WINDOWS)
            )
            frequent_windows = (
                windows.where(is_frequent).toArrow().sort_by([("count", "descending")])
            )
        return cls(
            Mixer.of(decisions, frequent, frequent_windows["window"].to_numpy(), stats),
            rare,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, text ``digest``, log10 probability ``score``, ``n_bytes`` and ``bits_per_byte`` per row.

        The end-of-text marker counts as a byte, so a null or empty text has length one. Duplicate rows get the same
        score, extra columns are ignored, and empty input gives an empty result. Texts are shuffled once to colocate
        them with their rare counters.
        """
        broadcast_mixer = docs.sparkSession.sparkContext.broadcast(self.mixer)
        # Including doc_id in the key avoids skew from duplicate texts. Rows with the same key only share counters.
        texts = docs.select("doc_id", text_digest(), text_bytes().alias("text"))
        texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
        required_slots = map_batches(
            texts.select("key", "text"),
            lambda batches: _iter_required_slots(batches, broadcast_mixer.value),
            "key long, stretch int, slots array<long>",
        ).distinct()
        counters = required_slots.select(
            "key", "stretch", F.explode("slots").alias("slot")
        ).join(self.rare_counters, "slot")
        rows = texts.unionByName(counters, allowMissingColumns=True)
        encoded = map_batches(
            rows.repartition("key").sortWithinPartitions(
                "key", F.asc_nulls_first("stretch")
            ),
            lambda batches: _encode_texts(batches, broadcast_mixer.value),
            StructType(
                [
                    *texts.select("doc_id", "digest").schema,
                    *StructType.fromDDL("n_bytes long, bits double"),
                ]
            ),
        )
        score = -math.log10(2) * F.col("bits")
        bits_per_byte = F.col("bits") / F.col("n_bytes")
        return encoded.select(
            "doc_id",
            "digest",
            score.alias("score"),
            "n_bytes",
            bits_per_byte.alias("bits_per_byte"),
        )


def _iter_required_slots(
    batches: Iterator[pa.RecordBatch], mixer: Mixer
) -> Iterator[pa.RecordBatch]:
    chunks = (
        ((key, chunk_id), chunk)
        for batch in slice_batches(batches)
        for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
        for chunk_id, chunk in enumerate(chunk_text_windows(text))
    )
    for slots_by_chunk in mixer.rare_slots(chunks):
        if rows := [(*owner, slots) for owner, slots in slots_by_chunk if len(slots)]:
            keys, chunk_ids, slots = zip(*rows)
            yield pa.record_batch(
                {
                    "key": keys,
                    "stretch": pa.array(chunk_ids, pa.int32()),
                    "slots": slots,
                }
            )


def _encode_texts(
    batches: Iterator[pa.RecordBatch], mixer: Mixer
) -> Iterator[pa.RecordBatch]:
    """Encode the texts for each ``key``. Text rows must precede their rare counters, which are sorted by ``stretch``.

    Each chunk is encoded once its counters have been read, so even a single text's counters need not fit in memory.
    """
    states: dict[tuple[int, bytes], Coding] = {}
    rows: list[pa.RecordBatch] = []
    counters: list[pa.RecordBatch] = []

    def encode_up_to(key: int | None, chunk_id: int | None) -> Iterator[pa.RecordBatch]:
        chunks = [
            chunk
            for (row_key, _), state in states.items()
            for chunk in state.take(chunk_id if row_key == key else None)
        ]
        mixer.advance(chunks, _load_counters(mixer.decisions, counters))
        for batch in rows:
            if completed := batch.filter(batch["key"].to_numpy() != key):
                n_bytes, bits = zip(
                    *(
                        (states[text_key].n_bytes, states[text_key].bits)
                        for text_key in _iter_text_keys(completed)
                    )
                )
                yield completed.drop_columns("key").append_column(
                    "n_bytes", n_bytes
                ).append_column("bits", bits)

    last_position = None
    for batch in slice_batches(batches):
        texts = batch.filter(batch["stretch"].is_null())
        states.update(
            zip(_iter_text_keys(texts), map(Coding, texts["text"].to_pylist()))
        )
        rows.append(texts.select(["key", "doc_id", "digest"]))
        counters.append(
            batch.select(["key", "stretch", "slot", "zeros", "ones"]).drop_null()
        )
        key, chunk_id = batch["key"][-1].as_py(), batch["stretch"][-1].as_py() or 0
        if last_position != (key, chunk_id):
            last_position = key, chunk_id
            yield from encode_up_to(key, chunk_id)
            states = {
                text_key: state
                for text_key, state in states.items()
                if text_key[0] == key
            }
            rows = _filter_batches(rows, "key", key)
            counters = _filter_batches(
                _filter_batches(counters[-1:], "key", key), "stretch", chunk_id
            )
    yield from encode_up_to(None, None)


def _iter_text_keys(texts: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    return zip(texts["key"].to_pylist(), texts["digest"].to_pylist())


def _filter_batches(
    batches: list[pa.RecordBatch], column: str, value: int
) -> list[pa.RecordBatch]:
    return [
        rows
        for batch in batches
        if (rows := batch.filter(pc.equal(batch[column], value)))
    ]


def _aggregate_window_counts(docs: DataFrame) -> DataFrame:
    """Return the ``count`` per ``window``. Most windows occur in most tasks, so they are first shuffled as arrays."""
    texts = docs.select(text_bytes().alias("text"))
    buckets = map_batches(
        texts, _count_windows, "parcel long, windows array<long>, counts array<long>"
    )
    partial_counts = map_batches(
        buckets.repartition("parcel"), _merge_bucket_counts, "window long, count long"
    )
    return partial_counts.groupBy("window").agg(F.sum("count").alias("count"))


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (
        text for batch in slice_batches(batches) for text in batch["text"].to_pylist()
    )
    chunks = ((None, chunk) for text in texts for chunk in chunk_text_windows(text))
    partial_counts = (
        np.unique_counts(windows)
        for windows, _ in iter_window_batches(chunks, WINDOWS_COUNTED_AT_ONCE)
    )
    for windows, counts in _sum_window_counts(partial_counts):
        buckets = (mix64(windows.view(np.uint64)) % _NUM_SHUFFLE_BUCKETS).astype(
            np.uint16
        )
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        lists = (
            pa.ListArray.from_arrays(np.append(starts, len(order)), column[order])
            for column in (windows, counts)
        )
        yield pa.record_batch(
            [bucket_ids.astype(np.int64), *lists], names=["parcel", "windows", "counts"]
        )


def _merge_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_counts = (
        (batch["windows"].flatten().to_numpy(), batch["counts"].flatten().to_numpy())
        for batch in batches
    )
    for windows, counts in _sum_window_counts(partial_counts):
        yield pa.record_batch({"window": windows, "count": counts})


def _sum_window_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partially aggregate counts by window, using a buffer of bounded size."""

    def flush_buffer() -> tuple[np.ndarray, np.ndarray]:
        windows, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        order = np.argsort(windows, kind="stable")
        windows = windows[order]
        starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
        return windows[starts], np.add.reduceat(counts[order], starts)

    buffer = []
    for batch in partial_counts:
        buffer.append(batch)
        if sum(len(windows) for windows, _ in buffer) >= COUNTS_SUMMED_AT_ONCE:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _count_bytes(windows: DataFrame) -> list[int]:
    counts = dict(
        windows.groupBy(F.shiftright("window", BYTE_SHIFT)).sum("count").collect()
    )
    return [counts.get(byte, 0) for byte in range(256)]


def _build_hashed_counters(windows: DataFrame, decisions: Decisions) -> DataFrame:
    """Aggregate ``zeros``, ``ones`` and their total ``count`` for each occupied ``slot``."""
    partial_counts = map_batches(
        windows,
        partial(_count_decisions, decisions=decisions),
        "slot long, zeros long, ones long",
    )
    sums = (F.sum(bit).cast("float").alias(bit) for bit in ("zeros", "ones"))
    return partial_counts.groupBy("slot").agg(
        *sums, (F.sum("zeros") + F.sum("ones")).alias("count")
    )


def _find_count_cutoff(rows: DataFrame, limit: int) -> int:
    """Find a ``count`` that at most ``limit`` rows exceed, using a histogram to avoid a single-task top-k merge."""
    bins = rows.groupBy(F.floor(4 * F.log2("count"))).agg(F.max("count"), F.count("*"))
    histogram = sorted(bins.collect(), reverse=True)
    running_totals = accumulate(size for *_, size in histogram)
    return next(
        (
            max_count
            for (_, max_count, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )


def _load_counters(decisions: Decisions, batches: list[pa.RecordBatch]) -> Counters:
    counters = Counters.zeros(
        decisions.slots, (batch["slot"].to_numpy() for batch in batches)
    )
    for batch in batches:
        slots, zeros, ones = (
            batch[name].to_numpy() for name in ("slot", "zeros", "ones")
        )
        counters.counts[counters.rows(slots)] = np.column_stack([zeros, ones])
    return counters


def _count_decisions(
    batches: Iterator[pa.RecordBatch], decisions: Decisions
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, bits, slots = decisions.spell(batch["window"].to_numpy())
        decision_counts = np.repeat(batch["count"].to_numpy(), lengths)
        unique_slots, rows = np.unique_inverse(slots)
        counters = np.zeros(2 * len(unique_slots), np.int64)
        for predictor_rows in rows.T:
            np.add.at(counters, 2 * predictor_rows + bits, decision_counts)
        yield pa.record_batch(
            {"slot": unique_slots, "zeros": counters[0::2], "ones": counters[1::2]}
        )


def _train_mixers(
    windows: DataFrame,
    num_shards: int,
    decisions: Decisions,
    frequent: Counters,
    rare: DataFrame,
) -> np.ndarray:
    """Run one online pass per shard and sum the results. Windows are distinct, so hash partitioning is balanced."""
    broadcast_counters = windows.sparkSession.sparkContext.broadcast(frequent)

    def find_required_slots(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        slots = find_missing_slots(
            decisions, broadcast_counters.value, shard["window"].to_numpy()
        )
        return pa.table({"shard": pa.repeat(key[0], len(slots)), "slot": slots})

    def train_shard(shard: pa.Table, shard_counters: pa.Table) -> pa.Table:
        rare_counters = _load_counters(decisions, shard_counters.to_batches())
        stats = train_online(
            decisions,
            broadcast_counters.value,
            rare_counters,
            shard["window"].to_numpy(),
            shard["count"].to_numpy(),
        )
        return pa.table({"place": np.arange(len(stats)), "value": stats})

    def group_by_shard() -> GroupedData:
        shard = F.pmod(F.xxhash64("window"), F.lit(num_shards))
        return (
            windows.select("window", "count", shard)
            .toDF("window", "count", "shard")
            .groupBy("shard")
        )

    shard_counters = (
        group_by_shard()
        .applyInArrow(find_required_slots, "shard long, slot long")
        .join(rare, "slot")
    )
    shard_stats = (
        group_by_shard()
        .cogroup(shard_counters.groupBy("shard"))
        .applyInArrow(train_shard, "place long, value double")
    )
    sums = dict(shard_stats.groupBy("place").sum("value").collect())
    broadcast_counters.destroy()
    return np.array([sums.get(index, 0.0) for index in range(NUM_LEARNED_VALUES)])
