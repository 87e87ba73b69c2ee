"""A word-level unigram model with additive smoothing, used as a baseline for language model scores."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.execution import map_batches, slice_batches, sparing_disk
from meterlake.llm.texts import text_digest, sanitized_text
from meterlake.sources.scratch import materialize, materialize_with_metric

SMOOTHING = 0.1

# Count and length limits for broadcasting the most frequent tokens. All other tokens are looked up with a join.
BROADCAST_TOKENS = 1 << 18
BROADCAST_TOKEN_BYTES = 64


@dataclass(frozen=True)
class UnigramModel:
    """A materialized table of ``count`` per ``token``, with the total token count and the vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Count tokens across all rows. Null text is treated as empty, and duplicate rows are each counted."""
        batch_counts = map_batches(
            docs.select(sanitized_text().alias("text")),
            _count_tokens,
            "token string, count long",
        )
        counts = batch_counts.groupBy("token").agg(F.sum("count").alias("count"))
        with sparing_disk(docs.sparkSession):
            counts, (total, vocab_size) = materialize_with_metric(
                counts, F.array(F.sum("count"), F.count("*"))
            )
        return cls(counts, total or 0, vocab_size)

    def score_texts(
        self, docs: DataFrame, broadcast_tokens: int = BROADCAST_TOKENS
    ) -> DataFrame:
        """Return ``digest``, ``n_tokens``, the in-vocabulary count ``n_known`` and ``base_score`` per distinct text.

        ``base_score`` is the log10 probability: the sum of log10((count + 0.1) / (total + 0.1 * (distinct + 1))).
        Null text is treated as empty. Frequent tokens are scored before the shuffle, so the join is small and has
        negligible skew.
        """
        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            self._most_frequent(broadcast_tokens)
        )
        texts = map_batches(
            docs.select(text_digest(), sanitized_text().alias("text")),
            lambda batches: (
                _score_frequent_tokens(batch, frequent_bc.value)
                for batch in slice_batches(batches)
            ),
            "digest binary, n_tokens long, frequent_sum double, rare array<string>",
        ).dropDuplicates(["digest"])
        with sparing_disk(docs.sparkSession):
            texts = materialize(
                texts.withColumn("text_id", F.monotonically_increasing_id())
            )
            rare_matches = texts.select(
                "text_id", F.explode("rare").alias("token")
            ).join(self.counts, "token")
            aggregates = F.count("*").alias("n_found"), F.sum(
                F.log10(F.col("count") + SMOOTHING)
            ).alias("found_sum")
            rare_matches = materialize(rare_matches.groupBy("text_id").agg(*aggregates))
        frequent_bc.destroy()

        n_tokens = F.col("n_tokens")
        n_unknown = F.size("rare") - F.col("n_found")
        log_count_sum = (
            F.col("frequent_sum")
            + F.col("found_sum")
            + n_unknown * math.log10(SMOOTHING)
        )
        score = log_count_sum - n_tokens * math.log10(
            self.total + SMOOTHING * (self.distinct + 1)
        )
        joined = texts.join(rare_matches, "text_id", "left").fillna(0)
        return joined.select(
            "digest",
            "n_tokens",
            (n_tokens - n_unknown).alias("n_known"),
            score.alias("base_score"),
        )

    def _most_frequent(self, limit: int) -> pa.Table:
        """Return up to ``limit`` of the most frequent short tokens.

        The cutoff comes from a histogram of token counts, because a top-k would merge in a single task.
        """
        short_tokens = self.counts.where(
            F.octet_length("token") <= BROADCAST_TOKEN_BYTES
        )
        bucket = F.floor(4 * F.log2("count"))
        histogram = sorted(short_tokens.groupBy(bucket).count().collect(), reverse=True)
        running_totals = accumulate(n_tokens for _, n_tokens in histogram)
        top_buckets = [
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total <= limit
        ]
        return short_tokens.where(bucket.isin(top_buckets)).toArrow()


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split on whitespace. An appended space yields an empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            pc.value_counts(_tokenize(batch["text"]).flatten()).flatten(),
            names=["token", "count"],
        )


def _score_frequent_tokens(batch: pa.RecordBatch, frequent: pa.Table) -> pa.RecordBatch:
    """Return each text's token count, the sum of its frequent tokens' log10 smoothed counts, and its other tokens."""
    tokens = _tokenize(batch["text"])
    offsets = tokens.offsets.to_numpy()
    indices = pc.index_in(tokens.flatten(), frequent["token"])
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + SMOOTHING), 0)[
        indices.fill_null(-1).to_numpy()
    ]
    rare_indices = pc.indices_nonzero(indices.is_null())
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "n_tokens": np.diff(offsets).astype(np.int64),
            "frequent_sum": np.add.reduceat(log_counts, offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets),
                tokens.flatten().take(rare_indices),
            ),
        }
    )
