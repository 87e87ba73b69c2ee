"""Remove substrings that occur earlier in the corpus by compacting its De Bruijn graph.

Each sliding window of words is an edge. Between two branching nodes all texts traverse the same edges, so such a path
repeats either in full or not at all, and is checked once instead of per window. As in Minkin, Pham and Medvedev,
"TwoPaCo" (2017), compaction needs no iteration: an aggregation finds the branching nodes (junctions), a join locates
them in the texts, and the segments between them are the paths.

Hashes only determine where texts are split. A path is removed only after its words have been reread and their SHA-256
digest matches that of its earliest occurrence. Hot keys are pre-aggregated before each shuffle, and every join reads
materialized tables or plain scans, so that adaptive query execution can split skewed partitions.
"""

import re
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import de_bruijn
from meterlake.llm.execution import map_rows, sparing_disk
from meterlake.llm.texts import deduplicate_texts, text_bytes, text_digest
from meterlake.sources.scratch import materialize

WINDOW_WORDS = 20

_WORD_WITH_SPACE = re.compile(rb"\S+\s*")
_SPANS_TYPE = (
    "array<struct<start: int, end: int, source_doc_id: long, source_start: int>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, deduplicated ``text`` and removed ``spans``.

    A word and its trailing whitespace are removed if the word is in a window that also occurs earlier: in a smaller
    ``doc_id``, or at a lower offset in the same document. Windows are matched against the original input. Each span
    has ``start`` and ``end`` word offsets, plus the ``source_doc_id`` and ``source_start`` of an earlier occurrence.
    Spans may overlap.

    Null text is treated as empty, and text shorter than a window is kept in full. Null ids sort last. Windows with the
    same id and start, such as those in duplicate rows, do not remove each other. Other columns are ignored, and empty
    input returns no rows.
    """
    if window_words < 2:
        raise ValueError("a window has at least two words")
    with sparing_disk(docs.sparkSession):
        texts = deduplicate_texts(docs)
        candidates = _find_texts_with_repeated_minimizers(texts, window_words)
        spans = _find_duplicate_spans(_build_compacted_paths(candidates, window_words))
        affected = texts.join(spans, "text_id", "left").where(
            "copies > 1 OR spans IS NOT NULL"
        )
        affected = materialize(
            affected.select("digest", F.struct("doc_id").alias("first"), "spans")
        )

    docs_with_spans = docs.select("doc_id", "text", text_digest()).join(
        affected, "digest", "left"
    )
    copied_from = F.when(
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")), F.col("first.doc_id")
    )
    return map_rows(
        docs_with_spans,
        partial(_remove_spans, window_words=window_words),
        inputs=[text_bytes(), "spans", copied_from],
        outputs=f"n_words long, n_removed long, text string, spans {_SPANS_TYPE}",
        keep=["doc_id"],
    )


def _find_texts_with_repeated_minimizers(
    texts: DataFrame, window_words: int
) -> DataFrame:
    """Return texts that may contain a repeated node, with their candidate node ``runs``. Has no false negatives."""
    output_schema = "minimizer array<long>, first array<int>, length array<int>, twice array<boolean>"
    find_runs = partial(de_bruijn.minimizer_runs, window_words=window_words)
    runs = _explode_arrays(
        materialize(
            map_rows(texts, find_runs, [text_bytes()], output_schema, keep=["text_id"])
        )
    )
    minimizer_counts = runs.groupBy("minimizer").agg(
        F.sum(1 + F.col("twice").cast("int")).alias("places")
    )
    repeated_minimizers = materialize(
        minimizer_counts.where("places > 1").select("minimizer")
    )
    candidate_runs = runs.join(repeated_minimizers, "minimizer", "left_semi").groupBy(
        "text_id"
    )
    candidates = materialize(
        candidate_runs.agg(F.collect_list(F.struct("first", "length")).alias("runs"))
    )
    return materialize(
        texts.select("text_id", "doc_id", "text").join(candidates, "text_id")
    )


def _build_compacted_paths(candidates: DataFrame, window_words: int) -> DataFrame:
    """Return each unbranched path occurrence: ``text_id``, ``doc_id``, ``start``, ``end`` and the ``path`` digest."""
    output_schema = "node array<long>, place array<int>, way array<long>"
    find_visits = partial(de_bruijn.node_visits, window_words=window_words)
    visits = _explode_arrays(
        map_rows(
            candidates,
            find_visits,
            [text_bytes(), "runs.first", "runs.length"],
            output_schema,
            ["text_id"],
        )
    )
    nodes = visits.groupBy("node").agg((F.min("way") != F.max("way")).alias("branches"))
    junctions = materialize(nodes.where("branches").select("node"))
    junction_positions = (
        visits.join(junctions, "node", "left_semi")
        .groupBy("text_id")
        .agg(F.collect_list("place").alias("marks"))
    )
    paths = map_rows(
        candidates.join(materialize(junction_positions), "text_id", "left"),
        partial(de_bruijn.unbranched_paths, window_words=window_words),
        inputs=[text_bytes(), F.coalesce("marks", F.array())],
        outputs="paths array<struct<start: int, end: int, path: binary>>",
        keep=["text_id", "doc_id"],
    )
    return materialize(paths.select("text_id", "doc_id", F.inline("paths")))


def _find_duplicate_spans(paths: DataFrame) -> DataFrame:
    """For each ``text_id``, return the sorted ``spans`` of its paths that have an earlier occurrence."""
    position = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")
    sources = paths.groupBy("path").agg(
        F.min(position).alias("source"), F.count("*").alias("occurrences")
    )
    duplicates = paths.join(
        materialize(sources.where("occurrences > 1")), "path"
    ).where(position > F.col("source"))
    span = F.struct(
        "start",
        "end",
        F.col("source.doc_id"),
        F.col("source.start").alias("source_start"),
    )
    return duplicates.groupBy("text_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _explode_arrays(df: DataFrame) -> DataFrame:
    """Zip and explode the equal-length array columns after ``text_id`` into one row per array index."""
    return df.select("text_id", F.inline(F.arrays_zip(*df.columns[1:])))


def _remove_spans(
    text: bytes, paths: list[dict] | None, copied_from: int | None, window_words: int
) -> tuple:
    n_words = len(text.split())
    is_exact_duplicate = copied_from is not None and n_words >= window_words
    spans = (
        [(0, n_words, copied_from, 0)]
        if is_exact_duplicate
        else _merge_adjacent_paths(paths or [])
    )
    if not spans:
        return n_words, 0, text, spans
    keep_mask = np.ones(n_words, bool)
    for start, end, *_ in spans:
        keep_mask[start:end] = False
    remaining = b"".join(compress(_WORD_WITH_SPACE.findall(text), keep_mask.tolist()))
    return n_words, n_words - int(keep_mask.sum()), remaining, spans


def _merge_adjacent_paths(paths: list[dict]) -> list[tuple]:
    """Merge paths that are consecutive in both this text and their source document."""
    spans = []
    for start, end, source_doc_id, source_start in map(dict.values, paths):
        if (
            spans
            and start < spans[-1][1]
            and spans[-1][2:] == (source_doc_id, source_start - start + spans[-1][0])
        ):
            start, _, _, source_start = spans.pop()
        spans.append((start, end, source_doc_id, source_start))
    return spans
