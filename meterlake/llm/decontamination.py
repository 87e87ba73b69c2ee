"""Detect benchmark contamination in documents by approximate passage matching with a q-gram filter.

By the q-gram lemma, a passage of m characters that matches with at most k edits shares at least m + 1 - q(k + 1)
q-grams with the matched text, all on k + 1 adjacent diagonals. Counting shared q-grams in overlapping diagonal bands
therefore has no false negatives and leaves few candidate regions to align (Rasmussen, Stoye and Myers, "Efficient
q-gram filters for finding all epsilon-matches over a given length", 2006). Each item's q-grams are indexed once and
reused by every passage that contains them. Those passages are aligned together by tracking the furthest position
reached on each diagonal with each additional edit (Landau and Vishkin, "Fast parallel and serial approximate string
matching", 1989).
"""

import pickle
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.execution import map_rows
from meterlake.llm.fingerprints import concat_ranges, window_hashes
from meterlake.llm.texts import text_digest, row_struct, sanitized_text
from meterlake.operators.lookup import Lookup
from meterlake.operators.ordered import running_totals
from meterlake.sources.scratch import materialize, materialize_with_metric

HITS_AT_ONCE = 1 << 20
PASSAGES_PER_SECTION = 512
INDEX_BYTES_PER_ROW = 1 << 14

_SPACE = ord(" ")
_SENTINEL_SYMBOL = sys.maxunicode + 1
_LEAKS_SCHEMA = "leaks array<struct<item_id: long, start: int, end: int, passages: int, fewest_edits: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Texts are lowercased, and runs of whitespace and punctuation collapse to one space.

    A passage is any sliding window of ``passage_chars`` characters in an item; a shorter item is a single passage. A
    passage counts as leaked if it matches within an edit distance of ``edit_rate`` times its length. Items shorter
    than ``min_chars``, such as "yes", are skipped because they would match almost any text. The benchmark is broadcast
    in blocks of about ``block_passages * passage_chars`` characters, and each block costs one scan of the documents.
    """

    passage_chars: int = 100
    edit_rate: float = 0.08
    gram_chars: int = 9
    min_chars: int = 30
    block_passages: int = 40_000

    def __post_init__(self) -> None:
        if (
            min(
                map(self.shared_grams, range(self.min_chars, self.passage_chars + 1)),
                default=0,
            )
            < 1
        ):
            raise ValueError(
                "a passage could be edited so that it shares no q-gram: lower edit_rate or gram_chars"
            )

    def edit_budget(self, chars: int) -> int:
        """Return the maximum number of edits allowed for a passage of this length."""
        return int(round(chars * self.edit_rate, 9))

    def shared_grams(self, chars: int) -> int:
        """Return the minimum number of q-grams a passage of this length shares with a match within its edit budget."""
        return chars + 1 - self.gram_chars * (self.edit_budget(chars) + 1)


class Section(NamedTuple):
    """A chunk of a benchmark item containing one or more consecutive passages, as normalised code points."""

    item_id: int | None
    symbols: np.ndarray


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check each row of ``docs`` against ``benchmark`` and return its ``doc_id``, ``contaminated`` flag and ``leaks``.

    Each leak has the ``item_id``, the ``start`` and ``end`` of its passages in the document (in code points, accurate
    to within the edit distance), the number of matched ``passages``, and the ``fewest_edits`` of any match. Null and
    empty texts on either side never match. Items sharing an id, including a null id, count as one item. Duplicate rows
    get the same result and other columns are ignored. Empty ``docs`` give no rows; an empty benchmark flags nothing.
    """
    joined = docs.select("doc_id", text_digest()).join(
        find_contaminated_texts(docs, benchmark, config), "digest", "left"
    )
    contaminated = F.col("leaks").isNotNull().alias("contaminated")
    return joined.select(
        "doc_id", contaminated, F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, preserving all columns."""
    leak_lookup = Lookup.of(
        find_contaminated_texts(docs, benchmark, config).select(
            "digest", F.lit(True).alias("leaks")
        )
    )
    return (
        leak_lookup.join_to(docs.select(row_struct(), text_digest()), ["digest"])
        .where("leaks IS NULL")
        .select("row.*")
    )


def find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a materialized table with the ``digest`` and ``leaks`` of each distinct contaminated text."""
    block_results = [
        _scan(docs, index) for index in _build_block_indexes(benchmark, config)
    ]
    leaks = reduce(DataFrame.union, block_results).select("digest", F.inline("leaks"))
    per_item = leaks.groupBy("digest", "item_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("passages").cast("int").alias("passages"),
        F.min("fewest_edits").alias("fewest_edits"),
    )
    leak = F.struct(*per_item.columns[1:])
    return materialize(
        per_item.groupBy("digest").agg(
            F.sort_array(F.collect_list(leak)).alias("leaks")
        )
    )


def _scan(docs: DataFrame, index: "PassageIndex") -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    scanned = map_rows(
        docs,
        lambda text: (index_bc.value.leaks(text),),
        [sanitized_text()],
        _LEAKS_SCHEMA,
        keep=[text_digest()],
    )
    materialized = materialize(scanned.where(F.size("leaks") > 0).distinct())
    index_bc.destroy()
    return materialized


def _build_block_indexes(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator["PassageIndex"]:
    """Build and materialize the block indexes in parallel, then fetch them one at a time. Yields at least one."""

    def build_index(block: pa.Table) -> pa.Table:
        symbols = (
            np.frombuffer(section, np.uint32)
            for section in block["symbols"].to_pylist()
        )
        pickled = pickle.dumps(
            PassageIndex(
                list(map(Section, block["item_id"].to_pylist(), symbols)), config
            )
        )
        starts = range(0, len(pickled), INDEX_BYTES_PER_ROW)
        chunks = [pickled[start : start + INDEX_BYTES_PER_ROW] for start in starts]
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(chunks)),
                "start": list(starts),
                "part": chunks,
            }
        )

    blocks = _assign_sections_to_blocks(benchmark, config).groupBy("block")
    index_chunks = blocks.applyInArrow(
        build_index, "block long, start long, part binary"
    )
    materialized, block_ids = materialize_with_metric(
        index_chunks, F.collect_set("block")
    )
    if not block_ids:
        yield PassageIndex([], config)
    for block_id in sorted(block_ids):
        yield _fetch_index(materialized.where(F.col("block") == block_id))


def _fetch_index(chunks: DataFrame) -> "PassageIndex":
    return pickle.loads(b"".join(chunks.toArrow().sort_by("start")["part"].to_pylist()))


def _assign_sections_to_blocks(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each section's ``item_id``, ``symbols`` and ``block``. Blocks exceed their size by under one section."""

    def split_item(item: str) -> tuple[list[bytes]]:
        return ([symbols.tobytes() for symbols in split_into_sections(item, config)],)

    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    item_sections = map_rows(
        items, split_item, ["text"], "sections array<binary>", keep=["item_id"]
    )
    sections = item_sections.select("item_id", F.explode("sections").alias("symbols"))
    chars = (F.length("symbols") / np.dtype(np.uint32).itemsize).cast("long")
    numbered = materialize(
        sections.withColumns(
            {"number": F.monotonically_increasing_id(), "chars": chars}
        )
    )
    with_totals = running_totals(
        numbered, [], "number", ["chars"], block=F.shiftright("number", 16)
    )
    block_id = F.expr(
        f"(running_chars - chars) div {config.block_passages * config.passage_chars}"
    )
    return with_totals.select("item_id", "symbols", block_id.alias("block"))


def split_into_sections(item: str, config: MatchConfig) -> list[np.ndarray]:
    """Split an item into overlapping sections of bounded size, with each passage fully contained in exactly one."""
    symbols = normalize(item)[0]
    passage_len = config.passage_chars
    if len(symbols) < config.min_chars:
        return []
    starts = range(0, max(len(symbols) - passage_len, 0) + 1, PASSAGES_PER_SECTION)
    return [
        symbols[start : start + PASSAGES_PER_SECTION + passage_len - 1]
        for start in starts
    ]


def normalize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of a text and their positions in the original."""
    symbols = _build_normalization_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4")
    )
    keep_mask = symbols != _SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    positions = np.flatnonzero(keep_mask)
    if len(positions) and symbols[positions[-1]] == _SPACE:
        positions = positions[:-1]
    return symbols.take(positions), positions


@cache
def _build_normalization_table() -> np.ndarray:
    """Map letters, marks and numbers to lower case and the rest to a space, in the first two Unicode planes only."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    first_planes = map(chr, range(0x20000))
    table[:0x20000] = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
        for c in first_planes
    ]
    return table


class PassageIndex:
    """An inverted q-gram index of a block of sections, sorted by hash, with a bitmap that filters out most misses."""

    def __init__(self, sections: list[Section], config: MatchConfig) -> None:
        self.sections, self.matching = sections, config
        self._band_step = config.edit_budget(config.passage_chars) + 1
        lengths = [len(section.symbols) for section in sections]
        self._needed = np.array(
            [config.shared_grams(min(n, config.passage_chars)) for n in lengths],
            np.int32,
        )
        self._lowest_strip = -max(lengths, default=0) // self._band_step

        section_hashes = [
            window_hashes(section.symbols, config.gram_chars) for section in sections
        ]
        gram_counts = np.array([len(hashes) for hashes in section_hashes], np.int64)
        hashes = np.concatenate([np.empty(0, np.uint64), *section_hashes])
        order = np.argsort(hashes)
        self._section = np.repeat(
            np.arange(len(sections), dtype=np.int32), gram_counts
        )[order]
        self._offset = concat_ranges(np.zeros_like(gram_counts), gram_counts).astype(
            np.int32
        )[order]
        self._grams, posting_starts = np.unique(hashes[order], return_index=True)
        self._bounds = np.append(posting_starts, len(hashes)).astype(np.int32)

        table_bits = len(self._grams).bit_length() + 3
        self._shift = 64 - table_bits
        self._maybe_known = np.zeros(1 << table_bits, bool)
        self._maybe_known[self._grams >> self._shift] = True

    def leaks(self, text: str) -> list[tuple]:
        """Return the id, start, end, passage count and minimum edit distance of each item leaked into the text."""
        symbols, positions = normalize(text)
        matches = defaultdict(list)
        passages = defaultdict(set)
        for section_id, diagonal in self.candidate_bands(symbols):
            item_id, section = self.sections[section_id]
            passage_len = min(len(section), self.matching.passage_chars)
            for edits, offsets, ends in self._occurrences(
                section, passage_len, symbols, diagonal
            ):
                start = positions[max(ends.min() - passage_len, 0)]
                end = positions[min(ends.max(), len(positions)) - 1] + 1
                matches[item_id].append((start, end, edits))
                passages[item_id].update((section_id << 32 | offsets).tolist())
        return [
            _summary(item_id, occurrences, len(passages[item_id]))
            for item_id, occurrences in matches.items()
        ]

    def _occurrences(
        self, section: np.ndarray, passage_len: int, symbols: np.ndarray, diagonal: int
    ) -> Iterator[tuple]:
        """Yield, by edit distance, the offsets of passages matched in a band and their end positions in the text."""
        max_edits = self.matching.edit_budget(passage_len)
        gram_chars = self.matching.gram_chars
        min_diagonal = diagonal - max_edits
        next_mismatch = _find_next_mismatches(
            section, symbols, min_diagonal, 2 * (self._band_step + max_edits)
        )
        cum_hits = np.append(
            0,
            np.cumsum(
                next_mismatch.max(axis=1) - np.arange(len(next_mismatch)) >= gram_chars
            ),
        )
        offsets = np.arange(len(section) - passage_len + 1)
        offsets = offsets[
            cum_hits[offsets + passage_len - gram_chars + 1] - cum_hits[offsets]
            >= self.matching.shared_grams(passage_len)
        ]
        for edits, matched_offsets, diagonals in _align_passages(
            next_mismatch, offsets, passage_len, max_edits
        ):
            yield edits, matched_offsets, matched_offsets + passage_len + min_diagonal + diagonals

    def candidate_bands(self, symbols: np.ndarray) -> set[tuple[int, int]]:
        """Return the section index and first diagonal of each band with enough shared q-grams to contain a match."""
        hashes = window_hashes(symbols, self.matching.gram_chars)
        positions = np.flatnonzero(
            self._maybe_known.take((hashes >> self._shift).view(np.int64))
        )
        gram_ids = np.searchsorted(self._grams[:-1], hashes[positions])
        is_indexed = self._grams[gram_ids] == hashes[positions]
        positions, gram_ids = positions[is_indexed], gram_ids[is_indexed]
        starts = self._bounds[gram_ids]
        counts = self._bounds[gram_ids + 1] - self._bounds[gram_ids]

        # Repetitive text can produce billions of q-gram hits, so count them in chunks that overlap by one passage.
        chunk_starts = np.searchsorted(
            np.cumsum(counts), np.arange(0, counts.sum(), HITS_AT_ONCE)
        ).tolist()
        overlap = self.matching.passage_chars + self._band_step
        chunks = (
            slice(start, end + overlap)
            for start, end in pairwise([*chunk_starts, len(positions)])
        )
        return {
            band
            for chunk in chunks
            for band in self._full_bands(positions[chunk], starts[chunk], counts[chunk])
        }

    def _full_bands(
        self, positions: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Return bands with enough hits. Each spans two strips of k + 1 diagonals, so any k + 1 in a row fit in one."""
        hits = concat_ranges(starts, counts)
        strips = (
            np.repeat(positions, counts) - self._offset[hits]
        ) // self._band_step - self._lowest_strip
        keys, hit_counts = np.unique(
            self._section[hits].astype(np.int64) << 32 | strips, return_counts=True
        )
        hit_counts[:-1] += hit_counts[1:] * (keys[1:] == keys[:-1] + 1)
        section_ids, strips = np.divmod(
            keys[hit_counts >= self._needed[keys >> 32]], 1 << 32
        )
        return zip(
            section_ids.tolist(),
            ((strips + self._lowest_strip) * self._band_step).tolist(),
        )


def _find_next_mismatches(
    section: np.ndarray, symbols: np.ndarray, min_diagonal: int, width: int
) -> np.ndarray:
    """Return the next mismatch (or the section end) for each section offset and diagonal from ``min_diagonal`` on."""
    padded_text = np.full(len(section) + width - 1, _SENTINEL_SYMBOL, np.uint32)
    text_slice = symbols[max(min_diagonal, 0) : min_diagonal + len(padded_text)]
    padded_text[max(-min_diagonal, 0) :][: len(text_slice)] = text_slice
    mismatch_offsets = np.full((len(section) + 1, width), len(section))
    is_mismatch = sliding_window_view(padded_text, width) != section[:, None]
    np.copyto(
        mismatch_offsets[:-1], np.arange(len(section))[:, None], where=is_mismatch
    )
    return np.minimum.accumulate(mismatch_offsets[::-1])[::-1]


def _align_passages(
    next_mismatch: np.ndarray, offsets: np.ndarray, passage_len: int, max_edits: int
) -> Iterator[tuple]:
    """Yield, by edit distance, the offsets of the passages at that distance and the first diagonal each can end on."""
    diagonals = np.arange(next_mismatch.shape[1])
    furthest = next_mismatch[offsets]
    for edits in range(max_edits + 1):
        reached_end = furthest >= offsets[:, None] + passage_len
        if (is_aligned := reached_end.any(axis=1)).any():
            yield edits, offsets[is_aligned], reached_end[is_aligned].argmax(axis=1)
            offsets = offsets[~is_aligned]
            furthest = furthest[~is_aligned]
        if not len(offsets):
            return
        # Extend each alignment by one edit: a substitution, a deletion or an insertion.
        extended = furthest + 1
        extended[:, :-1] = np.maximum(extended[:, :-1], extended[:, 1:])
        extended[:, 1:] = np.maximum(extended[:, 1:], furthest[:, :-1])
        furthest = next_mismatch[extended, diagonals]


def _summary(item_id: int | None, occurrences: list[tuple], n_passages: int) -> tuple:
    starts, ends, edits = zip(*occurrences)
    return item_id, min(starts), max(ends), n_passages, min(edits)
