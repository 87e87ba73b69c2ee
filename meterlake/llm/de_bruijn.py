"""Task-level helpers for substring deduplication that treat each text as a walk through the corpus's De Bruijn graph.

With windows of k words, each sequence of k - 1 words is a node, and each window is an edge from its prefix node to its
suffix node. Nodes and edges are indexed by the position of their first word.
"""

import hashlib
from itertools import pairwise

import numpy as np

from meterlake.llm.fingerprints import combine, concat_ranges, window_hashes, hash_words

MINIMIZER_WORDS = 8

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_TEXT_BOUNDARY = np.zeros(1, np.uint64)


def minimizer_runs(text: bytes, window_words: int) -> tuple[np.ndarray, ...]:
    """Split a text's nodes into runs that share a minimizer, the n-gram with the smallest hash in a node.

    Equal nodes have equal minimizers, so a node can only repeat if its minimizer does, and there are several times
    fewer minimizers than nodes. Returns each run's minimizer, first node and length, and whether the minimizer occurs
    more than once in the run.
    """
    words, node_words = text.split(), window_words - 1
    if len(words) < window_words:
        return ([],) * 4
    ngram_words = min(MINIMIZER_WORDS, node_words)
    ngram_hashes = window_hashes(hash_words(words), ngram_words)
    sort_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    positions = (
        _sliding_minimum(sort_keys, node_words - ngram_words + 1) & _POSITION_MASK
    ).view(np.int64)
    minimizers = ngram_hashes[positions].view(np.int64)
    bounds = np.flatnonzero(
        np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    ).astype(np.int32)
    starts, ends = bounds[:-1], bounds[1:]
    return (
        minimizers[starts],
        starts,
        ends - starts,
        positions[starts] != positions[ends - 1],
    )


def node_visits(
    text: bytes, firsts: np.ndarray, lengths: np.ndarray, window_words: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, position, and combined incoming and outgoing edge hash of each node in the given runs.

    A node branches if and only if its visits have differing edge hashes. Text boundaries count as separate edges.
    """
    hashes = hash_words(text.split())
    positions = concat_ranges(firsts, lengths)
    padded_hashes = np.concatenate([_TEXT_BOUNDARY, hashes, _TEXT_BOUNDARY])
    edge_hashes = combine(
        padded_hashes[positions], padded_hashes[positions + window_words]
    )
    return (
        window_hashes(hashes, window_words - 1)[positions].view(np.int64),
        positions.astype(np.int32),
        edge_hashes.view(np.int64),
    )


def unbranched_paths(
    text: bytes, junctions: np.ndarray, window_words: int
) -> tuple[list[tuple[int, int, bytes]]]:
    """Split a text's walk at branching nodes, returning each path's start and end word offsets and content digest."""
    words, node_words = text.split(), window_words - 1
    split_points = sorted({0, *junctions.tolist(), len(words) - node_words})
    spans = ((first, last + node_words) for first, last in pairwise(split_points))
    return (
        [
            (start, end, hashlib.sha256(b" ".join(words[start:end])).digest()[:16])
            for start, end in spans
        ],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
