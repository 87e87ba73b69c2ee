"""Order MinHash sketches of individual texts, and the edit similarity they are locality-sensitive to.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019). Standard
MinHash treats a text as a set of shingles. Order MinHash labels each shingle with its occurrence number, so that
repeats count, and keeps the sampled shingles in text order, so that reordered content hashes to different buckets.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

from meterlake.llm.alignment import has_common_subsequence
from meterlake.llm.fingerprints import (
    GOLDEN_RATIO,
    combine,
    mix64,
    window_hashes,
    hash_words,
)

# Prevents floating-point rounding from rejecting a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6

_RANK_BATCH_SIZE = 1 << 20
_MAX_RANK = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate detection where shingles aligned in order must be at least ``similarity`` of both texts' union.

    The score is one minus the fraction of insertions and deletions in the optimal alignment, and equals the Jaccard
    similarity unless content is moved or repeated. A shingle is ``shingle_words`` lowercased words; a shorter text is a
    single shingle. Each of the ``sketches`` samples ``samples`` shingles. With the defaults, a pair exactly at the
    threshold shares a sketch with probability 0.99999.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    samples: int = 3
    sketches: int = 16

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.samples, self.sketches) < 1
        ):
            raise ValueError(
                "similarity must lie in (0, 1], and all counts must be positive"
            )

    @property
    def aligned_share(self) -> float:
        """The minimum number of aligned shingles, as a fraction of the two texts' combined length."""
        return self.similarity / (1 + self.similarity)

    def shingles(self, text: str) -> np.ndarray:
        """Return the hashes of a text's shingles, in order."""
        words = text.lower().encode().split()
        if len(words) < self.shingle_words:
            return hash_words([b" ".join(words)])
        return window_hashes(hash_words(words), self.shingle_words)

    def sketch(self, text: str) -> np.ndarray:
        """Return one LSH bucket per hash function: a hash of its lowest-ranked labelled shingles, in text order."""
        hashes = hash_shingle_occurrences(self.shingles(text))
        step = max(_RANK_BATCH_SIZE // len(hashes), 1)
        positions = [
            self._smallest(hashes, self._seeds[i : i + step])
            for i in range(0, self.sketches, step)
        ]
        return reduce(
            combine, hashes[np.sort(np.hstack(positions), axis=0)], self._seeds
        ).view(np.int64)

    def are_near(self, first_text: str, second_text: str) -> bool:
        """Return whether two texts are near duplicates, trying cheap bounds before falling back to banded alignment."""
        shorter, longer = sorted(
            (self.shingles(first_text), self.shingles(second_text)), key=len
        )
        min_overlap = math.ceil(
            self.aligned_share * (len(shorter) + len(longer)) - ROUNDING_TOLERANCE
        )
        if _count_single_gap_matches(shorter, longer) >= min_overlap:
            return True
        common = np.intersect1d(
            hash_shingle_occurrences(shorter),
            hash_shingle_occurrences(longer),
            assume_unique=True,
        )
        return len(common) >= min_overlap and has_common_subsequence(
            shorter.tolist(), longer.tolist(), min_overlap
        )

    @cached_property
    def _seeds(self) -> np.ndarray:
        """One odd multiplier per sketch. The shingle hashes are already well mixed, so each gives a new ranking."""
        return mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1

    def _smallest(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        ranks, positions = np.outer(seeds, hashes), []
        for _ in range(min(self.samples, len(hashes))):
            positions.append(ranks.argmin(axis=1))
            ranks[np.arange(len(seeds)), positions[-1]] = _MAX_RANK
        return np.array(positions)


def hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number, so that repeated shingles get distinct hashes."""
    ordered = np.sort(shingles)
    if (ordered[1:] == ordered[:-1]).any():
        prior_counts = np.empty_like(shingles)
        prior_counts[np.argsort(shingles, kind="stable")] = np.arange(
            len(ordered)
        ) - np.searchsorted(ordered, ordered)
        shingles = shingles + prior_counts * GOLDEN_RATIO
    return mix64(shingles)


def _count_single_gap_matches(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Count the matches in the best single-gap alignment, which follows the first diagonal and then the last."""
    prefix_hits = shorter == longer[: len(shorter)]
    suffix_hits = shorter == longer[-len(shorter) :]
    return int(
        suffix_hits.sum()
        + np.cumsum(prefix_hits.view(np.int8) - suffix_hits.view(np.int8)).max(
            initial=0
        )
    )
