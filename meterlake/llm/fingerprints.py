"""64-bit hashes of words and of sliding windows, and a hashed index, for use inside tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_KEY_BATCH_SIZE = 1 << 15


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """One unsigned hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the unsigned 64-bit integers in which every bit depends on all others."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs."""
    first = first * GOLDEN_RATIO
    return ((first ^ (first >> 29)) + second) * _FIRST_MULTIPLIER


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` unsigned values, by its start. Windows double in size from pass to pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of ``range(start, start + length)`` for each pair, one range after the other."""
    ends = np.cumsum(lengths)
    numbers = np.repeat(starts - ends + lengths, lengths)
    numbers += np.arange(len(numbers))
    return numbers


@dataclass(frozen=True)
class KeyIndex:
    """A hash table from integers to positive numbers, for whole arrays. Its memory follows the count of its keys.

    An entry is a key and its number, or zeros. A key lies at the place of its hash, or at the next one that was free.
    """

    entries: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, numbers: np.ndarray, bound: int) -> "KeyIndex":
        """An index of distinct ``keys`` from 0 up to ``bound``, exclusive. The first ones are the quickest to find."""
        index = cls(
            np.zeros(
                (2 << len(keys).bit_length(), 2),
                np.int32 if bound <= 1 << 31 else np.int64,
            )
        )
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            waiting = np.arange(start, min(start + _KEY_BATCH_SIZE, len(keys)))
            places = index._places(keys[waiting])
            while len(waiting):
                free = np.flatnonzero(index.entries[places, 1] == 0)
                placed = free[np.unique(places[free], return_index=True)[1]]
                index.entries[places[placed]] = np.column_stack(
                    [keys[waiting[placed]], numbers[waiting[placed]]]
                )
                waiting = np.delete(waiting, placed)
                places = (np.delete(places, placed) + 1) % len(index.entries)
        return index

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or 0 if it is not in the index."""
        sought = keys.ravel()
        places = self._places(keys.ravel())
        found, numbers = self.entries.take(places, axis=0).T
        numbers = numbers.astype(np.intp)
        pending = np.flatnonzero(found != sought)
        pending = pending.compress(numbers.take(pending) > 0)
        for distance in count(1):
            if not len(pending):
                return numbers.reshape(keys.shape)
            found, further = self.entries.take(
                places.take(pending) + distance, axis=0, mode="wrap"
            ).T
            numbers[pending] = further
            pending = pending.compress((found != sought.take(pending)) & (further > 0))

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * GOLDEN_RATIO
        hashes >>= 65 - len(self.entries).bit_length()
        return hashes.view(np.int64)
