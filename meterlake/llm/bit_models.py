"""NumPy implementation of logistic context mixing over arrays of byte windows.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each byte is encoded as a
sequence of binary decisions. For each decision, one predictor per context length looks up two counts in a hash table.
A mixer computes a weighted sum of their log-odds, with weights gated by the confidence of the longest contexts, and a
calibration table of observed frequencies maps the sum to the final probability.

A window is a target byte and its preceding context, packed into an integer with the target as the most significant
byte. All log-odds refer to the observed outcome of a decision.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np

from meterlake.llm.fingerprints import KeyIndex, concat_ranges, mix64

Owner = TypeVar("Owner")

CONTEXT_BYTES = (1, 2, 3, 5)
BYTE_SHIFT = 8 * max(CONTEXT_BYTES)
END = b"\n"

# Windows per training step, and decisions per adaptation step within a text.
TRAINING_BATCH_SIZE = 1024
ADAPTATION_BATCH_SIZE = 1024
ADAPTING_RATE = np.float32(0.2 / ADAPTATION_BATCH_SIZE)

WINDOWS_AT_ONCE = 1 << 17
_MAX_WINDOWS_PER_CHUNK = 1 << 17
_ENCODING_BATCH_SIZE = 1 << 12

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

_NUM_PREDICTORS = len(CONTEXT_BYTES)
_PRIOR_COUNT = np.float32(0.4)
# Context counts at which each confidence level starts. The levels of the two longest contexts select the gate.
_CONFIDENCE_THRESHOLDS = np.array([1, 3, 10, 40, 200, 2000, 50_000], np.float32)
_NUM_CONFIDENCE_LEVELS = len(_CONFIDENCE_THRESHOLDS) + 1
_NUM_GATES = _NUM_CONFIDENCE_LEVELS**2
_PRIOR_WEIGHT = 1 / _NUM_PREDICTORS
_PRIOR_PRECISION = 4.0
_LONGEST_STEP = 0.25

# The calibration table has bins for log-odds from -12 to 12 and is initialized to the logistic function.
_BINS_PER_UNIT = np.float32(8)
_BIN_LOG_ODDS = (
    np.arange(-12 * _BINS_PER_UNIT, 12 * _BINS_PER_UNIT + 1, dtype=float)
    / _BINS_PER_UNIT
)
_CENTER_BIN = np.float32(len(_BIN_LOG_ODDS) / 2)
_BIN_ERRORS = (1 / (1 + np.exp(_BIN_LOG_ODDS))).astype(np.float32)
_PRIOR_DECISIONS = 100


def chunk_text_windows(text: bytes) -> list[np.ndarray]:
    """Split a text's windows into chunks of bounded size for :func:`iter_window_batches`.

    The text is normalized first: A-Z is lowercased, words are joined by single spaces, and :data:`END` is appended.
    """
    segments = text.translate(_NORMALIZATION_TABLE).split(b"  ")
    normalized = b" ".join(filter(None, map(bytes.strip, segments))) + END
    windows = np.ndarray(
        len(normalized),
        "<i8",
        END * max(CONTEXT_BYTES) + normalized + bytes(8),
        strides=1,
    )
    return [
        windows[start : start + _MAX_WINDOWS_PER_CHUNK]
        for start in range(0, len(windows), _MAX_WINDOWS_PER_CHUNK)
    ]


def iter_window_batches(
    chunks: Iterable[tuple[Owner, np.ndarray]], batch_size: int
) -> Iterator[tuple[np.ndarray, list[tuple[Owner, int]]]]:
    """Yield batches of about ``batch_size`` windows in input order, with the owner and size of each chunk."""
    owners, buffer, size = [], [], 0
    for owner, chunk in chunks:
        owners.append((owner, len(chunk)))
        buffer.append(chunk)
        size += len(chunk)
        if size >= batch_size:
            yield _trim_windows(buffer), owners
            owners, buffer, size = [], [], 0
    if buffer:
        yield _trim_windows(buffer), owners


def _trim_windows(chunks: list[np.ndarray]) -> np.ndarray:
    windows = np.concatenate(chunks)
    windows &= (1 << BYTE_SHIFT + 8) - 1
    return windows


@dataclass(frozen=True)
class Decisions:
    """Huffman-encodes bytes, roughly halving the number of decisions, and maps each decision to its counter slots.

    A byte's path is stored in ``node`` and ``bit``, from index ``first[byte]`` to ``first[byte] + length[byte]``.
    """

    first: np.ndarray
    length: np.ndarray
    node: np.ndarray
    bit: np.ndarray
    table_bits: int

    @classmethod
    def of(cls, byte_counts: Sequence[int], table_bits: int) -> "Decisions":
        """Build the Huffman tree from the counts of all 256 bytes. Frequent nodes get low IDs for memory locality."""
        paths: list[list[tuple[int, int]]] = [[] for _ in byte_counts]
        trees = sorted((count + 1, [byte]) for byte, count in enumerate(byte_counts))
        while len(trees) > 1:
            (left_count, left), (right_count, right) = heapq.heappop(
                trees
            ), heapq.heappop(trees)
            for bit, leaves in enumerate((left, right)):
                for byte in leaves:
                    paths[byte].insert(0, (len(trees), bit))
            heapq.heappush(trees, (left_count + right_count, left + right))
        length = np.array([len(path) for path in paths])
        node, bit = np.array(
            [step for path in paths for step in path], np.int32
        ).T.copy()
        return cls(np.cumsum(length) - length, length, node, bit, table_bits)

    @property
    def slots(self) -> int:
        """The number of slots in the counter table."""
        return 1 << self.table_bits

    def spell(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the decision count per window, the bit per decision, and the slot per decision and predictor."""
        lengths = self.length[windows >> BYTE_SHIFT]
        path_indices = concat_ranges(self.first[windows >> BYTE_SHIFT], lengths)
        sizes = np.array(CONTEXT_BYTES)
        contexts = (windows[:, None] & (1 << BYTE_SHIFT) - 1) >> (
            BYTE_SHIFT - 8 * sizes
        ) | sizes << BYTE_SHIFT
        base_slots = mix64(contexts.view(np.uint64)) >> (64 - self.table_bits)
        slots = np.repeat(base_slots.view(np.int64), lengths, axis=0)
        slots += self.node[path_indices][:, None]
        slots &= self.slots - 1
        return lengths, self.bit[path_indices], slots


@dataclass(frozen=True)
class Counters:
    """Sparse counts of zero and one bits. Each stored slot has a row in ``counts``; all other slots map to row 0."""

    index: KeyIndex
    counts: np.ndarray

    @classmethod
    def zeros(cls, size: int, slot_arrays: Iterable[np.ndarray]) -> "Counters":
        """Create a zeroed table of ``size`` slots with one row per distinct slot in ``slot_arrays``."""
        slots = _distinct(slot_arrays)
        return cls(
            KeyIndex.of(slots, np.arange(1, len(slots) + 1), size),
            np.zeros((len(slots) + 1, 2), np.float32),
        )

    def rows(self, slots: np.ndarray) -> np.ndarray:
        """Return each slot's row index in ``counts``."""
        return self.index.numbers(slots)

    def at(self, slots: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones for each slot."""
        return self.counts.take(self.rows(slots), axis=0)


_EMPTY_COUNTERS = Counters(
    KeyIndex.of(np.arange(0), np.arange(0), 0), np.zeros((1, 2), np.float32)
)


def find_missing_slots(
    decisions: Decisions, counters: Counters, windows: np.ndarray
) -> np.ndarray:
    """Return the distinct slots required by ``windows`` that are missing from ``counters``."""
    return _distinct(
        slots
        for _, slots in _iter_missing_slots_by_window(decisions, counters, windows)
    )


def _iter_missing_slots_by_window(
    decisions: Decisions, counters: Counters, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of window indices and their slots missing from ``counters``, in window order."""
    for indices in _split_into_batches(np.arange(len(windows))):
        lengths, _, slots = decisions.spell(windows[indices])
        missing = np.flatnonzero(counters.rows(slots) == 0)
        yield np.repeat(indices, lengths)[missing // _NUM_PREDICTORS], slots.take(
            missing
        )


def train_online(
    decisions: Decisions,
    frequent: Counters,
    rare: Counters,
    windows: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Train a mixer in one pass over count-weighted windows, taking a Newton step per mini-batch.

    Each decision is subtracted from its own counters (leave-one-out) so that the weights generalize to unseen text.
    Returns a vector of statistics that can be summed across passes and passed to :meth:`Mixer.of`.
    """
    weights = np.full((_NUM_GATES, _NUM_PREDICTORS, 1), _PRIOR_WEIGHT)
    hessian = np.zeros((_NUM_GATES, _NUM_PREDICTORS, _NUM_PREDICTORS))
    bin_counts = np.zeros(len(_BIN_LOG_ODDS))
    order = np.argsort(mix64(windows.view(np.uint64)))
    for batch_indices in np.split(
        order, range(TRAINING_BATCH_SIZE, len(order), TRAINING_BATCH_SIZE)
    ):
        lengths, bits, slots = decisions.spell(windows[batch_indices])
        sample_weights = np.repeat(counts[batch_indices], lengths)
        rows = np.arange(len(bits))
        bit_counts = frequent.at(slots) + rare.at(slots)
        observed_counts = bit_counts[rows, :, bits] - 1
        other_counts = bit_counts[rows, :, 1 - bits]
        inputs = _log_odds(observed_counts, other_counts)
        gates = _gate_indices(_confidence(observed_counts + other_counts))
        logits = (inputs * weights[gates, :, 0]).sum(axis=1)
        bin_counts += np.bincount(
            _bin_indices(logits).clip(0, len(bin_counts) - 1),
            sample_weights,
            len(bin_counts),
        )

        errors = np.exp(-np.logaddexp(0, logits))
        outer_products = (
            inputs[:, :, None].astype(float) * inputs[:, None, :]
        ).reshape(len(inputs), -1)
        hessian += _sums_by_gate(
            gates, outer_products, sample_weights * errors * (1 - errors)
        ).reshape(hessian.shape)
        gradient = _sums_by_gate(gates, inputs, sample_weights * errors)[:, :, None]
        weights += np.linalg.solve(_with_prior(hessian), gradient).clip(
            -_LONGEST_STEP, _LONGEST_STEP
        )
    return np.concatenate([hessian.ravel(), (hessian @ weights).ravel(), bin_counts])


NUM_LEARNED_VALUES = _NUM_GATES * _NUM_PREDICTORS * (_NUM_PREDICTORS + 1) + len(
    _BIN_LOG_ODDS
)


class Coding:
    """Encoding state for one text: its length ``n_bytes``, accumulated ``bits`` and current ``gains``."""

    def __init__(self, text: bytes) -> None:
        self._stretches = chunk_text_windows(text)
        self._taken = 0
        self.n_bytes = sum(map(len, self._stretches))
        self.bits = 0.0
        self.gains = np.ones(_NUM_PREDICTORS, np.float32)

    def take(self, end: int | None = None) -> list[tuple["Coding", np.ndarray]]:
        """Consume and return the remaining chunks, stopping before index ``end`` if given."""
        chunks = self._stretches[self._taken : end]
        self._taken += len(chunks)
        return [(self, chunk) for chunk in chunks]


@dataclass(frozen=True)
class Mixer:
    """Model state shared by all tasks: frequent counters, weights per gate, and the bit cost of each log-odds bin.

    ``frequent_windows`` are sorted by descending frequency and only use slots in ``counters``. Their inputs are cached.
    """

    decisions: Decisions
    counters: Counters
    frequent_windows: np.ndarray
    weights: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(
        cls,
        decisions: Decisions,
        counters: Counters,
        frequent_windows: np.ndarray,
        stats: np.ndarray,
    ) -> "Mixer":
        """Build a mixer from summed :func:`train_online` results, averaging the passes' weights by their precision."""
        hessian, weighted_sums, bin_counts = np.split(
            stats, [_NUM_GATES * _NUM_PREDICTORS**2, -len(_BIN_LOG_ODDS)]
        )
        weights = np.linalg.solve(
            _with_prior(hessian.reshape(_NUM_GATES, _NUM_PREDICTORS, _NUM_PREDICTORS)),
            weighted_sums.reshape(_NUM_GATES, _NUM_PREDICTORS, 1)
            + _PRIOR_PRECISION * _PRIOR_WEIGHT,
        )
        probs = (bin_counts + _PRIOR_DECISIONS / (1 + np.exp(-_BIN_LOG_ODDS))) / (
            bin_counts + bin_counts[::-1] + _PRIOR_DECISIONS
        )
        return cls(
            decisions,
            counters,
            frequent_windows,
            weights[:, :, 0].astype(np.float32),
            -np.log2(probs),
        )

    def rare_slots(
        self, chunks: Iterable[tuple[Owner, np.ndarray]]
    ) -> Iterator[list[tuple[Owner, np.ndarray]]]:
        """Yield, in batches, the distinct slots required by each chunk that are missing from this mixer."""
        for windows, owners in iter_window_batches(chunks, WINDOWS_AT_ONCE):
            uncached = np.flatnonzero(self._window_index.numbers(windows) == 0)
            missing = _iter_missing_slots_by_window(
                self.decisions, self.counters, windows[uncached]
            )
            indices, slots = map(np.concatenate, zip(*missing))
            ends = np.searchsorted(
                uncached[indices], np.cumsum([size for _, size in owners])
            )
            yield [
                (owner, _distinct([chunk_slots]))
                for (owner, _), chunk_slots in zip(owners, np.split(slots, ends))
            ]

    def code_lengths(
        self, texts: Sequence[bytes], rare: Counters = _EMPTY_COUNTERS
    ) -> Iterator[tuple[int, float]]:
        """Return each text's normalized length in bytes and code length in bits. See :meth:`advance`."""
        states = [Coding(text) for text in texts]
        self.advance([chunk for state in states for chunk in state.take()], rare)
        return ((state.n_bytes, state.bits) for state in states)

    def advance(
        self, chunks: Iterable[tuple[Coding, np.ndarray]], rare: Counters
    ) -> None:
        """Encode the next chunks of each text. ``rare`` holds the counters that exist for their :meth:`rare_slots`.

        The weights adapt within a text, using only decisions that have already been scored, and reset for the next
        text. Each score is therefore independent of the other texts being scored.
        """
        for windows, owners in iter_window_batches(chunks, WINDOWS_AT_ONCE):
            offsets = self._window_index.numbers(windows)
            lengths = self.decisions.length.take(windows >> BYTE_SHIFT)
            uncached = np.flatnonzero(offsets == 0)
            start = 0
            cursor = 0
            _, uncached_inputs = self._weighted_inputs(windows[uncached], rare)
            # Negative row indices mark cache misses, which are filled from uncached_inputs.
            offsets[uncached] = -lengths[uncached]
            for state, size in owners:
                chunk_slice = slice(start, start + size)
                start = start + size
                rows = concat_ranges(offsets[chunk_slice] - 1, lengths[chunk_slice])
                inputs = self._frequent_inputs.take(rows, axis=0, mode="clip")
                misses = np.flatnonzero(rows < 0)
                inputs[misses], cursor = uncached_inputs[
                    cursor : cursor + len(misses)
                ], cursor + len(misses)
                state.bits += self._code(inputs, state.gains)

    def _code(self, inputs: np.ndarray, gains: np.ndarray) -> float:
        """Return the bit cost of consecutive decisions, updating ``gains`` (per-predictor weight factors) in place."""
        # Keep gains in bin units and each batch contiguous, since NumPy calls on these small arrays dominate runtime.
        scaled_gains = gains * _BINS_PER_UNIT
        learning_rate = np.asarray(ADAPTING_RATE * _BINS_PER_UNIT)
        center_bin = np.asarray(_CENTER_BIN)
        tail_start = len(inputs) - len(inputs) % ADAPTATION_BATCH_SIZE
        bins = []
        for batch in (
            *inputs[:tail_start]
            .reshape(-1, ADAPTATION_BATCH_SIZE, _NUM_PREDICTORS)
            .mT.copy(),
            inputs[tail_start:].T.copy(),
        ):
            bins.append((scaled_gains.dot(batch) + center_bin).astype(np.intp))
            scaled_gains += learning_rate * batch.dot(
                _BIN_ERRORS.take(bins[-1], mode="clip")
            )
        gains[:] = scaled_gains / _BINS_PER_UNIT
        return self.costs.take(np.concatenate(bins), mode="clip").sum()

    def _weighted_inputs(
        self, windows: np.ndarray, rare: Counters = _EMPTY_COUNTERS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the decision count per window, and each decision's log-odds multiplied by their gated weights."""
        weights_by_bit = np.concatenate([-self.weights, self.weights])
        lengths = self.decisions.length[windows >> BYTE_SHIFT]
        start = 0
        inputs = np.empty((lengths.sum(), _NUM_PREDICTORS), np.float32)
        for _, bits, slots in map(self.decisions.spell, _split_into_batches(windows)):
            rows = self.counters.rows(slots)
            log_odds, confidence = (values.take(rows) for values in self._predictions)
            missing = np.flatnonzero(rows == 0)
            log_odds.flat[missing], confidence.flat[missing] = _predict(
                rare.at(slots.take(missing))
            )
            weights = weights_by_bit.take(
                bits * _NUM_GATES + _gate_indices(confidence), axis=0
            )
            np.multiply(log_odds, weights, out=inputs[start : start + len(bits)])
            start += len(bits)
        return lengths, inputs

    @cached_property
    def _predictions(self) -> tuple[np.ndarray, np.ndarray]:
        return _predict(self.counters.counts)

    @cached_property
    def _window_index(self) -> KeyIndex:
        """Index mapping each frequent window to its first row (1-based) in :attr:`_frequent_inputs`."""
        lengths = self.decisions.length[self.frequent_windows >> BYTE_SHIFT]
        return KeyIndex.of(
            self.frequent_windows, np.cumsum(lengths) - lengths + 1, 1 << BYTE_SHIFT + 8
        )

    @cached_property
    def _frequent_inputs(self) -> np.ndarray:
        """Weighted inputs of the frequent windows, padded with a dummy window so the array is never empty."""
        return self._weighted_inputs(np.append(self.frequent_windows, 0))[1]


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        values, range(_ENCODING_BATCH_SIZE, len(values), _ENCODING_BATCH_SIZE)
    )


def _distinct(slots: Iterable[np.ndarray]) -> np.ndarray:
    sorted_slots = np.concatenate([[-1], *slots])
    sorted_slots.sort()
    return sorted_slots[1:][sorted_slots[1:] != sorted_slots[:-1]]


def _predict(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds of a one bit and the confidence level for each pair of counts."""
    zeros, ones = counts.T
    return _log_odds(ones, zeros), _confidence(zeros + ones)


def _log_odds(count: np.ndarray, other_count: np.ndarray) -> np.ndarray:
    return np.log((count + _PRIOR_COUNT) / (other_count + _PRIOR_COUNT))


def _confidence(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_CONFIDENCE_THRESHOLDS, counts, side="right").astype(
        np.uint8
    )


def _gate_indices(confidence: np.ndarray) -> np.ndarray:
    return confidence[:, -1] * _NUM_CONFIDENCE_LEVELS + confidence[:, -2]


def _bin_indices(log_odds: np.ndarray) -> np.ndarray:
    return (log_odds * _BINS_PER_UNIT + _CENTER_BIN).astype(np.intp)


def _with_prior(hessian: np.ndarray) -> np.ndarray:
    return hessian + _PRIOR_PRECISION * np.eye(_NUM_PREDICTORS)


def _sums_by_gate(
    gates: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.bincount(gates, column * weights, _NUM_GATES) for column in values.T],
        axis=1,
    )
