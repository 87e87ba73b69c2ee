"""Bit-parallel banded sequence alignment, computed one column at a time.

This follows Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming" (1999),
and Hyyrö, "Bit-parallel LCS-length computation revisited" (2004), with vectors that slide down the band. Diagonal ``d``
contains the cells that compare ``pattern[i]`` with ``text[i + d]``. Each bit encodes a row's delta from the row above.
"""

from collections.abc import Hashable, Iterator, Sequence

# The initial number of extra diagonals on each side of the band, and the growth factor used to widen it.
FIRST_MARGIN, MARGIN_GROWTH = 1024, 8


def has_common_subsequence(
    first: Sequence[Hashable], second: Sequence[Hashable], min_length: int
) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` symbols.

    Each sequence can skip at most its length minus ``min_length`` symbols, which bounds the band. Long near-duplicates
    usually align within a much narrower band, so it is widened only while the subsequence found is too short.
    """
    max_margin = min(len(first), len(second)) - min_length
    length_diff = len(second) - len(first)
    if max_margin < 0 or min_length <= 0:
        return min_length <= 0
    margin = min(FIRST_MARGIN, max_margin)
    while (
        _banded_lcs_length(
            first, second, min(length_diff, 0) - margin, max(length_diff, 0) + margin
        )
        < min_length
    ):
        if margin == max_margin:
            return False
        margin = min(margin * MARGIN_GROWTH, max_margin)
    return True


def _banded_lcs_length(
    first: Sequence[Hashable], second: Sequence[Hashable], min_diag: int, max_diag: int
) -> int:
    lcs_length = zero_deltas = 0
    for matches, entering, shift, band in _iter_band_masks(
        first, second, min_diag, max_diag
    ):
        zero_deltas = (zero_deltas | entering) >> shift
        matched = zero_deltas & matches
        sum_bits = zero_deltas + matched
        lcs_length += sum_bits > band
        zero_deltas = (sum_bits | (zero_deltas - matched)) & band
    return lcs_length


def find_best_approximate_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], min_diag: int, max_diag: int
) -> tuple[int, int] | None:
    """Return the edit distance and end offset of the best match of ``pattern`` in ``text`` between two diagonals.

    The band must include diagonal 0. Cells just outside it cost one more than their in-band neighbour, which
    corresponds to a valid alignment path.
    """
    candidates = []
    top = distance = v_pos = v_neg = 0
    for column, (matches, entering, shift, band) in enumerate(
        _iter_band_masks(pattern, text, min_diag, max_diag), 1
    ):
        v_pos = (v_pos | entering) >> shift
        v_neg = v_neg >> shift
        top = top + shift
        diag_zero = ((((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg) & band
        h_pos = v_neg | (band ^ (diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        last_bit = band.bit_length() - 1
        distance += entering.bit_count() + (h_pos >> last_bit) - (h_neg >> last_bit)
        # A match may start anywhere, so the row above the first pattern row has a horizontal delta of zero.
        h_pos = (h_pos << 1 | (top > 0)) & band
        v_pos = (h_neg << 1 & band) | (band ^ (diag_zero | h_pos))
        v_neg = h_pos & diag_zero
        if top + last_bit + 1 == len(pattern):
            candidates.append((distance, column))
    return min(candidates, default=None)


def _iter_band_masks(
    pattern: Sequence[Hashable], text: Sequence[Hashable], min_diag: int, max_diag: int
) -> Iterator[tuple[int, int, bool, int]]:
    """Yield, per column, the match mask, the mask of entering rows, whether the top row leaves, and the band mask.

    The entering mask is computed before the top row is shifted out. Only symbols within the band are stored, each as
    its first row in the band and a bitmask of its rows relative to that one, so a symbol that occurs once uses one bit.
    """
    symbol_masks: dict[Hashable, tuple[int, int]] = {}
    top = bottom = band = 0
    for column, symbol in enumerate(text[: len(pattern) + max_diag], 1):
        new_symbols = pattern[bottom : column - min_diag]
        entering = ((1 << len(new_symbols)) - 1) << (bottom - top)
        for new_symbol in new_symbols:
            first_row, mask = symbol_masks.get(new_symbol, (bottom, 0))
            symbol_masks[new_symbol], bottom = (
                first_row,
                mask | 1 << (bottom - first_row),
            ), bottom + 1
        if shift := top < column - max_diag - 1:
            if remaining_mask := symbol_masks.pop(pattern[top])[1] - 1:
                offset = (remaining_mask & -remaining_mask).bit_length() - 1
                symbol_masks[pattern[top]] = (top + offset, remaining_mask >> offset)
            top += 1
        band = (band | entering) >> shift
        first_row, mask = symbol_masks.get(symbol, (top, 0))
        yield mask << (first_row - top), entering, shift, band
