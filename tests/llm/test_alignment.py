"""Test banded bit-vector alignment against the full dynamic programming reference."""

import tracemalloc
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import alignment
from meterlake.llm.alignment import has_common_subsequence, find_best_approximate_match
from tests.llm.brute_force import lcs_length, edit_distance_last_row

thorough_settings = settings(max_examples=500, deadline=None, database=None)


@thorough_settings
@given(st.text("abc", max_size=80), st.text("abc", max_size=80), st.integers(-2, 2))
def test_has_common_subsequence_matches_reference_lcs(first, second, delta):
    assert has_common_subsequence(first, second, lcs_length(first, second) + delta) == (
        delta <= 0
    )


@thorough_settings
@given(
    st.text("abcdef", min_size=20, max_size=80),
    st.text("abcdef", min_size=20, max_size=80),
    st.integers(-2, 2),
)
def test_incremental_band_widening_matches_reference_lcs(first, second, delta):
    with patch.multiple(alignment, FIRST_MARGIN=1, MARGIN_GROWTH=2):
        assert has_common_subsequence(
            first, second, lcs_length(first, second) + delta
        ) == (delta <= 0)


def test_memory_is_bounded_for_long_sequences_at_max_band_width():
    original = [*range(30_000)]
    shifted = [*range(3_000, 33_000)]
    tracemalloc.start()
    try:
        assert has_common_subsequence(original, shifted, 27_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * len(original)
    assert not has_common_subsequence(original, shifted, 27_001)


@thorough_settings
@given(st.text("abc", min_size=1, max_size=20), st.text("abc", min_size=1, max_size=80))
def test_finds_best_match_in_any_band_containing_it(pattern, text):
    edits, end = min(
        (int(cost), end)
        for end, cost in enumerate(edit_distance_last_row(pattern, text))
        if end
    )
    assert find_best_approximate_match(pattern, text, -len(pattern), len(text)) == (
        edits,
        end,
    )
    diagonal = end - len(pattern)
    assert find_best_approximate_match(
        pattern, text, min(diagonal - edits, 0), max(diagonal + edits, 0)
    ) == (edits, end)
