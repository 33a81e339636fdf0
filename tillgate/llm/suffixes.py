"""Suffix arrays and longest previous factors for suffixes compared up to a fixed depth."""

import numpy as np


def suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of suffixes given as the rows of a byte matrix.

    The LCP array holds the length of each suffix's longest common prefix with its predecessor.
    """
    depth = suffixes.shape[1]
    order = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    sorted_suffixes = suffixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the length of each suffix's longest prefix that also starts at a smaller position.

    Lengths below ``min_length`` are reported as 0. Inputs and output are in suffix array order.
    The longest match is with the nearest suffix on either side that has a smaller position
    (Crochemore and Ilie, 2008).
    """
    previous = _match_with_previous_smaller(positions, lcp, min_length)
    following = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(previous, following[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find the LCP with the nearest preceding suffix at a smaller position, by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
