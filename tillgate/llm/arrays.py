"""NumPy building blocks for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def chain(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more item each."""
    return mix64(sequences * GOLDEN_RATIO_64 + items)


def list_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when they are laid end to end."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def list_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For lists of these sizes laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these sizes laid end to end, each element's list and its place in that list."""
    owner = list_parent_indices(sizes)
    return owner, np.arange(len(owner)) - list_offsets(sizes)[owner]


def list_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each list of integers; 0 for an empty one. Unsigned sums wrap around."""
    running = np.insert(np.cumsum(values), 0, 0)
    return np.diff(running[np.insert(np.cumsum(sizes), 0, 0)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of equal neighbours."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(values))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts, sizes = find_runs(ordered)
    return ordered[starts], sizes


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into stretches whose sizes, without that of their last item, fit the budget."""
    cuts, _ = find_runs(list_offsets(sizes) // budget)
    return (slice(*bounds) for bounds in pairwise([*cuts.tolist(), len(sizes)]))
