"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in flat arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` for each pair from ``starts`` and ``counts``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` bounds of slices that each cost less than ``limit``, excluding their first row."""
    return pairwise(
        [0, *np.flatnonzero(np.diff(np.cumsum(costs) // limit)) + 1, len(costs)]
    )


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its group. ``group_ids`` must be sorted."""
    counts = np.bincount(group_ids)
    return concat_ranges(np.ones_like(counts), counts)
