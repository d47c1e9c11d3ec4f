"""Per-task logic for substring deduplication: split texts into runs of suffixes, then sort and compare them.

A *window* is a prefix of a suffix, with the minimum duplicate length. Its *anchor* (minimizer) is the position,
among its first ``stride``, whose following bytes have the lowest hash. Equal windows have the same anchor offset,
and adjacent windows usually share an anchor. Suffixes that share one form a *run*, stored as one slice of text::

    column   0     first    last    stride - 1           window          last + window
             |......|========|=======|===================|===============|.......|
                    suffixes start   anchor   sort key

The *sort key* is contained in every window of the run, so two windows can be equal only if their runs have the
same sort key.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from grantlake.llm.arrays import (
    uint64_windows,
    expand_counts,
    mask_low_bytes,
    hash_spans,
    counts_to_offsets,
)

_MAX_STRIDE = 1 << 10
_BLOCK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64(2 * _BLOCK_WINDOWS - 1)
_ODD_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def compute_max_stride(window: int) -> int:
    """Return the largest allowed power-of-two stride that leaves at least a third of the window as the sort key."""
    return min(_MAX_STRIDE, 1 << (max(1, 2 * window // 3).bit_length() - 1))


def find_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Assign each window to one run. Yield arrays of text index, origin, first, last and sort key hash.

    The origin is the offset of the run's column 0 within its text.
    """
    stride = compute_max_stride(window)
    key_length = window - stride + 1
    positions = np.arange(_BLOCK_WINDOWS + stride, dtype=np.uint64)
    text_bounds = np.union1d(offsets, offsets - window + 1)
    for base in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        block = data[base : base + _BLOCK_WINDOWS + window - 1]
        n_windows = len(block) - window + 1
        minimizers = mask_low_bytes(
            uint64_windows(block)[: n_windows + stride - 1], key_length
        )
        minimizers *= _ODD_MULTIPLIER
        minimizers &= ~_POSITION_MASK
        minimizers |= positions[: len(minimizers)]
        for level in range(stride.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )

        is_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        is_start[
            text_bounds[slice(*np.searchsorted(text_bounds, [base, base + n_windows]))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        lasts = np.append(starts[1:], n_windows) - 1
        text_indices = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts + window <= offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = starts[in_bounds]
        lasts = lasts[in_bounds]
        anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        origins = anchors - stride + 1
        key_hashes = hash_spans(block, anchors, np.full(len(anchors), key_length))
        yield text_indices, base + origins - offsets[
            text_indices
        ], starts - origins, lasts - origins, key_hashes


def multikey_quicksort(
    strings: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort byte rows within contiguous ``groups``. Return the sort order and the dense ranks of the sorted rows.

    Implements the Bentley-Sedgewick algorithm on eight-byte keys, vectorized across all active segments. Each
    segment is partitioned three ways around its pivot's key, and only the equal partition advances to the next key.
    """
    n_rows, width = strings.shape
    n_keys = -(-width // 8)
    padded = np.zeros((n_rows, 8 * n_keys), np.uint8)
    padded[:, :width] = strings
    keys = padded.view(">u8").astype(np.uint64).ravel()

    order = np.arange(n_rows)
    is_boundary = np.ones(n_rows + 1, bool)
    is_boundary[1:-1] = groups[1:] != groups[:-1]
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    depths = np.zeros(len(boundaries) - 1, np.int64)
    while (is_active := (sizes > 1) & (depths < n_keys)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        segments, offsets = expand_counts(sizes)
        positions = starts[segments] + offsets
        key_indices = order[positions] * n_keys + depths[segments]
        pivot_indices = (counts_to_offsets(sizes)[:-1] + sizes // 2)[segments]
        key = keys[key_indices]
        # Skip over common prefixes, which are typically long here and need no reordering.
        while depths.max() + 1 < n_keys and np.array_equal(key, key[pivot_indices]):
            depths += 1
            key_indices += 1
            key = keys[key_indices]
        partition_ids = (
            3 * segments + (key >= key[pivot_indices]) + (key > key[pivot_indices])
        )
        order[positions] = order[positions][np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + np.cumsum(sizes, axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_boundary[starts] = True
    return order, np.cumsum(is_boundary[:-1]) - 1


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each owner's overlapping or adjacent half-open spans and return them sorted."""
    if not len(owners):
        return owners, starts, stops
    order = np.lexsort((starts, owners))
    owners, starts = owners[order], starts[order]
    owner_offsets = owners.astype(np.int64) << 32
    max_stops = np.maximum.accumulate(owner_offsets + stops[order])
    is_start = np.concatenate([[True], (owner_offsets + starts)[1:] > max_stops[:-1]])
    return (
        owners[is_start],
        starts[is_start],
        (max_stops - owner_offsets)[np.roll(is_start, -1)],
    )


@dataclass
class Runs:
    """A batch of runs with the same stride. ``context`` holds one byte row per run, zeroed outside its windows.

    ``owner`` is the caller's index for the run's text. ``repeated`` flags runs whose windows are all known
    duplicates; these are retained only for comparison with other runs. Runs in the same ``group`` are contiguous,
    and runs in different groups have no window in common.
    """

    owner: np.ndarray
    origin: np.ndarray
    first: np.ndarray
    last: np.ndarray
    repeated: np.ndarray
    group: np.ndarray
    context: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Runs":
        return Runs(*(getattr(self, field.name)[index] for field in fields(self)))


def read_contexts(
    data: np.ndarray,
    origins: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    window: int,
) -> np.ndarray:
    """Extract the contexts of maximum-stride runs. ``data`` must extend one stride past the runs on both sides."""
    columns = np.arange(window + compute_max_stride(window) - 1, dtype=np.int32)
    contexts = sliding_window_view(data, len(columns))[origins]
    contexts *= (columns >= first[:, None]) & (columns < last[:, None] + window)
    return contexts


class Bucket:
    """An in-memory batch of sorted, deduplicated runs and the duplicate spans found among them."""

    def __init__(self, runs: Runs, window: int) -> None:
        self.runs = runs
        self._window = window
        self._spans: list[tuple[np.ndarray, ...]] = []
        self._sort()

    @property
    def stride(self) -> int:
        """The maximum number of suffixes per run."""
        return self.runs.context.shape[1] - self._window + 1

    def _sort(self) -> None:
        """Order runs by sort key, then extent and remaining bytes. Record duplicate runs and keep one of each."""
        runs, anchor = self.runs, self.stride - 1
        order, key_ranks = multikey_quicksort(
            runs.context[:, anchor : self._window], runs.group
        )
        extent = np.stack([runs.first, runs.last], axis=1).astype(">u2").view(np.uint8)
        secondary_keys = np.hstack(
            [extent, runs.context[:, self._window :], runs.context[:, :anchor]]
        )
        secondary_order, ranks = multikey_quicksort(secondary_keys[order], key_ranks)
        order = order[secondary_order]

        is_duplicate = np.bincount(ranks)[ranks] > 1
        new_dups = order[is_duplicate & ~runs.repeated[order]]
        origins = runs.origin[new_dups]
        self._spans.append(
            (
                runs.owner[new_dups],
                origins + runs.first[new_dups],
                origins + runs.last[new_dups] + self._window,
            )
        )
        keep_mask = np.diff(ranks, prepend=-1) > 0
        self.runs = runs[order[keep_mask]]
        self.runs.group = key_ranks[keep_mask]
        self.runs.repeated |= is_duplicate[keep_mask]

    def split(self, n_parts: int) -> None:
        """Split each run into up to ``n_parts`` (a power of two) runs with longer, more selective sort keys."""
        stride = max(1, self.stride // n_parts)
        runs = self.runs
        shifts = np.arange(0, self.stride, stride)[:, None]
        parts, run_indices = np.nonzero(
            (runs.first < shifts + stride) & (runs.last >= shifts)
        )
        shift = parts * stride
        self.runs = Runs(
            runs.owner[run_indices],
            runs.origin[run_indices] + shift,
            np.maximum(runs.first[run_indices] - shift, 0),
            np.minimum(runs.last[run_indices] - shift, stride - 1),
            runs.repeated[run_indices],
            runs.group[run_indices] * n_parts + parts,
            sliding_window_view(runs.context, self._window + stride - 1, axis=1)[
                run_indices, shift
            ],
        )
        self._sort()

    def detach_edges(self) -> "Bucket":
        """Remove and return the runs with the first or last sort key, which may continue in adjacent buckets."""
        at_edge = np.isin(self.runs.group, self.runs.group[[0, -1]])
        edges, self.runs = self.runs[at_edge], self.runs[~at_edge]
        return Bucket(edges, self._window)

    def resolve(self) -> None:
        """Find all remaining duplicates by splitting runs that share a sort key down to single suffixes."""
        while self.stride > 1 and len(self.runs.group):
            groups = self.runs.group
            is_unresolved = (np.bincount(groups) > 1) & (
                np.bincount(groups, ~self.runs.repeated) > 0
            )
            self.runs = self.runs[is_unresolved[groups]]
            self.split(4)

    def spans(self) -> tuple[np.ndarray, ...]:
        """Return the byte spans covered by duplicate windows, as arrays of owner, start and stop."""
        return merge_spans(*map(np.concatenate, zip(*self._spans)))
