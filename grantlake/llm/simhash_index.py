"""Executor-side logic for decontamination: search texts for windows that are near-duplicates of a benchmark item."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from grantlake.llm.arrays import Words, expand_counts, mix64, counts_to_offsets

N_BLOCKS, BLOCK_BITS = 8, 16
_WINDOWS_PER_BATCH = 128
_FILTER_BITS = 24

# (item index, similarity to the window, window start, window stop)
_Leak = tuple[int, float, int, int]


@dataclass(frozen=True)
class LeakRule:
    """A window leaks an item with the same word count if their weighted Jaccard similarity is at least ``threshold``.

    Both are treated as multisets of ``width``-word shingles, or as a single shingle if the item is shorter than that.
    Shingles are weighted by the byte length of their words, which downweights runs of short function words. Only pairs
    whose 128-bit SimHashes are within Hamming distance ``radius`` are compared. At a similarity of 0.8, the distance
    has a mean of 19 bits and a standard deviation of 4.

    Editing a word changes every shingle that contains it. With the defaults, one interior edit to an n-word item gives
    a similarity of about (n - 9) / (n + 1), which misses the threshold for items under 49 words. Use a smaller
    ``width`` to detect shorter edited items.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 31

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or self.radius < 0:
            raise ValueError(
                "width must be positive, threshold above 0 and at most 1, and radius not negative"
            )


def simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's weighted SimHash as a row of blocks. Overlapping windows reuse the same prefix sums."""
    bits = np.unpackbits(
        np.stack([hashes, mix64(hashes)], axis=1).view(np.uint8), axis=1
    )
    prefix_sums = np.zeros((len(hashes) + 1, N_BLOCKS * BLOCK_BITS), np.int64)
    np.cumsum(
        (2 * bits.view(np.int8) - 1) * weights[:, None], axis=0, out=prefix_sums[1:]
    )
    return np.packbits(prefix_sums[stops] > prefix_sums[starts], axis=1).view(np.uint16)


def _popcount(blocks: np.ndarray) -> np.ndarray:
    return np.unpackbits(blocks.view(np.uint8), axis=1).sum(axis=1)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) to find all fingerprints within a Hamming radius.

    If two fingerprints differ in at most ``radius`` bits, at least one block differs in at most ``radius // N_BLOCKS``
    bits. It is therefore enough to probe the values within that distance of each block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        keys = self._keyed(fingerprints).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // N_BLOCKS
        self._flips = np.zeros(1, np.int32)
        for _ in range(min(BLOCK_BITS, radius // N_BLOCKS)):
            self._flips = np.union1d(
                self._flips,
                self._flips[:, None] | (1 << np.arange(BLOCK_BITS, dtype=np.int32)),
            )

    @staticmethod
    def _keyed(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints + (np.arange(N_BLOCKS, dtype=np.int32) << BLOCK_BITS)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        probes = (self._keyed(queries)[:, :, None] ^ self._flips).ravel()
        probe_idx = np.flatnonzero(np.isin(probes, self._keys, kind="table"))
        low, high = (
            np.searchsorted(self._keys, probes[probe_idx], side)
            for side in ("left", "right")
        )
        hits, bucket_offsets = expand_counts(high - low)
        n_indexed = len(self._fingerprints)
        probes_per_query = N_BLOCKS * len(self._flips)
        pairs = np.unique(
            probe_idx[hits] // probes_per_query * n_indexed
            + self._owners[low[hits] + bucket_offsets]
        )
        query_idx, candidate_idx = np.divmod(pairs, n_indexed)
        in_radius = (
            _popcount(queries[query_idx] ^ self._fingerprints[candidate_idx])
            <= self._radius
        )
        return query_idx[in_radius], candidate_idx[in_radius]


@dataclass(frozen=True)
class _Shingles:
    """The hash and weight of the shingle starting at each word."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "_Shingles":
        cum_lengths = np.pad(counts_to_offsets(words.lengths), (0, width - 1), "edge")
        return cls(
            words.shingle_hashes(width), cum_lengths[width:] - cum_lengths[:-width]
        )

    def __getitem__(self, index: slice | np.ndarray) -> "_Shingles":
        return _Shingles(self.hashes[index], self.weights[index])

    def similarity(self, other: "_Shingles") -> float:
        """Return the weighted Jaccard similarity of the two shingle multisets."""
        _, shingle_ids = np.unique(
            np.concatenate([self.hashes, other.hashes]), return_inverse=True
        )
        unmatched_weight = np.abs(
            np.bincount(shingle_ids, np.concatenate([self.weights, -other.weights]))
        ).sum()
        total_weight = self.weights.sum() + other.weights.sum()
        return float(
            (total_weight - unmatched_weight) / (total_weight + unmatched_weight)
        )


class _ItemLengthGroup:
    """Benchmark items with the same word count, and therefore the same window size."""

    def __init__(
        self, item_indices: np.ndarray, shingles: _Shingles, rule: LeakRule
    ) -> None:
        self._numbers = item_indices
        self._shingles = shingles
        self._threshold = rule.threshold
        self._length = shingles.hashes.shape[1]
        self.vocabulary = np.unique(shingles.hashes)
        full_window = np.array([0]), np.array([self._length])
        fingerprints = [
            simhashes(*item, *full_window)
            for item in zip(shingles.hashes, shingles.weights)
        ]
        self._index = HammingIndex(np.concatenate(fingerprints), rule.radius)

    def windows(
        self, hits: np.ndarray, bounds: np.ndarray, cum_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate windows: those with enough shingle weight in ``vocabulary`` to meet the threshold.

        ``hits`` holds the positions of in-vocabulary shingles, ``bounds`` the shingle range of each hit's text, and
        ``cum_weights`` the cumulative shingle weights. A text shorter than the items is treated as a single window.
        """
        hit_idx, lookback = expand_counts(
            np.minimum(self._length, np.diff(hits, prepend=-self._length))
        )
        low, high = bounds[:, hit_idx]
        starts = np.maximum(
            low, np.minimum(hits[hit_idx] - lookback, high - self._length)
        )
        starts, first_idx = np.unique(starts, return_index=True)
        stops = np.minimum(starts + self._length, high[first_idx])
        cum_hit_weights = counts_to_offsets(cum_weights[hits + 1] - cum_weights[hits])
        hit_weight = (
            cum_hit_weights[np.searchsorted(hits, stops)]
            - cum_hit_weights[np.searchsorted(hits, starts)]
        )
        is_candidate = (
            hit_weight / (cum_weights[stops] - cum_weights[starts]) >= self._threshold
        )
        return starts[is_candidate], stops[is_candidate]

    def leaks(
        self, shingles: _Shingles, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[_Leak]:
        """Fingerprint the windows, query the index and yield verified matches. Windows must be sorted by start."""
        is_boundary = (np.diff(starts) > self._length) | (
            np.diff(starts // _WINDOWS_PER_BATCH) > 0
        )
        for batch in (
            np.split(np.arange(len(starts)), np.flatnonzero(is_boundary) + 1)
            if len(starts)
            else ()
        ):
            offset = starts[batch[0]]
            span = shingles[offset : stops[batch[-1]]]
            fingerprints = simhashes(
                span.hashes, span.weights, starts[batch] - offset, stops[batch] - offset
            )
            for window_idx, item_idx in zip(*self._index.search(fingerprints)):
                start = int(starts[batch[window_idx]])
                stop = int(stops[batch[window_idx]])
                similarity = shingles[start:stop].similarity(self._shingles[item_idx])
                if similarity >= self._threshold:
                    yield int(self._numbers[item_idx]), similarity, start, stop


class BenchmarkIndex:
    """Search index over a block of benchmark items. Items with no words are skipped."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, rule: LeakRule
    ) -> None:
        self._item_ids = item_ids
        self._by_width: dict[int, list[_ItemLengthGroup]] = {}
        words = Words.alphanumeric(texts)
        word_counts = np.diff(words.offsets)
        widths = np.minimum(word_counts, rule.width)
        filter_bits = np.zeros(1 << _FILTER_BITS, bool)
        for width in np.unique(widths[widths > 0]).tolist():
            shingles = _Shingles.of(words, width)
            for n_words in np.unique(word_counts[widths == width]):
                item_indices = np.flatnonzero(word_counts == n_words)
                item_shingles = shingles[
                    words.offsets[item_indices, None] + np.arange(n_words - width + 1)
                ]
                self._by_width.setdefault(width, []).append(
                    _ItemLengthGroup(item_indices, item_shingles, rule)
                )
                filter_bits[self._filter_slots(item_shingles.hashes)] = True
        self._filter = np.packbits(filter_bits, bitorder="little")

    @staticmethod
    def _filter_slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def _leaks(self, words: Words) -> Iterator[_Leak]:
        for width, item_groups in self._by_width.items():
            shingles = _Shingles.of(words, width)
            cum_weights = counts_to_offsets(shingles.weights)
            slots = self._filter_slots(shingles.hashes)
            hits = np.flatnonzero(
                (self._filter[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
            )
            text_indices = np.searchsorted(words.offsets, hits, "right") - 1
            bounds = np.stack(
                [
                    words.offsets[text_indices],
                    words.offsets[text_indices + 1] - width + 1,
                ]
            )
            hits, bounds = hits[hits < bounds[1]], bounds[:, hits < bounds[1]]
            hashes = shingles.hashes[hits]
            for group in item_groups:
                in_vocabulary = (
                    group.vocabulary.take(
                        np.searchsorted(group.vocabulary, hashes), mode="clip"
                    )
                    == hashes
                )
                if in_vocabulary.any():
                    windows = group.windows(
                        hits[in_vocabulary], bounds[:, in_vocabulary], cum_weights
                    )
                    for item_idx, similarity, start, stop in group.leaks(
                        shingles, *windows
                    ):
                        yield item_idx, similarity, start, stop + width - 1

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best match per item as (id, similarity, start word, stop word). Ties keep the first."""
        words = Words.alphanumeric(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for item_idx, similarity, start, stop in self._leaks(words):
            text_idx = np.searchsorted(words.offsets, start, "right") - 1
            offset = int(words.offsets[text_idx])
            if (
                item_idx not in best_matches[text_idx]
                or similarity > best_matches[text_idx][item_idx][1]
            ):
                best_matches[text_idx][item_idx] = (
                    self._item_ids[item_idx],
                    similarity,
                    start - offset,
                    stop - offset,
                )
        return [list(leaks.values()) for leaks in best_matches]
