"""NumPy representations of texts, words and shingles, for processing Arrow batches on executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# Intermediate arrays are about 20x the size of the input text. At this slice size they still fit in the CPU cache.
_SLICE_BYTES = 1 << 19

_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, k)`` with ``k < counts[i]``, as two arrays."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_low_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the low ``n_bytes`` bytes of each integer from :func:`uint64_windows`."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans can be any length."""
    windows = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mask_low_bytes(windows[positions], n_remaining)
            + n_remaining.astype(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids, chunk_indices = expand_counts(n_tail_chunks)
    offsets = 8 * (chunk_indices + 1)
    tail_hashes = hash_chunks(
        starts[long_spans][span_ids] + offsets, lengths[long_spans][span_ids] - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into one or more slices of whole texts, so working memory does not grow with batch size."""
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *(np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1), len(texts)]
    return (texts[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


@dataclass(frozen=True)
class Words:
    """Word spans and hashes for a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def _find(cls, texts: pa.Array, is_word_byte: bytes) -> "Words":
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = flatten_texts(
            pc.binary_join_element_wise(texts, empty, space)
        )
        in_word = np.frombuffer(b"\0" + data.tobytes().translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            data,
            text_offsets,
            starts,
            lengths,
            offsets,
            hash_spans(data, starts, lengths),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, lowercasing A-Z only."""
        return cls._find(pc.ascii_lower(texts), _IS_NOT_SPACE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Extract lowercased runs of Unicode letters, marks and numbers. ASCII punctuation stays in ``data``."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        return cls._find(normalized, _IS_ALPHANUMERIC)

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
        combined = self.hashes.copy()
        shifted = self.hashes
        last_word_indices = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        for _ in range(1, width):
            shifted = np.roll(shifted, -1)
            shifted[last_word_indices] = 0
            combined *= _GOLDEN_GAMMA
            combined += shifted
        return mix64(combined)
