"""Executor-side logic for the Jaccard join: convert texts to shingle sets and compare blocks of sets."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlake.llm.arrays import Words, mix64, counts_to_offsets, split_batch

# The uniqueness check samples shingles at this multiple of the fraction by which two linked sets may differ.
_SCREEN_FACTOR = 2
_SHINGLES_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their ``width``-word shingle sets have a Jaccard index of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``width`` words yields a single
    shingle, and a text with no words is never linked. Shingles are compared by their 64-bit hashes.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold is above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reach(self, size: Column, n_shared: Column) -> Column:
        """Return the largest set size that can link to a set of ``size`` shingles with an overlap of ``n_shared``."""
        numerator, denominator = self.ratio
        return (
            F.call_function(
                "div",
                n_shared.cast("long") * (numerator + denominator),
                F.lit(numerator),
            )
            - size
        )

    def can_link(self, size: Column, n_shared: Column) -> Column:
        """Return whether a set of ``size`` shingles can meet the threshold with an overlap of ``n_shared``."""
        return self.reach(size, n_shared) >= n_shared


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes as one flat array, with per-text offsets."""
    words = Words.between_spaces(texts)
    hashes = words.shingle_hashes(width)
    keep_mask = np.zeros(len(hashes), bool)
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if start < stop:
            text_hashes = hashes[start : max(start + 1, stop - width + 1)]
            text_hashes.sort()
            keep_mask[start] = True
            np.not_equal(
                text_hashes[1:],
                text_hashes[:-1],
                out=keep_mask[start + 1 : start + len(text_hashes)],
            )
    return hashes[keep_mask], counts_to_offsets(keep_mask)[words.offsets]


def _apply_shingle_udf(
    text: Column,
    width: int,
    schema: str,
    transform: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> Column:
    @F.arrow_udf(schema)
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                transform(*_distinct_shingles(chunk, width))
                for chunk in split_batch(texts)
            ]
        )

    return shingle_texts.asNondeterministic()(text)


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, hashes.view(np.int64))


def shingle_set(text: Column, similarity: SimilarityConfig) -> Column:
    """Return an array of the text's distinct shingle hashes."""
    return _apply_shingle_udf(text, similarity.width, "array<long>", _to_list_array)


def summarize_shingle_set(text: Column, similarity: SimilarityConfig) -> Column:
    """Return the ``size``, 128-bit ``digest`` and a sample (``screened``) of the text's shingle set.

    Sampling depends only on the shingle hash, so a shingle that is unique across the samples is globally unique.
    """
    max_hash = np.uint64(
        min(2**64 - 1, int(_SCREEN_FACTOR * (1 - similarity.threshold) * 2**64))
    )

    def summarize(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(hashes), np.cumsum(
            mix64(hashes)
        )
        digests = pa.array(
            [
                hash_sums.tobytes()
                for hash_sums in np.diff(prefix_sums[offsets], axis=0)
            ],
            pa.binary(),
        )
        sampled = _to_list_array(
            hashes[hashes <= max_hash], counts_to_offsets(hashes <= max_hash)[offsets]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, sampled], ["size", "digest", "screened"]
        )

    return _apply_shingle_udf(
        text,
        similarity.width,
        "size long, digest binary, screened array<long>",
        summarize,
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying their incidence matrices."""
    common_shingles = np.intersect1d(left.flatten(), right.flatten())

    def build_incidence(sets: pa.ListArray, vocabulary: np.ndarray) -> np.ndarray:
        shingles = sets.flatten().to_numpy()
        columns = np.searchsorted(vocabulary, shingles)
        in_vocabulary = vocabulary.take(columns, mode="clip") == shingles
        matrix = np.zeros((len(sets), len(vocabulary)), np.float32)
        matrix[
            pc.list_parent_indices(sets).to_numpy()[in_vocabulary],
            columns[in_vocabulary],
        ] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _SHINGLES_PER_BATCH):
        vocabulary = common_shingles[start : start + _SHINGLES_PER_BATCH]
        overlaps += (
            build_incidence(left, vocabulary) @ build_incidence(right, vocabulary).T
        ).astype(np.int64)
    return overlaps


def thresholded_jaccard(
    left: pa.StructArray, right: pa.StructArray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the pairwise Jaccard matrix of the left and right sets, with values below the threshold set to 0.

    Each set is represented by its ``size`` and its ``shared`` shingles, those that also occur in another set.
    """
    overlaps = _intersection_sizes(left.field("shared"), right.field("shared"))
    union_sizes = (
        np.add.outer(left.field("size").to_numpy(), right.field("size").to_numpy())
        - overlaps
    )
    numerator, denominator = similarity.ratio
    return np.where(
        denominator * overlaps >= numerator * union_sizes, overlaps / union_sizes, 0
    )


def spanning_links(
    left: np.ndarray, right: np.ndarray, is_link: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an adjacency matrix to at most one link per node, preserving its connected components."""
    no_label = len(left)
    row_labels = np.arange(len(left))
    while True:
        column_labels = np.where(is_link, row_labels[:, None], no_label).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(is_link, column_labels, no_label).min(axis=1)
        )
        if np.array_equal(new_labels, row_labels):
            break
        row_labels = new_labels[new_labels]
    nodes = np.concatenate([left, right])
    labels = np.concatenate([row_labels, column_labels])
    nodes = nodes[labels != no_label]
    roots = left[labels[labels != no_label]]
    return nodes[nodes != roots], roots[nodes != roots]
