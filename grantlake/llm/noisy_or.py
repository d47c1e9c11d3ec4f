"""Noisy-OR toxicity model: combines per-sentence logistic scores into the probability that any sentence is toxic.

A sentence's logit is a bias plus the weights of its words and their byte prefixes, so inflected forms of a word
share features. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from grantlake.llm.arrays import (
    Words,
    uint64_windows,
    mask_low_bytes,
    mix64,
    split_batch,
)

SENTENCE_ENDS = ".!?\n"

_FEATURE_BITS = 22
_PREFIX_BYTES = (5, 7)
_IS_SENTENCE_END = bytes(chr(byte) in SENTENCE_ENDS for byte in range(256))
_LEARNING_RATE = 0.3
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99


def _hash_word_features(
    words: Words, indices: slice | np.ndarray = slice(None)
) -> np.ndarray:
    """Return feature ids, one column per word. A prefix that covers the whole word maps to the unused feature 0."""
    leading_bytes = uint64_windows(words.data)[words.starts[indices]]
    lengths = words.lengths[indices]
    prefixes = [
        mix64(mask_low_bytes(leading_bytes, n_bytes)) * (lengths > n_bytes)
        for n_bytes in _PREFIX_BYTES
    ]
    return (
        np.stack([words.hashes[indices], *prefixes]) >> np.uint64(64 - _FEATURE_BITS)
    ).view(np.int64)


@dataclass(frozen=True)
class Sentences:
    """For each sentence with words: its text index, count of preceding delimiters in that text, and first word index."""

    text: np.ndarray
    number: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Sentences":
        """Split texts into sentences after each character in ``SENTENCE_ENDS``."""
        ends = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_IS_SENTENCE_END), bool)
        )
        is_first = np.zeros(len(words.starts) + 1, bool)
        is_first[np.searchsorted(words.starts, ends)] = is_first[words.offsets] = True
        first_word = np.flatnonzero(is_first[:-1])
        text_indices = np.searchsorted(words.offsets, first_word, "right") - 1
        positions = (
            np.searchsorted(ends, words.starts[first_word])
            - np.searchsorted(ends, words.text_offsets)[text_indices]
        )
        return cls(text_indices, positions, first_word)


@dataclass(frozen=True)
class NoisyOrModel:
    """A fixed-size table of hashed feature weights, and a bias.

    Scores are hazards, ``-log(1 - p)``, which reduces noisy-OR to a sum over sentences.
    """

    weights: np.ndarray
    bias: float

    def sentence_hazards(self, texts: pa.Array) -> tuple[Sentences, np.ndarray]:
        """Split the texts into sentences and return them with their hazards."""
        words = Words.alphanumeric(texts)
        sentences = Sentences.of(words)
        word_weights = self.weights[_hash_word_features(words)].sum(
            axis=0, dtype=np.float64
        )
        return sentences, np.logaddexp(
            0, self.bias + np.add.reduceat(word_weights, sentences.first_word)
        )


class _SentenceBags:
    """Labelled texts as bags of sentences. Words map to vocabulary ids, so features are summed once per distinct word."""

    def __init__(
        self, texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        self.is_toxic = is_toxic
        self.importance = sample_weights
        hashes = []
        features = []
        vocab_ids = []
        n_words = []
        n_sentences = []
        for chunk in split_batch(texts):
            words = Words.alphanumeric(chunk)
            sentences = Sentences.of(words)
            unique_hashes, first_indices, local_ids = np.unique(
                words.hashes, return_index=True, return_inverse=True
            )
            vocab_ids.append((local_ids + sum(map(len, hashes))).astype(np.int32))
            hashes.append(unique_hashes)
            features.append(_hash_word_features(words, first_indices).astype(np.int32))
            n_words.append(np.diff(sentences.first_word, append=len(local_ids)))
            n_sentences.append(np.bincount(sentences.text, minlength=len(chunk)))
        _, first_indices, global_ids = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True
        )
        features = np.concatenate(features, axis=1)[:, first_indices]
        self.features, inverse = np.unique(features, return_inverse=True)
        self._kind_features = inverse.reshape(features.shape)
        self._word_kind = global_ids[np.concatenate(vocab_ids)]
        self._sentence_text = np.repeat(
            np.arange(len(texts)), np.concatenate(n_sentences)
        )
        self.n_sentences, self.in_toxic_text = (
            len(self._sentence_text),
            is_toxic[self._sentence_text],
        )
        self._word_sentence = np.repeat(
            np.arange(self.n_sentences), np.concatenate(n_words)
        )

    def _per_feature(self, sentence_values: np.ndarray) -> np.ndarray:
        vocab_totals = np.bincount(
            self._word_kind,
            sentence_values[self._word_sentence],
            self._kind_features.shape[1],
        )
        return sum(
            np.bincount(row, vocab_totals, len(self.features))
            for row in self._kind_features
        )

    def keep_telling_features(self) -> np.ndarray:
        """Drop words with no informative feature, and return a mask of which remaining features are informative.

        An informative feature occurs more than once in toxic texts, and clean texts account for less than half their
        expected share of its occurrences.
        """
        n_toxic = self._per_feature(self.in_toxic_text)
        n_clean = self._per_feature(~self.in_toxic_text)
        clean_share = n_clean.sum() / max(1, n_toxic.sum() + n_clean.sum())
        is_informative = (
            (self.features > 0)
            & (n_toxic > 1)
            & (2 * n_clean < clean_share * (n_toxic + n_clean))
        )
        word_mask = is_informative[self._kind_features].any(axis=0)[self._word_kind]
        self._word_sentence = self._word_sentence[word_mask]
        vocab_ids, self._word_kind = np.unique(
            self._word_kind[word_mask], return_inverse=True
        )
        used_indices, inverse = np.unique(
            self._kind_features[:, vocab_ids], return_inverse=True
        )
        self.features, self._kind_features = self.features[
            used_indices
        ], inverse.reshape(len(self._kind_features), -1)
        return is_informative[used_indices]

    def gradient(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        """Return the gradient of the texts' negative log-likelihood with respect to the weights and the bias."""
        word_weights = weights[self._kind_features].sum(axis=0)[self._word_kind]
        hazards = np.logaddexp(
            0, bias + np.bincount(self._word_sentence, word_weights, self.n_sentences)
        )
        text_hazards = np.clip(
            np.bincount(self._sentence_text, hazards, len(self.is_toxic)), 1e-12, 50
        )
        text_grad = self.importance * np.where(
            self.is_toxic, -1 / np.expm1(text_hazards), 1
        )
        sentence_grad = text_grad[self._sentence_text] * -np.expm1(-hazards)
        return self._per_feature(sentence_grad), sentence_grad.sum()


def fit_noisy_or(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float = 0.2,
    n_steps: int = 200,
) -> NoisyOrModel:
    """Fit sentence scores to text-level labels, using Adam on the negative log-likelihood with an L1 ``penalty``."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    bags = _SentenceBags(texts, is_toxic, sample_weights)
    if not bags.in_toxic_text.any():
        return NoisyOrModel(weights, -np.inf)
    # The last parameter is the bias, initialised assuming one toxic sentence per toxic text.
    is_trainable = np.append(bags.keep_telling_features(), True)
    params = np.append(
        np.zeros(len(bags.features)), np.log(is_toxic.sum() / bags.n_sentences)
    )
    first_moment = second_moment = 0.0
    for step in range(1, n_steps + 1):
        weight_grad, bias_grad = bags.gradient(params[:-1], params[-1])
        gradient = np.append(weight_grad + penalty, bias_grad)[is_trainable]
        first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
        second_moment = (
            _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
        )
        scale = (1 - _MEAN_DECAY**step) * (
            np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-9
        )
        params[is_trainable] -= _LEARNING_RATE * first_moment / scale
        np.maximum(params[:-1], 0, out=params[:-1])
    weights[bags.features] = params[:-1]
    return NoisyOrModel(weights, float(params[-1]))
