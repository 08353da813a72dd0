"""Binary text classifier using averaged subword embeddings and a linear softmax layer.

Each text is represented as a bag of words and character n-grams (Joulin et al., 2017; Bojanowski
et al., 2017). An out-of-vocabulary misspelling still shares most n-grams, and therefore most
embeddings, with the correctly spelled word.
"""

import io
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listinglake.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    splitmix64,
    segment_ids,
    segment_sums,
)
from listinglake.llm.words import WHITE_SPACE, Words, code_points, hash_strings

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 21

# Smaller bags are padded with zero vectors. Otherwise, one weakly predictive n-gram in a very
# short text would carry as much weight as hundreds of them in a text of typical length.
MIN_BAG_SIZE = 1000

_STARTING_MARGIN, _BIAS_RATE = 4.0, 0.02

# Excludes symbols such as * @ $, which replace letters in obfuscated words.
_SEPARATORS = WHITE_SPACE + b'.,;:?!"()[]{}<>|'


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    dimensions: subword embedding size.
    steps, learning_rate: number of full-batch Adam steps and the initial learning rate.
    sparsity: group-lasso penalty that keeps uninformative subword embeddings at zero. It is divided
        by the square root of the example count, so it scales with the noise it suppresses.
    """

    dimensions: int = 8
    steps: int = 80
    learning_rate: float = 1.0
    sparsity: float = 2e-5
    seed: int = 42


@dataclass(frozen=True)
class Bags:
    """Bag-of-subwords features stored in two levels: words per text and hash buckets per word."""

    words: np.ndarray
    shares: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        tokenized = Words.of(pc.utf8_lower(texts), _SEPARATORS)
        vocabulary, word_ids = tokenized.distinct()
        vocab_size = max(len(vocabulary), 1)
        occurrences = segment_ids(tokenized.offsets) * vocab_size + word_ids
        keys, counts = np.unique(occurrences, return_counts=True)
        text_ids, words = np.divmod(keys, vocab_size)
        text_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        buckets, word_offsets = _subword_buckets(vocabulary)
        bag_sizes = segment_sums(counts * np.diff(word_offsets)[words], text_offsets)
        weights = counts / np.maximum(bag_sizes, MIN_BAG_SIZE)[text_ids]
        return cls(words, weights, text_offsets, buckets, word_offsets)

    def average(self, table: np.ndarray) -> np.ndarray:
        """Average the per-bucket values in `table` over each text's bag; 0 for an empty bag."""
        per_word = np.add.reduceat(table.take(self.buckets), self.word_offsets[:-1])
        return segment_sums(per_word.take(self.words) * self.shares, self.text_offsets)

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Backpropagate a per-text gradient to the buckets (the transpose of `average`)."""
        weights = np.repeat(per_text, np.diff(self.text_offsets)) * self.shares
        per_word = np.bincount(self.words, weights, len(self.word_offsets) - 1).astype(
            np.float32
        )
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        np.add.at(table, self.buckets, np.repeat(per_word, np.diff(self.word_offsets)))
        return table


@dataclass(frozen=True)
class SubwordClassifier:
    """Sparse model: `embeddings[i]` belongs to `buckets[i]`; all other embeddings are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, bags: Bags) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        return np.column_stack(
            [bags.average(self._table(column)) for column in self.embeddings.T]
        )

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the class 1 probabilities from `softmax(embed(bags) @ weights + bias)`."""
        margin = bags.average(self._margins) + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -margin))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "SubwordClassifier":
        return cls(**np.load(io.BytesIO(data)))

    @cached_property
    def _margins(self) -> np.ndarray:
        # The output layer commutes with the mean, so each embedding is projected only once.
        return self._table(self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]))

    def _table(self, values: np.ndarray) -> np.ndarray:
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = values
        return table


def fit_classifier(
    texts: pa.Array, labels: np.ndarray, settings: TrainingSettings = TrainingSettings()
) -> SubwordClassifier:
    """Jointly train the embeddings and output layer with class-balanced cross-entropy loss.

    The bias initially favors class 0 and has a low learning rate, so predicting class 1 requires
    evidence from the text. If the training data has only one class, the model always predicts that
    class. If it is empty, the model always predicts class 0.
    """
    rng = np.random.default_rng(settings.seed)
    weights = _Adam(rng.normal(size=(settings.dimensions, 2)))
    bias = _Adam(np.array([[_STARTING_MARGIN, 0]]))
    embeddings = _Adam(np.zeros((0, settings.dimensions)))
    buckets = np.zeros(0, np.int64)
    if len(classes := np.unique(labels)) < 2:
        fallback_bias = _STARTING_MARGIN * (np.arange(2) == classes.sum())
        return SubwordClassifier(
            buckets, embeddings.value, weights.value, fallback_bias
        )

    bags, contrast = Bags.of(texts), np.array([-1, 1])
    sample_weights = 0.5 / np.bincount(labels)[labels]
    penalty = settings.sparsity * np.linalg.norm(sample_weights)
    for step in range(settings.steps):
        model = SubwordClassifier(
            buckets, embeddings.value, weights.value, bias.value[0]
        )
        errors = (model.probabilities(bags) - labels) * sample_weights
        bucket_grad = bags.spread(errors)
        # An embedding stays zero until its gradient exceeds the penalty, so allocate rows lazily.
        new_buckets = np.setdiff1d(
            np.flatnonzero(np.abs(bucket_grad) > penalty), buckets, True
        )
        buckets = np.append(buckets, new_buckets)
        embeddings.add_rows(len(new_buckets))

        logit_grad = np.outer(bucket_grad[buckets], contrast)
        embedding_grad = logit_grad @ weights.value.T
        weight_grad = embeddings.value.T @ logit_grad
        lr = settings.learning_rate * (1 - step / settings.steps)
        embeddings.descend(
            embedding_grad, lr, penalty * np.linalg.norm(weights.value @ contrast)
        )
        weights.descend(weight_grad, lr)
        bias.descend(errors.sum() * contrast[None], lr * _BIAS_RATE)
    active = embeddings.value.any(axis=1)
    return SubwordClassifier(
        buckets[active], embeddings.value[active], weights.value, bias.value[0]
    )


class _Adam:
    """Adam optimizer for one matrix, with per-row step sizes so entire rows can shrink to zero."""

    MEAN_DECAY, SQUARE_DECAY = 0.8, 0.95

    def __init__(self, start: np.ndarray):
        self.value = start
        self._mean = np.zeros_like(start)
        self._square, self._steps = np.zeros((2, len(start), 1))

    def add_rows(self, count: int) -> None:
        self.value, self._mean, self._square, self._steps = (
            np.pad(matrix, [(0, count), (0, 0)])
            for matrix in (self.value, self._mean, self._square, self._steps)
        )

    def descend(self, gradient: np.ndarray, lr: float, penalty: float = 0.0) -> None:
        self._steps += 1
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (
            _row_norms(gradient) ** 2 - self._square
        )
        step_size = lr / (
            np.sqrt(self._square / (1 - self.SQUARE_DECAY**self._steps)) + 1e-12
        )
        self.value -= step_size / (1 - self.MEAN_DECAY**self._steps) * self._mean
        self.value *= np.maximum(
            0, 1 - step_size * penalty / (_row_norms(self.value) + 1e-12)
        )


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", matrix, matrix))[..., None]


def _subword_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and the n-grams of `<word>`, plus per-word offsets."""
    delimited = pc.binary_join_element_wise("<", vocabulary, ">", "")
    char_codes = code_points(flatten_bytes(delimited)[0])
    lengths = pc.utf8_length(delimited).to_numpy()
    counts = {n: np.maximum(lengths - n + 1, 0) for n in NGRAM_LENGTHS}
    offsets = lengths_to_offsets(1 + sum(counts.values()))
    word_starts = lengths_to_offsets(lengths)[:-1]
    shift = np.uint64(64 - BUCKET_BITS)

    buckets = np.empty(offsets[-1], np.int32)
    buckets[offsets[:-1]] = hash_strings(vocabulary) >> shift
    write_pos = offsets[:-1] + 1
    hashes = splitmix64(char_codes)
    for n in range(2, NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] ^ char_codes[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        if n in counts:
            buckets[ranges(write_pos, counts[n])] = (
                hashes[ranges(word_starts, counts[n])] >> shift
            )
            write_pos = write_pos + counts[n]
    return buckets, offsets
