"""Deleted interpolation (Jelinek and Mercer, 1980) on the tokens of one chunk.

A token's probability mixes a uniform distribution with the maximum-likelihood estimates of every
order. The weights depend on a bucket, which encodes the context frequency at each order.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from listinglake.llm.arrays import segment_ids
from listinglake.llm.token_chunks import TokenChunk

# A bucket and a cell are packed into 64 bits with this many bits for each order.
_BUCKET_BITS, _CELL_BITS = 5, 7
MAX_ORDER = 5

# Held-out events are binned on a grid: each estimate is rounded to a power of 2 ** (1 / this).
_GRID_STEPS = 2
_MAX_ITERATIONS, _TOLERANCE = 300, 1e-7


@dataclass(frozen=True)
class Events:
    """Counts of the n-gram ending at each token and of its context, for each order."""

    counts: list[np.ndarray]
    contexts: list[np.ndarray]

    @classmethod
    def of(
        cls,
        chunk: TokenChunk,
        counts: list[np.ndarray],
        num_tokens: int | np.ndarray,
        num_docs: int,
    ) -> "Events":
        """Build events whose context is the preceding (n-1)-gram or the start of the document."""
        context_counts = [
            chunk.preceding(lower_order, num_docs) for lower_order in counts[:-1]
        ]
        return cls(
            counts, [np.broadcast_to(num_tokens, len(chunk.hashes)), *context_counts]
        )

    def buckets(self) -> np.ndarray:
        """Return each token's packed bucket id.

        Per order: 0 for an unseen context, otherwise the number of base-4 digits in its count.
        """
        packed = np.zeros(len(self.counts[0]), np.int64)
        for level, context in enumerate(self.contexts):
            digits = (np.frexp(context)[1] + 1) // 2 if level else context > 0
            packed |= digits.astype(np.int64) << _BUCKET_BITS * level
        return packed

    def estimate(self, level: int) -> np.ndarray:
        return self.counts[level] / np.maximum(self.contexts[level], 1)

    def tally(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the selected tokens per bucket and grid cell. The output size has a fixed bound."""
        packed = self.buckets()[mask]
        order = len(self.counts)
        for level in reversed(range(order)):
            estimate = self.estimate(level)[mask]
            steps = np.rint(-_GRID_STEPS * np.log2(np.where(estimate > 0, estimate, 1)))
            packed = packed << _CELL_BITS | np.where(estimate > 0, steps + 1, 0).astype(
                np.int64
            )
        packed, event_counts = np.unique(packed, return_counts=True)
        return *np.divmod(packed, 1 << _CELL_BITS * order), event_counts

    def probabilities(
        self, weights: dict[int, list[float]], uniform: float
    ) -> np.ndarray:
        """Return each token's interpolated probability.

        Buckets with no held-out tokens fall back to equal weights for their usable orders.
        """
        order = len(self.counts)
        bucket_idx, buckets = pd.factorize(self.buckets())
        bucket_weights = np.array(
            [weights.get(bucket, _uniform_weights(bucket, order)) for bucket in buckets]
        )
        probs = bucket_weights[bucket_idx, 0] * uniform
        for level in range(order):
            probs += bucket_weights[bucket_idx, level + 1] * self.estimate(level)
        return probs


def leave_one_out_counts(
    chunk: TokenChunk, ngram_idx: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the n-gram `counts` excluding the contribution of each token's own document."""
    doc_ngram_idx, _ = pd.factorize(
        segment_ids(chunk.offsets) * len(ngram_idx) + ngram_idx
    )
    return counts - np.bincount(doc_ngram_idx)[doc_ngram_idx] * chunk.token_trains


def fit_weights(
    bucket: int, cells: np.ndarray, event_counts: np.ndarray, order: int, uniform: float
) -> np.ndarray:
    """Fit one bucket's weights (uniform first) by expectation-maximisation on held-out counts.

    Each usable order gets a pseudocount of one, so that no token has zero probability.
    """
    steps = cells[:, None] >> _CELL_BITS * np.arange(order) & (1 << _CELL_BITS) - 1
    estimates = np.where(steps > 0, 2.0 ** ((1 - steps) / _GRID_STEPS), 0)
    estimates = np.column_stack([np.full(len(cells), uniform), estimates])
    weights = _uniform_weights(bucket, order)
    for _ in range(_MAX_ITERATIONS):
        expected = weights * ((event_counts / (estimates @ weights)) @ estimates) + (
            weights > 0
        )
        previous = weights
        weights = expected / expected.sum()
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    """Return equal weights, with 0 for orders whose context is unseen and has no distribution."""
    digits = bucket >> _BUCKET_BITS * np.arange(order) & (1 << _BUCKET_BITS) - 1
    usable = np.append(True, digits > 0)
    return usable / usable.sum()
