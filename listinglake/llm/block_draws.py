"""Assign source blocks to the slots of a training mix. Each shard can be computed independently."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from listinglake.llm.arrays import ranges, splitmix64

SLOT_SCHEMA = "shard bigint, slot bigint, source_number bigint, block bigint, epoch bigint, filled bigint"

_FEISTEL_ROUNDS = 4


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate `budget` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed. If every source with a nonzero weight reaches its cap, the
    remaining budget is left unallocated.
    """
    caps = [Fraction(max_epochs) * size for size in sizes]
    weights = [Fraction(weight) for weight in weights]
    remaining_budget = Fraction(budget)
    remaining_weight = sum(weights)
    targets = [0.0] * len(sizes)
    weighted_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        allocation = min(
            caps[source], remaining_budget * weights[source] / remaining_weight
        )
        targets[source], remaining_budget = (
            float(allocation),
            remaining_budget - allocation,
        )
        remaining_weight -= weights[source]
    return targets


@dataclass(frozen=True)
class BlockSampler:
    """Sample `quotas[i]` tokens from source i of `sizes[i]` tokens, in blocks of `block_tokens`."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """Number of blocks per epoch for each source."""
        return -(-self.sizes // self.block_tokens)

    @property
    def draws(self) -> np.ndarray:
        """Number of slots allocated to each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self.blocks - (-remainder // self.block_tokens)

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return a shard's `SLOT_SCHEMA` rows; `filled` is the number of tokens used per block.

        In each epoch, a source's full blocks are sampled in a new random order, followed by its
        trailing partial block. The last sampled block is truncated to fit the quota.
        """
        prior_counts, counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, index = np.divmod(ranges(prior_counts, counts), self.blocks[source])
        size = self.sizes[source]
        epoch_quota = np.minimum(size, self.quotas[source] - epoch * size)
        tokens_used = np.minimum(
            self.block_tokens, epoch_quota - index * self.block_tokens
        )

        block = index.copy()
        full_blocks = size // self.block_tokens
        keys = splitmix64(
            splitmix64(splitmix64(source) + np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        is_full = index < full_blocks
        block[is_full] = permute(index[is_full], full_blocks[is_full], keys[is_full])
        slot = np.random.default_rng([self.seed, shard]).permutation(len(source))
        columns = [np.full_like(slot, shard), slot, source, block, epoch, tokens_used]
        names = ["shard", "slot", "source_number", "block", "epoch", "filled"]
        return pa.record_batch(columns, names)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined and for this shard.

        Bisect the shard range down to this shard, splitting the counts between the halves with a
        multinomial sample at each step. This ensures that the shards sum exactly to the quotas.
        """
        low, high, counts = 0, self.shards, self.draws
        prior_counts = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, lower_counts
            else:
                low = middle
                prior_counts = prior_counts + lower_counts
                counts = counts - lower_counts
        return prior_counts, counts


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses a Feistel network over the next power of 4, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(
                right + splitmix64(keys[pending] + np.uint64(round_index))
            )
            left, right = right, left ^ (round_hash & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, total: int, caps: np.ndarray
) -> np.ndarray:
    """Sample `total` items in proportion to `caps`, resampling any that exceed a source's cap."""
    counts = np.zeros_like(caps)
    while shortfall := total - counts.sum():
        capacity = caps - counts
        counts += np.minimum(
            rng.multinomial(shortfall, capacity / capacity.sum()), capacity
        )
    return counts
