"""Array-backed regression trees and the NumPy routines that each task runs on its partition.

Features are binned into a matrix with one row per feature, holding each value's bin index.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# No bin index exceeds this threshold, so a row that has reached a leaf stays there.
LEAF_THRESHOLD = np.iinfo(np.uint16).max

# Differences below this fraction of a node's price sum are rounding error and never cause a split.
_ROUNDING_TOLERANCE = 1e-10

# Batch size for tree traversal, chosen so that the working arrays fit in the CPU cache.
_ROWS_PER_TRAVERSAL = 12_000
# Likewise, multi-node histograms are built in batches of whole nodes with about this many entries.
_ENTRIES_PER_RUN = 2_000

# Above this many bins per entry, sort-based aggregation is cheaper than a dense histogram.
_BINS_PER_ENTRY = 3


def to_feature_matrix(features: pa.Array, n_features: int) -> np.ndarray:
    """Convert a column of feature lists to a matrix with one row per feature."""
    return features.flatten().to_numpy().reshape(-1, n_features).T


def bin_features(matrix: np.ndarray, split_points: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [np.searchsorted(*pair) for pair in zip(split_points, matrix)], np.uint16
    )


def distinct_vectors(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bin vectors, the row sort order, and each sorted row's vector index."""
    order = np.lexsort(bins)
    bins = bins.take(order, axis=1)
    is_new = np.append(True, (bins[:, 1:] != bins[:, :-1]).any(axis=0))
    return bins.compress(is_new, axis=1), order, np.cumsum(is_new) - 1


class Splits(NamedTuple):
    """Each node's best split and left/right child totals. The gain is 0 if no split is valid."""

    inputs: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


class Histogram(NamedTuple):
    """Row counts and price sums, sorted by key `(node * n_features + feature) * n_bins + bin`."""

    keys: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> "Histogram":
        """Merge one node's partial histograms. Assumes a small key range."""
        counts = np.bincount(keys, counts)
        sums = np.bincount(keys, sums)
        keys = np.flatnonzero(counts)
        return cls(keys, counts[keys], sums[keys])

    def best_splits(self, n_features: int, n_bins: int, min_leaf_rows: int) -> Splits:
        """Find the split that most reduces each node's squared error, across features and bins."""
        keys, counts, sums = self
        segment = keys // n_bins
        node = segment // n_features
        starts = np.flatnonzero(np.diff(segment, prepend=-1))

        def segment_cumsum(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.concatenate([[0], np.cumsum(values)])
            return prefix_sums[1:] - prefix_sums[starts][segment]

        rows, total = (
            np.add.reduceat(values, starts)[segment] for values in (counts, sums)
        )
        left = segment_cumsum(counts)
        residual = segment_cumsum(sums - counts * (total / rows))
        right = rows - left
        above_tolerance = abs(residual) > _ROUNDING_TOLERANCE * abs(total)
        is_valid = above_tolerance & (np.minimum(left, right) >= min_leaf_rows)
        gains = np.where(
            is_valid, residual * residual * rows / (left * np.maximum(right, 1)), 0
        )
        max_indices = np.flatnonzero(
            gains == np.maximum.reduceat(gains, starts[::n_features])[node]
        )
        best = max_indices[np.searchsorted(max_indices, starts[::n_features])]
        selected = np.flatnonzero(segment == segment[best][node])
        child = 2 * node[selected] + (selected > best[node[selected]])
        child_totals = (
            np.bincount(child, x[selected], 2 * len(best)).reshape(-1, 2)
            for x in (counts, sums)
        )
        return Splits(
            segment[best] % n_features, keys[best] % n_bins, gains[best], *child_totals
        )


class Sample(NamedTuple):
    """Aggregated sampled rows. Each entry has a bin vector, a draw count and a price sum."""

    bins: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def take(self, indices: np.ndarray) -> "Sample":
        return Sample(*(values.take(indices, axis=-1) for values in self))

    def histogram(self, nodes: np.ndarray, n_nodes: int, n_bins: int) -> Histogram:
        """Build the histogram, where `nodes` holds each entry's node index in `range(n_nodes)`.

        If most bins are empty, nodes are processed in batches, and only sparse batches use
        sort-based aggregation.
        """
        if n_nodes * n_bins <= _BINS_PER_ENTRY * len(nodes):
            return self._totals_by_bin(nodes, n_nodes, n_bins)
        sorted_nodes, order = _sort_with_indices(nodes)
        bounds = np.unique(
            np.searchsorted(sorted_nodes, sorted_nodes[::_ENTRIES_PER_RUN])
        )[1:]
        parts = []
        for indices, node_ids in zip(
            np.split(order, bounds), np.split(sorted_nodes, bounds)
        ):
            batch = self.take(indices)
            first = node_ids[0]
            count = node_ids[-1] - node_ids[0] + 1
            if count * n_bins <= _BINS_PER_ENTRY * len(node_ids):
                part = batch._totals_by_bin(node_ids - first, count, n_bins)
            else:
                part = batch._totals_by_sorting(node_ids - first, n_bins)
            parts.append(
                part._replace(keys=part.keys + first * len(self.bins) * n_bins)
            )
        return Histogram(*map(np.concatenate, zip(*parts)))

    def _totals_by_bin(self, nodes: np.ndarray, n_nodes: int, n_bins: int) -> Histogram:
        n_features = len(self.bins)
        size = n_nodes * n_bins
        # Pack counts and sums into complex numbers to accumulate both in one pass.
        totals = np.zeros(size * n_features, complex)
        packed = self.counts.astype(complex)
        packed.imag, offsets = self.sums, nodes * (n_features * n_bins)
        for feature, bins in enumerate(self.bins):
            np.add.at(totals[feature * n_bins :], offsets + bins, packed)
        keys = np.flatnonzero(totals.real > 0)
        return Histogram(keys, totals.real[keys], totals.imag[keys])

    def _totals_by_sorting(self, nodes: np.ndarray, n_bins: int) -> Histogram:
        n_features = len(self.bins)
        keys = (
            nodes * n_features + np.arange(n_features)[:, None]
        ) * n_bins + self.bins
        keys, order = _sort_with_indices(keys)
        is_new = np.append(True, keys[1:] != keys[:-1])
        group_ids = np.cumsum(is_new) - 1
        return Histogram(
            keys[is_new], *(np.bincount(group_ids, x.take(order)) for x in self[1:])
        )


class Tree(NamedTuple):
    """A regression tree stored as flat arrays.

    Node n routes a row to `left[n]`, or to `left[n] + 1` if its bin exceeds `cuts[n]`. A leaf
    points to itself. `gains` holds each feature's total reduction in squared error.
    """

    inputs: np.ndarray
    cuts: np.ndarray
    left: np.ndarray
    prices: np.ndarray
    gains: np.ndarray

    @classmethod
    def leaf(cls, price: float, n_features: int) -> "Tree":
        return cls(*_make_leaf_nodes(0, np.float64([price])), np.zeros(n_features))

    @classmethod
    def unpack(cls, row: dict) -> "Tree":
        dtypes = ("i1", "<u2", "<i4", "<f8", "<f8")
        return cls(
            *(
                np.frombuffer(row[name], dtype)
                for name, dtype in zip(cls._fields, dtypes)
            )
        )

    @property
    def toDebugString(self) -> str:
        """Return a header and one line per node. Named to match MLlib's tree API."""
        rules = (
            (
                f"{n}: {price}"
                if left == n
                else f"{n}: {left} if input {feature} <= {threshold} else {left + 1}"
            )
            for n, (feature, threshold, left, price) in enumerate(zip(*self[:4]))
        )
        return "\n".join([f"Tree of {len(self.left)} nodes", *rules])

    def depth(self) -> int:
        level, depth = np.arange(1), 0
        while len(
            left_children := self.left[level[self.cuts[level] != LEAF_THRESHOLD]]
        ):
            level = np.concatenate([left_children, left_children + 1])
            depth = depth + 1
        return depth

    def leaves_of(self, bins: np.ndarray, depth: int) -> np.ndarray:
        n_rows, flat_bins = bins.shape[1], bins.ravel()
        offsets = self.inputs * np.intp(n_rows)
        left = self.left.astype(np.intp)
        leaves = np.zeros(n_rows, np.intp)
        for start in range(0, n_rows, _ROWS_PER_TRAVERSAL):
            end = min(start + _ROWS_PER_TRAVERSAL, n_rows)
            rows = np.arange(start, end)
            nodes = leaves[start:end]
            for _ in range(depth):
                values = flat_bins.take(
                    offsets.take(nodes, mode="wrap") + rows, mode="wrap"
                )
                nodes = left.take(nodes, mode="wrap") + (
                    values > self.cuts.take(nodes, mode="wrap")
                )
            leaves[start:end] = nodes
        return leaves

    def split(self, leaves: np.ndarray, splits: Splits) -> "Tree":
        """Return a tree with two children appended for each of `leaves` that has a split."""
        has_split = splits.gains > 0
        features, thresholds, gains, counts, sums = (
            values[has_split] for values in splits
        )
        children = _make_leaf_nodes(len(self.left), (sums / counts).ravel())
        gains = self.gains + np.bincount(features, gains, len(self.gains))
        tree = Tree(*map(np.concatenate, zip(self, children)), gains)
        parents = leaves[has_split]
        tree.inputs[parents], tree.cuts[parents] = features, thresholds
        tree.left[parents] = np.arange(len(self.left), len(tree.left), 2)
        return tree

    def graft(self, subtrees: Iterable[tuple[int, "Tree"]]) -> "Tree":
        """Return a tree with leaves replaced by subtrees, given as (leaf index, subtree) pairs."""
        base = [values.copy() for values in self[:4]]
        parts = [base]
        size = len(self.left)
        gains = self.gains
        for leaf, subtree in subtrees:
            if len(subtree.left) > 1:
                reindexed = subtree._replace(left=subtree.left + np.int32(size - 1))[:4]
                for values, subtree_values in zip(base, reindexed):
                    values[leaf] = subtree_values[0]
                parts.append([subtree_values[1:] for subtree_values in reindexed])
                size = size + len(subtree.left) - 1
                gains = gains + subtree.gains
        return Tree(*map(np.concatenate, zip(*parts)), gains)


def build_subtree(
    sample: Sample, max_depth: int, n_bins: int, min_leaf_rows: int
) -> Tree:
    """Fit a subtree to one node's sample, with at most `max_depth` levels below its root."""
    n_features = len(sample.bins)
    tree = Tree.leaf(sample.sums.sum() / sample.counts.sum(), n_features)
    leaves = np.arange(1)
    nodes = np.zeros(len(sample.counts), np.intp)
    for _ in range(max_depth):
        histogram = sample.histogram(nodes, len(leaves), n_bins)
        splits = histogram.best_splits(n_features, n_bins, min_leaf_rows)
        size = len(tree.left)
        tree = tree.split(leaves, splits)
        has_split = splits.gains > 0
        if not has_split.any():
            break
        if not has_split.all():
            active_indices = np.flatnonzero(has_split[nodes])
            sample = sample.take(active_indices)
            nodes = nodes[active_indices]
        values = sample.bins.take(
            (splits.inputs * len(nodes))[nodes] + np.arange(len(nodes))
        )
        nodes = (2 * np.cumsum(has_split) - 2)[nodes] + (values > splits.cuts[nodes])
        leaves = np.arange(size, len(tree.left))
    return tree


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys stably sorted, with their last-axis indices. Faster than `argsort`."""
    size = keys.shape[-1]
    bits = size.bit_length()
    packed = np.sort(keys << bits | np.arange(size), axis=None)
    return packed >> bits, packed & ((1 << bits) - 1)


def _make_leaf_nodes(first_id: int, prices: np.ndarray) -> tuple[np.ndarray, ...]:
    ids = np.arange(first_id, first_id + len(prices), dtype=np.int32)
    return (
        np.zeros_like(ids, np.int8),
        np.full_like(ids, LEAF_THRESHOLD, "u2"),
        ids,
        prices,
    )
