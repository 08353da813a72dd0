"""Spark jobs that train regression trees on bootstrap samples of the full training set.

Rows with the same bin vector (the same bin for every feature) are first grouped into one entry.
The number of entries grows more slowly as rows are added. Bootstrap samples of frequent entries
are pre-aggregated once, so the work per tree level scales with entries rather than rows.

Nodes with many entries are split using histograms aggregated across partitions. Once a node is
small, its entries are shuffled to one group, which builds the subtree locally. This avoids
shuffling histograms for thousands of deep nodes and bounds group size regardless of table size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.ml.trees import (
    Histogram,
    Sample,
    Splits,
    Tree,
    bin_features,
    distinct_vectors,
    build_subtree,
    to_feature_matrix,
)
from listinglake.scale.checkpoints import materialize

ROWS_PER_BRANCH = 500_000
BRANCHES_PER_TASK = 8

# Bin vectors that occur more often than this in a partition stay there, to avoid skewed blocks.
MAX_SHUFFLED_COPIES = 64

# Resolution of each partition's quantile summary of a feature, in values per target bin.
SUMMARY_VALUES_PER_BIN = 16

TREE_SCHEMA = ", ".join(f"`{name}` binary" for name in Tree._fields)

_SHUFFLE_SCHEMA = "home int, block bigint, bins binary, prices binary, draws binary"
_BLOCK_SCHEMA = """block bigint, bins binary, entries binary, prices binary, draws array<binary>,
    totals array<binary>"""
_PART_SCHEMA_TEMPLATE = """tree bigint, node bigint, block bigint, size bigint, {} binary, counts binary,
    sums binary"""
_SPLIT_SCHEMA = """tree bigint, node bigint, size bigint, inputs bigint, cuts bigint,
    gains double, counts array<double>, sums array<double>"""

# Inverse CDF lookup from a random 16-bit integer to a Poisson(1) bootstrap count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
# Expected entries per bootstrap draw in a node if all bin vectors are distinct; otherwise fewer.
_IN_BAG_FRACTION = 1 - math.exp(-1)

# Per-tree totals for a pre-aggregated entry: the bootstrap count and the sum of sampled prices.
_TOTALS_DTYPE = np.dtype([("counts", "<u4"), ("sums", "<f8")])


@dataclass(frozen=True)
class TreeParams:
    """Parameters shared by all trees. `width` is the feature count and `ranges` the bin limit."""

    width: int
    ranges: int
    max_depth: int
    min_leaf_rows: int


@dataclass
class PartialTree:
    """The upper levels of a tree under construction.

    `large` lists the leaves that still need distributed splitting. `small` maps each leaf whose
    subtree can be built locally to its depth.
    """

    number: int
    tree: Tree
    large: np.ndarray = field(default_factory=lambda: np.arange(1))
    small: dict[int, int] = field(default_factory=dict)

    def extend(
        self, splits: Splits, entries: np.ndarray, depth: int, max_depth: int
    ) -> None:
        """Apply `splits` to the large leaves at `depth`. `entries` holds their entry counts."""
        if depth == 0:
            self.tree.prices[0] = splits.sums.sum() / splits.counts.sum()
        num_nodes = len(self.tree.left)
        if depth < max_depth:
            self.tree = self.tree.split(self.large, splits)
        size_bounds = np.minimum(splits.counts, entries[:, None] / _IN_BAG_FRACTION)
        size_bounds = size_bounds[(splits.gains > 0) & (depth + 1 < max_depth)].ravel()
        leaves = num_nodes + np.arange(len(size_bounds))
        is_large = size_bounds > ROWS_PER_BRANCH
        self.large = leaves[is_large]
        self.small |= dict.fromkeys(leaves[~is_large].tolist(), depth + 1)


def pack_partitions(vectors: DataFrame, num_features: int) -> DataFrame:
    """Pack each partition's feature matrix and prices into one row, so conversion happens once."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, prices in _concat_batches(batches):
            block_id = TaskContext.get().partitionId()
            matrix = to_feature_matrix(features, num_features)
            yield packed(
                [dict(block=block_id, inputs=matrix, prices=prices.to_numpy())]
            )

    return materialize(
        vectors.mapInArrow(pack_partition, "block bigint, inputs binary, prices binary")
    )


def find_split_points(partitions: DataFrame, shape: TreeParams) -> list[np.ndarray]:
    """Return each feature's split points for approximately equal-frequency bins."""

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix, _ in _unpack_partitions(batches):
            for feature_id, feature_values in enumerate(matrix):
                values, counts = np.unique(feature_values, return_counts=True)
                ends = _find_bin_ends(counts, SUMMARY_VALUES_PER_BIN * shape.ranges)
                counts = np.diff(np.cumsum(counts)[ends], prepend=0)
                columns = [np.full(len(ends), feature_id), values[ends], counts]
                yield pa.record_batch(columns, ["input", "value", "count"])

    def find_edges(summaries: pa.Table) -> pa.Table:
        values, inverse = np.unique(summaries["value"].to_numpy(), return_inverse=True)
        ends = _find_bin_ends(
            np.bincount(inverse, summaries["count"].to_numpy()), shape.ranges
        )[:-1]
        lower, upper = values[ends], values[ends + 1]
        midpoints = lower / 2 + upper / 2
        points = pa.array(
            [np.where(midpoints < upper, midpoints, lower)], pa.list_(pa.float64())
        )
        return pa.table({"input": summaries["input"][:1], "points": points})

    summaries = partitions.mapInArrow(
        summarise, "input bigint, value double, count bigint"
    )
    edges_df = summaries.groupBy("input").applyInArrow(
        find_edges, "input bigint, points array<double>"
    )
    return [np.float64(points) for _, points in sorted(edges_df.collect())]


def pack_blocks(
    partitions: DataFrame,
    split_points: Sequence[np.ndarray],
    seeds: Sequence[tuple[int, ...]],
    count: int,
    merge: bool,
) -> DataFrame:
    """Bin and bootstrap the training data, and pack it into `count` single-row blocks.

    A block holds distinct bin vectors and each listing's entry, price and per-tree bootstrap count.
    Listings are sampled in their source partition. If `merge` is set, they are then hash-partitioned
    by bin vector. This changes the summation order, so rounding may break ties between splits
    differently. Frequent entries store per-tree totals instead of per-listing prices and counts.
    """
    num_features = len(split_points)

    def sample_and_route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, matrix, prices in _unpack_partitions(batches):
            bins, order, entries = distinct_vectors(bin_features(matrix, split_points))
            prices = prices[order]
            keep_local = np.bincount(entries) > (MAX_SHUFFLED_COPIES if merge else 0)
            target_ids = (
                np.where(keep_local, block_id, _hash_bin_vectors(bins)) % count
            )[entries]
            by_target = np.argsort(target_ids, kind="stable")
            draws = np.array(
                [
                    _sample_bootstrap_counts([block_id, *seed], len(order)).take(
                        by_target
                    )
                    for seed in seeds
                ]
            )
            offsets = np.flatnonzero(np.diff(target_ids[by_target])) + 1
            for row_idx, block_draws in zip(
                np.split(by_target, offsets), np.hsplit(draws, offsets)
            ):
                payload = dict(
                    bins=bins.take(entries[row_idx], axis=1), prices=prices[row_idx]
                )
                payload["draws"] = block_draws
                yield packed(
                    [
                        dict(home=np.int32(target_ids[row_idx[0]]), block=block_id)
                        | payload
                    ]
                )

    def pack_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            parts = pa.Table.from_batches(non_empty)
            bins, prices, draws = _unpack_columns(
                parts, bins=np.uint16, prices=float, draws=np.uint8
            )
            bins, order, entries = distinct_vectors(_hstack_parts(bins, num_features))
            block = dict(block=parts["home"][0].as_py(), bins=bins, entries=entries)
            prices = np.concatenate(prices)
            draws = _hstack_parts(draws, len(seeds))
            yield packed([block | _preaggregate_entries(prices, draws, order, entries)])

    shuffled_df = partitions.mapInArrow(
        sample_and_route, _SHUFFLE_SCHEMA
    ).repartitionById(count, "home")
    return materialize(shuffled_df.mapInArrow(pack_block, _BLOCK_SCHEMA))


def grow_partial_trees(
    blocks: DataFrame, trees: int, shape: TreeParams
) -> list[PartialTree]:
    """Split every root and then every large node, running one job per tree level.

    A node is large if it may have more entries than expected from `ROWS_PER_BRANCH` bootstrap
    draws of rows with distinct bin vectors.
    """
    trunks = [
        PartialTree(tree_id, Tree.leaf(math.nan, shape.width))
        for tree_id in range(trees)
    ]
    bins_per_node, depth = shape.width * shape.ranges, 0

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        large_leaves = [trunk.large for trunk in trunks]
        for source, leaves, sample, nodes in _samples(
            batches, trunks, large_leaves, shape.width, depth
        ):
            keys, counts, sums = sample.histogram(nodes, len(leaves), shape.ranges)
            histogram = Histogram(keys % bins_per_node, counts, sums)
            yield _group_by_leaf(
                source, leaves, np.bincount(nodes), keys // bins_per_node, histogram
            )

    def find_best_split(parts: pa.Table) -> pa.Table:
        columns = _unpack_columns(
            parts, keys=np.int64, counts=np.float64, sums=np.float64
        )
        histogram = Histogram.of(*map(np.concatenate, columns))
        best_split = histogram.best_splits(
            shape.width, shape.ranges, shape.min_leaf_rows
        )
        split_fields = {
            name: values[0].tolist() for name, values in best_split._asdict().items()
        }
        size = sum(parts["size"].to_pylist())
        return pa.Table.from_pylist(
            [_get_leaf_key(parts) | dict(size=size) | split_fields]
        )

    while any(len(trunk.large) for trunk in trunks):
        histograms = blocks.mapInArrow(
            build_histograms, _PART_SCHEMA_TEMPLATE.format("keys")
        )
        splits_df = histograms.groupBy("tree", "node").applyInArrow(
            find_best_split, _SPLIT_SCHEMA
        )
        for trunk, rows in zip(trunks, _collect_by_tree(splits_df, len(trunks))):
            if not len(trunk.large):
                continue
            if not rows:
                raise ValueError("Too few training rows: a tree's sample is empty")
            splits = Splits(
                *(np.array([row[name] for row in rows]) for name in Splits._fields)
            )
            trunk.extend(
                splits, np.array([row["size"] for row in rows]), depth, shape.max_depth
            )
        depth += 1
    return trunks


def finish_trees(
    blocks: DataFrame, trunks: Sequence[PartialTree], shape: TreeParams, cores: int
) -> list[Tree]:
    """Shuffle the sampled rows by tree and small leaf, then build and attach each subtree."""
    depths = [depth for trunk in trunks for depth in trunk.small.values()]
    if not depths:
        return [trunk.tree for trunk in trunks]

    def route_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_leaves = [list(trunk.small) for trunk in trunks]
        depth = max(depths)
        for source, leaves, sample, nodes in _samples(
            batches, trunks, small_leaves, shape.width, depth
        ):
            order = np.argsort(
                nodes.astype(np.min_scalar_type(len(leaves))), kind="stable"
            )
            compact_sample = sample._replace(
                counts=sample.counts.astype(np.int32)
            ).take(order)
            yield _group_by_leaf(
                source, leaves, np.bincount(nodes), nodes[order], compact_sample
            )

    def grow_subtree(parts: pa.Table) -> pa.Table:
        bins, counts, sums = _unpack_columns(
            parts, bins=np.uint16, counts=np.int32, sums=np.float64
        )
        bins = _hstack_parts(bins, shape.width)
        sample = Sample(
            bins, np.concatenate(counts, dtype=np.float64), np.concatenate(sums)
        )
        leaf_key = _get_leaf_key(parts)
        remaining_depth = (
            shape.max_depth - trunks[leaf_key["tree"]].small[leaf_key["node"]]
        )
        subtree = build_subtree(
            sample, remaining_depth, shape.ranges, shape.min_leaf_rows
        )
        return pa.Table.from_batches([packed([leaf_key | subtree._asdict()])])

    num_partitions = cores * math.ceil(len(depths) / BRANCHES_PER_TASK / cores)
    selected_tree_columns = {
        name: F.expr(
            f"array({', '.join(f'{name}[{trunk.number}]' for trunk in trunks)})"
        )
        for name in ("draws", "totals")
    }
    subtrees_df = (
        blocks.withColumns(selected_tree_columns)
        .mapInArrow(route_samples, _PART_SCHEMA_TEMPLATE.format("bins"))
        .repartition(num_partitions, "tree", "node")
        .groupBy("tree", "node")
        .applyInArrow(grow_subtree, f"tree bigint, node bigint, {TREE_SCHEMA}")
    )
    return [
        trunk.tree.graft((row["node"], Tree.unpack(row)) for row in rows)
        for trunk, rows in zip(trunks, _collect_by_tree(subtrees_df, len(trunks)))
    ]


def packed(rows: Iterable[dict]) -> pa.RecordBatch:
    """Convert rows to a record batch, serializing each NumPy array as one binary value."""
    return pa.RecordBatch.from_pylist(
        [
            {k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in r.items()}
            for r in rows
        ]
    )


def _concat_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield a partition's columns as contiguous arrays, or nothing if it is empty."""
    if non_empty := [batch for batch in batches if len(batch)]:
        yield [
            column.combine_chunks()
            for column in pa.Table.from_batches(non_empty).columns
        ]


def _unpack_partitions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the id, feature matrix and prices of each packed partition."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        prices = np.frombuffer(row["prices"])
        yield row["block"], np.frombuffer(row["inputs"]).reshape(
            -1, len(prices)
        ), prices


def _find_bin_ends(counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each equal-frequency bin's last index, rebalancing the bins after a frequent value."""
    if len(counts) <= num_bins:
        return np.arange(len(counts))
    cumulative = np.cumsum(counts, dtype=np.float64)
    ends = [-1]
    assigned = 0
    for remaining_bins in range(num_bins, 0, -1):
        target = assigned + (cumulative[-1] - assigned) / remaining_bins
        end = np.searchsorted(cumulative, target)
        if (
            end > ends[-1] + 1
            and target - cumulative[end - 1] < cumulative[end] - target
        ):
            end -= 1
        ends.append(min(end, len(counts) - remaining_bins))
        assigned = cumulative[ends[-1]]
    return np.array(ends[1:])


def _sample_bootstrap_counts(seed: Sequence[int], num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return _POISSON_LOOKUP.take(
        rng.integers(len(_POISSON_LOOKUP), size=num_rows, dtype=np.uint16)
    )


def _hash_bin_vectors(bins: np.ndarray) -> np.ndarray:
    """Return a uniformly distributed 32-bit hash of each bin vector."""
    hashes = np.zeros(bins.shape[1], np.uint64)
    for feature_bins in bins:
        hashes = (hashes + feature_bins) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> 32).astype(np.int64)


def _should_preaggregate(entries: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose totals take less space than one byte per row."""
    return np.bincount(entries) > _TOTALS_DTYPE.itemsize


def _preaggregate_entries(
    prices: np.ndarray, draws: np.ndarray, order: np.ndarray, entries: np.ndarray
) -> dict:
    """Return per-tree totals for frequent entries, and other rows' prices and draws in order."""
    is_frequent = _should_preaggregate(entries)[entries]
    raw_idx = order[~is_frequent]
    agg_idx = order[is_frequent]
    frequent, inverse = np.unique(entries[is_frequent], return_inverse=True)
    totals = np.empty((len(draws), len(frequent)), _TOTALS_DTYPE)
    agg_prices = prices[agg_idx]
    for tree_draws, total in zip(draws, totals):
        agg_draws = tree_draws.take(agg_idx)
        total["counts"], total["sums"] = _aggregate_samples(
            inverse, agg_draws, agg_prices, len(frequent)
        )
    return dict(
        prices=prices[raw_idx],
        draws=[tree_draws.take(raw_idx).tobytes() for tree_draws in draws],
        totals=[total.tobytes() for total in totals],
    )


def _aggregate_samples(
    entries: np.ndarray, draws: np.ndarray, prices: np.ndarray, size: int
) -> list[np.ndarray]:
    """Return the bootstrap count and the sum of sampled prices for each of `size` entries."""
    draws = draws.astype(np.float64)
    # Cast to float because `bincount` returns integers for empty input.
    return [
        np.asarray(np.bincount(entries, x, size), float)
        for x in (draws, draws * prices)
    ]


def _samples(
    batches: Iterable[pa.RecordBatch],
    trunks: Sequence[PartialTree],
    target_leaves: Sequence[Sequence[int]],
    num_features: int,
    depth: int,
) -> Iterator[tuple[dict, Sequence[int], Sample, np.ndarray]]:
    """Yield the in-bag entries in `target_leaves` and their leaf indices, per block and tree."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        bins = np.frombuffer(row["bins"], np.uint16).reshape(num_features, -1)
        entries = np.frombuffer(row["entries"], np.int64)
        is_frequent = _should_preaggregate(entries)
        frequent = np.flatnonzero(is_frequent)
        entries = entries[~is_frequent[entries]]
        prices = np.frombuffer(row["prices"])
        for tree_id, (trunk, leaves) in enumerate(zip(trunks, target_leaves)):
            if not len(leaves):
                continue
            draws = np.frombuffer(row["draws"][tree_id], np.uint8)
            totals = np.frombuffer(row["totals"][tree_id], _TOTALS_DTYPE)
            sample = Sample(
                bins, *_aggregate_samples(entries, draws, prices, len(is_frequent))
            )
            sample.counts[frequent], sample.sums[frequent] = (
                totals["counts"],
                totals["sums"],
            )
            leaf_idx = np.full(len(trunk.tree.left), -1)
            leaf_idx[leaves] = np.arange(len(leaves))
            nodes = leaf_idx[trunk.tree.leaves_of(bins, depth)]
            selected = np.flatnonzero((nodes >= 0) & (sample.counts > 0))
            if len(selected):
                yield dict(tree=tree_id, block=row["block"]), leaves, sample.take(
                    selected
                ), nodes[selected]


def _group_by_leaf(
    source: dict,
    leaves: Sequence[int],
    sizes: np.ndarray,
    nodes: np.ndarray,
    columns: Histogram | Sample,
) -> pa.RecordBatch:
    """Return one row per non-empty leaf. `nodes` must be sorted indices into `leaves`."""
    offsets = np.searchsorted(nodes, np.arange(len(leaves) + 1))
    return packed(
        dict(tree=source["tree"], node=int(leaf), block=source["block"], size=int(size))
        | {name: values[..., start:end] for name, values in columns._asdict().items()}
        for leaf, size, start, end in zip(leaves, sizes, offsets, offsets[1:])
        if start < end
    )


def _hstack_parts(parts: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    return np.hstack([part.reshape(num_rows, -1) for part in parts])


def _unpack_columns(parts: pa.Table, **dtypes: type) -> list[list[np.ndarray]]:
    """Deserialize the named columns in block order, so floating-point sums are deterministic."""
    rows = sorted(parts.to_pylist(), key=lambda row: row["block"])
    return [
        [np.frombuffer(row[name], dtype) for row in rows]
        for name, dtype in dtypes.items()
    ]


def _get_leaf_key(parts: pa.Table) -> dict:
    return {name: parts[name][0].as_py() for name in ("tree", "node")}


def _collect_by_tree(nodes_df: DataFrame, trees: int) -> list[list[dict]]:
    """Collect rows grouped by tree and sorted by node, then clean up their shuffle files."""
    rows_by_tree = [[] for _ in range(trees)]
    for row in sorted(nodes_df.collect(), key=lambda row: row.node):
        rows_by_tree[row.tree].append(row.asDict())
    nodes_df.rdd.cleanShuffleDependencies(blocking=True)
    return rows_by_tree
