"""Exact top-k inner product search, with one KD-tree per vector shard.

Neither side is broadcast or collected. Each task searches one query block against one tree at a
time, so its memory use is independent of the input size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.llm.arrays import flatten_lists
from listinglake.llm.execution import (
    group_count,
    prepare_workers,
    checkpoint_with_metrics,
)
from listinglake.llm.kdtree import (
    LEAF_SIZE,
    NO_ID,
    NO_SCORE,
    KdTree,
    pack_arrays,
    unpack_arrays,
)

SHARD_VALUES = 2_000_000
BLOCK_VALUES = 250_000

_HIT_SCHEMA = "query_ids array<bigint>, vec_ids array<bigint>, scores array<bigint>"


def quantize(vector: Column, scale: float) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return up to k highest inner products per query as (query_id, rank, vec_id, score).

    Both inputs have a long `vec_id` and an integer `vector`. Self-matches are excluded, and ties
    go to the smaller id. Each query block first searches one shard, then uses its kth-best scores
    as lower bounds to prune the remaining shards' trees from the root.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Short
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    shape_exprs = ["count(*)", "greatest(max(size(vector)), 1)"]
    counts, dims = zip(
        *(df.selectExpr(*shape_exprs).first() for df in (vectors, queries))
    )
    dim = max(dims)
    num_shards = group_count(spark, counts[0] * dim, SHARD_VALUES)
    num_blocks = group_count(spark, counts[1] * (dim + k), BLOCK_VALUES)

    def build_tree(table: pa.Table) -> pa.Table:
        tree = KdTree.build(*_to_matrix(table, dim), leaf_size)
        return pa.table({"shard": table["part"][:1], "tree": [tree.to_bytes()]})

    def pack_block(table: pa.Table) -> pa.Table:
        ids, points = _to_matrix(table, dim)
        packed = pack_arrays(ids, points, np.tile([NO_SCORE, NO_ID], (len(ids), 1)))
        return pa.table({"block": table["part"][:1], "queries": [packed]})

    trees_df, _ = checkpoint_with_metrics(
        _group_by_hash_bucket(vectors, num_shards).applyInArrow(
            build_tree, "shard long, tree binary"
        )
    )
    query_blocks_df = _group_by_hash_bucket(queries, num_blocks).applyInArrow(
        pack_block, "block long, queries binary"
    )
    initial_tiles_df = query_blocks_df.withColumn(
        "shard", F.col("block") % num_shards
    ).join(trees_df, "shard", "left")
    schema = f"{_HIT_SCHEMA}, block bigint, queries binary"
    first_pass_df, _ = checkpoint_with_metrics(
        initial_tiles_df.mapInArrow(partial(_search_tiles, k), schema)
    )

    replicated_blocks_df = first_pass_df.selectExpr(
        "block", "queries", f"explode(sequence(0L, {num_shards - 1})) AS shard"
    )
    replicated_trees_df = trees_df.selectExpr(
        "shard", "tree", f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )
    remaining_tiles_df = replicated_blocks_df.join(
        replicated_trees_df.hint("merge"), ["block", "shard"]
    ).filter(f"shard != block % {num_shards}")
    hits_df = first_pass_df.union(
        remaining_tiles_df.mapInArrow(partial(_search_tiles, k), schema)
    )
    hits_df = hits_df.selectExpr("inline(arrays_zip(query_ids, vec_ids, scores))")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = hits_df.toDF("query_id", "vec_id", "score").withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _group_by_hash_bucket(df: DataFrame, num_buckets: int):
    return df.withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
    ).groupBy("part")


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = flatten_lists(table["vector"])
    ids = table["vec_id"].to_numpy()
    points = np.zeros((len(table), dim), np.int64)
    points[np.arange(dim) < np.diff(offsets)[:, None]] = values
    if len(np.unique(ids)) == len(ids):
        return ids, points
    sort_order = np.lexsort(points.T[::-1])
    ids, first_idx = np.unique(ids[sort_order], return_index=True)
    return ids, points[sort_order[first_idx]]


def _search_tiles(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each (block, tree) pair's hits and the block with lower bounds set to its kth hits."""
    for tile in (tile for batch in batches for tile in batch.to_pylist()):
        query_ids, points, lower_bounds = unpack_arrays(tile["queries"])
        query_idx = ids = scores = np.zeros(0, np.int64)
        if tile["tree"]:
            tree = KdTree.from_bytes(tile["tree"])
            query_idx, ids, scores = tree.search(query_ids, points, k, lower_bounds)
        is_kth = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) == k - 1
        )
        lower_bounds[query_idx[is_kth]] = np.column_stack([scores, ids])[is_kth]
        yield pa.record_batch(
            {
                "query_ids": [query_ids[query_idx]],
                "vec_ids": [ids],
                "scores": [scores],
                "block": [tile["block"]],
                "queries": [pack_arrays(query_ids, points, lower_bounds)],
            }
        )
