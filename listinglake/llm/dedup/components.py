"""Connected components by iterative union-find within partitions (based on Park et al., 2016).

Each node is owned by one shard, which receives and rewrites all edges incident to its nodes. A node
points to the smallest node in the same shard and component, and only that node points to the
component's root. This avoids collecting all edges of a large component in a single task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import splitmix64
from listinglake.llm.execution import (
    group_count,
    prepare_workers,
    checkpoint_with_metrics,
)

EDGES_PER_SHARD = 500_000

_REWRITTEN_EDGE_SCHEMA = """id bigint, other bigint, component bigint, id_owner bigint, other_owner bigint,
    is_own boolean, changed boolean"""
_NO_SHARD = -1


def connected_components(links: DataFrame, num_edges: int) -> DataFrame:
    """Return (id, component) for each non-root node; `component` is the smallest reachable id.

    `links` has roughly `num_edges` undirected (id, other) edges and may contain duplicates.
    """
    prepare_workers(links.sparkSession)
    num_shards = group_count(links.sparkSession, num_edges, EDGES_PER_SHARD)
    rewrite = partial(_rewrite_edges, num_shards)

    def rewrite_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rewrite(_NO_SHARD, batch).to_batches()

    def rewrite_shard(shard_edges: pa.Table) -> pa.Table:
        return rewrite(shard_edges["owner"][0].as_py(), shard_edges)

    links = links.select("id", "other").mapInArrow(
        rewrite_partition, _REWRITTEN_EDGE_SCHEMA
    )
    endpoint_shards = F.explode(
        F.array_distinct(F.array("id_owner", "other_owner"))
    ).alias("owner")
    while True:
        edges_by_shard = links.select("id", "other", endpoint_shards).groupBy("owner")
        links, metrics = checkpoint_with_metrics(
            edges_by_shard.applyInArrow(rewrite_shard, _REWRITTEN_EDGE_SCHEMA),
            changed="int(changed)",
        )
        if not metrics["changed"]:
            return links.filter("is_own").select("id", "component")


def _rewrite_edges(
    owners: int, owner: int, links: pa.Table | pa.RecordBatch
) -> pa.Table:
    endpoints = np.stack([links["id"].to_numpy(), links["other"].to_numpy()])
    nodes, (src, dst) = np.unique(endpoints, return_inverse=True)
    node_index = np.arange(len(nodes))
    root = _find_component_roots(src, dst, len(nodes))
    shard_ids = (splitmix64(nodes) % np.uint64(owners)).astype(np.int64)
    _, local_root, group = np.unique(
        root * owners + shard_ids, return_index=True, return_inverse=True
    )
    parent = np.where(local_root[group] == node_index, root, local_root[group])
    child = np.flatnonzero(root != node_index)
    return pa.table(
        {
            "id": nodes[child],
            "other": nodes[parent[child]],
            "component": nodes[root[child]],
            "id_owner": shard_ids[child],
            "other_owner": shard_ids[parent[child]],
            "is_own": shard_ids[child] == owner,
            "changed": np.full(len(child), (parent[src] != dst).any()),
        }
    )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
