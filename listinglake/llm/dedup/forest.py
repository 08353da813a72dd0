"""LSH forest (Bawa, Condie and Ganesan, 2005) implemented as a single distributed sort.

Sorting by path makes the documents under any tree node contiguous. The sort is range-partitioned,
so even a node that holds a third of the corpus is spread over many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.arrays import flatten_bytes
from listinglake.llm.dedup.shingles import SKETCH_BITS, DedupSettings
from listinglake.llm.execution import checkpoint_with_metrics

# Upper bound on the probability that the sketch-bit filter rejects a true match.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-9

_SORT_COLUMNS = ("path", "tie", "id")

# A partition scan emits pairs (id, other), overflow documents (id only) and its boundary entries.
_CANDIDATE_SCHEMA = (
    "id bigint, other bigint, path binary, tie int, size bigint, bits binary"
)
_CANDIDATE_ARROW_TYPES = {
    "id": pa.int64(),
    "other": pa.int64(),
    "path": pa.binary(),
    "tie": pa.int32(),
    "size": pa.int64(),
    "bits": pa.binary(),
}


def search_forest(
    sketches: DataFrame, settings: DedupSettings
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (id, other, trees) with `id > other`, and overflow documents (id).

    In each tree, a document's candidates are its two neighbours in sort order, one of which shares
    its longest common prefix, and the rest of its region: the shallowest node on its path with at
    most `leaf_size` documents. A document overflows if even its deepest node exceeds that limit.
    """
    path_bytes = 2 * (1 + settings.max_depth)
    tree = F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1)))
    entries = sketches.withColumn("tree", tree).selectExpr(
        "id",
        f"substring(paths, tree * {path_bytes} + 1, {path_bytes}) AS path",
        "hash(id, tree) AS tie",
        "n_shingles AS size",
        "bits",
    )
    sorted_df = entries.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    scanned, _ = checkpoint_with_metrics(
        sorted_df.mapInArrow(
            partial(_scan_sorted_partition, settings), _CANDIDATE_SCHEMA
        )
    )

    def find_boundary_candidates(boundaries: pa.Table) -> pa.Table:
        return _find_candidates(
            settings,
            boundaries.sort_by([(name, "ascending") for name in _SORT_COLUMNS]),
        )

    boundaries = scanned.filter("path IS NOT NULL").withColumn(
        "tree", F.substring("path", 1, 2)
    )
    boundary_candidates = boundaries.groupBy("tree").applyInArrow(
        find_boundary_candidates, _CANDIDATE_SCHEMA
    )
    all_candidates = scanned.filter("path IS NULL").union(boundary_candidates)
    candidates, _ = checkpoint_with_metrics(
        all_candidates.groupBy("id", "other").agg(F.count("*").alias("trees"))
    )
    return candidates.filter("other IS NOT NULL"), candidates.filter(
        "other IS NULL"
    ).select("id")


def _scan_sorted_partition(
    settings: DedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates from batches overlapping by `leaf_size`, then the boundary entries."""
    head = tail = _build_candidate_table(id=[])
    row_count, leaf_size = 0, settings.leaf_size
    for batch in batches:
        batch_entries = _build_candidate_table(
            **dict(zip(batch.column_names, batch.columns))
        )
        entries = pa.concat_tables([tail, batch_entries])
        yield from _find_candidates(settings, entries).to_batches()
        head = pa.concat_tables([head, batch_entries])[:leaf_size]
        tail = entries[-leaf_size:]
        row_count += len(batch)
    overlap = max(len(head) + len(tail) - row_count, 0)
    yield from pa.concat_tables([head, tail[overlap:]]).to_batches()


def _find_candidates(settings: DedupSettings, entries: pa.Table) -> pa.Table:
    """Find candidate pairs and overflow documents in a contiguous run of sorted entries."""
    ids = entries["id"].to_numpy()
    sizes = entries["size"].to_numpy()
    bits = flatten_bytes(entries["bits"])[0].reshape(len(ids), -1)
    paths = flatten_bytes(entries["path"])[0].view(np.uint16).reshape(len(ids), -1)
    common_depth = (
        np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
    )

    region = np.full(len(ids), -1)
    for depth in range(settings.max_depth, settings.min_depth - 1, -1):
        node = np.cumsum(np.append(False, common_depth < depth))
        fits_in_leaf = np.bincount(node)[node] <= settings.leaf_size
        region = np.where(fits_in_leaf, node * (settings.max_depth + 1) + depth, region)
    starts_by_gap = {1: np.flatnonzero(common_depth >= settings.min_depth)}
    for gap in range(2, settings.leaf_size):
        starts_by_gap[gap] = np.flatnonzero(
            (region[gap:] == region[:-gap]) & (region[gap:] >= 0)
        )
    a = np.concatenate(list(starts_by_gap.values()))
    b = np.concatenate([starts + gap for gap, starts in starts_by_gap.items()])

    numer, denom = settings.ratio
    can_match = (
        np.minimum(sizes[a], sizes[b]) * denom >= np.maximum(sizes[a], sizes[b]) * numer
    )
    can_match &= np.bitwise_count(bits[a] ^ bits[b]).sum(
        axis=1
    ) <= _max_hamming_distance(settings)
    can_match &= ids[a] != ids[b]
    left_ids = ids[a[can_match]]
    right_ids = ids[b[can_match]]
    pairs = _build_candidate_table(
        id=np.maximum(left_ids, right_ids), other=np.minimum(left_ids, right_ids)
    )
    return pa.concat_tables([pairs, _build_candidate_table(id=ids[region < 0])])


def _max_hamming_distance(settings: DedupSettings) -> int:
    """Return the Hamming distance cutoff that satisfies the sketch false negative rate.

    A pair exactly at the threshold differs in each bit with probability (1 - threshold) / 2.
    """
    p, tail_prob = (1 - settings.threshold) / 2, 0.0
    for distance in range(SKETCH_BITS, 0, -1):
        equal_bits = SKETCH_BITS - distance
        tail_prob += comb(SKETCH_BITS, distance) * p**distance * (1 - p) ** equal_bits
        if tail_prob > _SKETCH_FALSE_NEGATIVE_RATE:
            return distance
    return 0


def _build_candidate_table(**columns) -> pa.Table:
    num_rows = len(columns["id"])
    nulls = {
        name: pa.nulls(num_rows, dtype)
        for name, dtype in _CANDIDATE_ARROW_TYPES.items()
    }
    return pa.table(nulls | columns, pa.schema(_CANDIDATE_ARROW_TYPES))
