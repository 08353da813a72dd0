"""Exact matching for documents in overflowing leaves, where the LSH forest pairs only neighbours.

A leaf overflows when many documents are near duplicates or share most of their words. Prefix
filtering (Xiao et al., 2008) handles these: with shingles sorted by ascending frequency, two
matching documents must share a prefix shingle. Documents with enough unique shingles are pruned.

Near duplicates have almost identical prefixes, so every join on shingle here has skewed keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm import corpus_counts
from listinglake.llm.arrays import flatten_lists, segment_ids, remaining_in_segment
from listinglake.llm.dedup.shingles import DedupSettings
from listinglake.llm.execution import group_count, checkpoint_with_metrics
from listinglake.scale.joins import lookup_join

SHINGLES_PER_CHUNK = 500_000
TEXTS_PER_BLOCK = 256

_PREFIX_SCHEMA = "shingle bigint, id bigint, size bigint, rest bigint, leads boolean"


def build_prefix_index(
    sets_df: DataFrame, shingle_count: int, settings: DedupSettings
) -> DataFrame:
    """Index the shingles that could be the rarest one a document shares with a match.

    `rest` counts the document's shingles from that one onward, an upper bound on the overlap.
    `leads` is true if that bound is high enough for the smaller document of a matching pair.
    """
    num_chunks = group_count(sets_df.sparkSession, shingle_count, SHINGLES_PER_CHUNK)
    chunks = sets_df.selectExpr(
        "id", "shingles", f"pmod(xxhash64(id), {num_chunks}) AS chunk"
    )
    numer, denom = settings.ratio

    def build_requests(docs: pa.Table) -> pa.Table:
        shingles = flatten_lists(docs["shingles"])[0].view(np.uint64)
        keys, counts = np.unique(shingles, return_counts=True)
        return corpus_counts.build_count_requests(
            docs["chunk"][0].as_py(), keys, counts, num_chunks
        )

    def extract_prefixes(docs: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = flatten_lists(docs["shingles"])
        _, key_idx = np.unique(shingles.view(np.uint64), return_inverse=True)
        frequency = corpus_counts.decode_count_responses(responses)[key_idx]
        doc_idx = segment_ids(offsets)
        sort_idx = np.lexsort((key_idx, frequency, doc_idx))
        size = np.diff(offsets)[doc_idx]
        remaining = remaining_in_segment(offsets)
        columns = {
            "shingle": shingles[sort_idx],
            "id": docs["id"].to_numpy()[doc_idx],
            "size": size,
            "rest": remaining,
            "leads": remaining * (numer + denom) >= 2 * size * numer,
        }
        return pa.table(columns).filter(
            (frequency[sort_idx] > 1) & (remaining * denom >= size * numer)
        )

    requests = chunks.groupBy("chunk").applyInArrow(
        build_requests, corpus_counts.COUNT_REQUEST_SCHEMA
    )
    responses, _ = checkpoint_with_metrics(
        corpus_counts.aggregate_count_requests(requests)
    )
    cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    return checkpoint_with_metrics(
        cogrouped.applyInArrow(extract_prefixes, _PREFIX_SCHEMA)
    )[0]


def hub_pairs(prefixes: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return candidate pairs (id, other) of each document and the hubs of its prefix shingles.

    A shingle's hub is its most representative document. When many documents are edits of one
    original, this finds their edges in linear time.
    """
    hub_agg = F.expr("max(struct(rest / size AS share, id, size)) AS hub")
    hubs = prefixes.filter("leads").groupBy("shingle").agg(hub_agg)
    hubs = hubs.selectExpr("shingle", "hub.id AS hub", "hub.size AS hub_size")
    can_match = settings.is_enough(F.col("rest"), F.col("size"), F.col("hub_size"))
    pairs = (
        lookup_join(prefixes, hubs, ["shingle"]).filter(can_match).filter("id != hub")
    )
    return pairs.selectExpr("greatest(id, hub) AS id", "least(id, hub) AS other")


def find_missing_edges(
    prefixes: DataFrame, sets_df: DataFrame, settings: DedupSettings
) -> DataFrame | None:
    """Return edges (id, other) from overflow documents to other components that they match.

    `prefixes` must include each document's current `component`. A document is compared only with
    components that pass the prefix filter, in blocks, stopping at the first match. Returns None
    if no component passes.
    """
    leading_prefixes = prefixes.filter("leads").withColumnRenamed("component", "other")
    min_sizes = leading_prefixes.groupBy("shingle", "other").agg(
        F.min("size").alias("least")
    )
    can_match = settings.is_enough(F.col("rest"), F.col("size"), F.col("least"))
    candidates = (
        lookup_join(prefixes, min_sizes, ["shingle"])
        .filter(can_match)
        .filter("component != other")
    )
    candidates, metrics = checkpoint_with_metrics(
        candidates.filter("least <= size").select("id", "other").distinct()
    )
    if not metrics["rows"]:
        return None

    members = leading_prefixes.select("id", "other").distinct()
    blocks = members.groupBy("other").agg(
        F.expr(f"ceil(count(*) / {TEXTS_PER_BLOCK}) AS blocks")
    )
    blocks = blocks.join(candidates.select("other").distinct(), "other")
    probes = candidates.join(blocks, "other").join(sets_df, "id")
    probes = probes.selectExpr(
        "id", "other", "shingles", "explode(sequence(1, blocks)) AS block"
    )
    targets = members.join(blocks, "other").join(sets_df, "id")
    targets = targets.selectExpr(
        "other AS target",
        "pmod(xxhash64(id), blocks) + 1 AS part",
        "shingles AS others",
    )
    join_condition = F.expr("other = target AND block = part") & settings.are_linked(
        "shingles", "others"
    )
    return probes.join(targets, join_condition, "left_semi").select("id", "other")
