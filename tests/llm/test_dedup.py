"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listinglake.llm import queries, queries_sql
from listinglake.llm.dedup import crowds
from listinglake.llm.dedup.components import connected_components
from listinglake.llm.dedup.forest import search_forest
from listinglake.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from listinglake.llm.dedup.shingles import DedupSettings, sketch_batch
from listinglake.llm.execution import prepare_workers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_sorted_by_id,
    documents,
    lower,
    prose,
    split_words,
)
from tests.support import make_df


def shingles_of(text: str | None) -> set:
    words = split_words(lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def assert_matches_brute_force(spark, texts: list, settings: DedupSettings) -> None:
    shingles = list(map(shingles_of, texts))
    threshold_pct = round(100 * settings.threshold)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingles), 2)
        if a
        and b
        and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    rows = collect_sorted_by_id(
        near_duplicate_groups(documents(spark, texts), settings)
    )
    assert list(map(tuple, rows)) == [
        (n, len(shingles[n]), roots[n], roots[n] == n) for n in roots
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng = random.Random(seed)
    words = split_words(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def build_search_forest(spark, texts: list, settings: DedupSettings):
    prepare_workers(spark)
    sketches = pa.Table.from_struct_array(sketch_batch(settings, pa.array(texts)))
    ids = pa.array(range(len(texts)), pa.int64())
    return search_forest(
        spark.createDataFrame(sketches.append_column("id", ids)), settings
    )


def test_sample_groups_match_reference_sql(spark, sample_dir):
    groups = queries.near_duplicates(spark, sample_dir)
    assert_matches_corpus_sql(groups, queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    boundary_texts = [
        make_numbered_text(0, 104),
        make_numbered_text(0, 89),
        make_numbered_text(200, 304),
        make_numbered_text(200, 288),
    ]
    chain = [
        make_numbered_text(1000 + 6 * step, 1100 + 6 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    variants = [
        "Same Few Words",
        "same  few\nwords",
        "É",
        "é",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 1, 50),
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_TEXTS + boundary_texts + chain + variants, DedupSettings(0.85)
    )


def test_large_scale_plans_handle_large_groups_and_shared_passages(large_spark):
    original, passage = prose(1, 150), prose(2, 100)
    variants = [apply_random_edits(original, seed, 1 + seed % 3) for seed in range(240)]
    overlapping_texts = [
        f"{passage} {prose(seed, 3 + seed % 30)}" for seed in range(100, 250)
    ]
    texts = [*variants, *overlapping_texts, *[prose(3)] * 200, original]
    assert_matches_brute_force(large_spark, texts, DedupSettings(0.85))


def test_finds_matches_in_oversized_buckets_missed_by_neighbour_and_hub_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(
        crowds, "hub_pairs", lambda df, _: df.selectExpr("id", "id AS other")
    )
    monkeypatch.setattr(crowds, "TEXTS_PER_BLOCK", 2)
    original = prose(1, 150)
    texts = [*(apply_random_edits(original, seed, 2) for seed in range(300)), original]
    assert_matches_brute_force(
        spark, texts, DedupSettings(0.85, trees=12, min_depth=1, max_depth=1)
    )


def test_candidate_count_scales_linearly_with_group_size(spark):
    settings = DedupSettings(trees=4)
    original = prose(1, 300)
    candidates, oversized_bucket_docs = build_search_forest(
        spark, [apply_random_edits(original, n, 1) for n in range(1000)], settings
    )
    assert 1000 < candidates.count() < 6000
    assert oversized_bucket_docs.count() > 950


def test_preserves_candidates_across_batch_and_partition_boundaries(choppy_spark):
    candidates, oversized_bucket_docs = build_search_forest(
        choppy_spark, [prose(1)] * 16, DedupSettings(trees=1)
    )
    assert (candidates.count(), oversized_bucket_docs.count()) == (16 * 15 // 2, 0)
    candidates, oversized_bucket_docs = build_search_forest(
        choppy_spark, [prose(1)] * 17, DedupSettings(trees=1)
    )
    assert oversized_bucket_docs.count() == 17


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_connected_components_converge_to_min_node_id(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 400)
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "star": [(max(nodes), node) for node in nodes] * 2,
        "random": [tuple(rng.sample(nodes, 2)) for _ in range(220)],
    }[shape]
    actual = connected_components(
        make_df(spark, "id bigint, other bigint", edges), len(edges)
    )
    expected = [
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other = prose(1), prose(2)
    rows = [
        (5, text),
        (5, text),
        (9, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, other),
        (8, None),
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    docs = docs.select(F.lit("own").alias("kept"), "*", F.lit(0).alias("id"))
    actual = [tuple(row) for row in collect_sorted_by_id(drop_near_duplicates(docs))]
    assert actual == [
        ("own", *row, 0) for row in [(5, text), (7, other), (8, None), (None, text)]
    ]


@pytest.mark.parametrize("texts", [[], [None, ""], [prose(1), prose(2)]])
def test_handles_input_without_duplicates(spark, texts):
    assert_matches_brute_force(spark, texts, DedupSettings())
