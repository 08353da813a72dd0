"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglake.llm import kdtree, queries, queries_sql
from listinglake.llm.kdtree import KdTree
from listinglake.llm.search import quantize, top_inner_products
from tests.llm.corpus import assert_matches_corpus_sql

VECTORS_DDL = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


def search_all(spark, rows: list, k: int) -> list[tuple]:
    vectors_df = spark.createDataFrame(rows, VECTORS_DDL).withColumn(
        "part", F.lit("own")
    )
    return sorted(
        map(tuple, top_inner_products(vectors_df, vectors_df, k, leaf_size=2).collect())
    )


@pytest.mark.parametrize("width, spread", [(1, 2), (3, 3), (16, 50), (2, 2**30)])
@pytest.mark.parametrize("count", [1, 2, 5, 300])
def test_kdtree_returns_exact_top_k_and_breaks_ties_by_smaller_id(width, spread, count):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count) - 3
    points = rng.integers(-spread, spread, (count, width))
    tree = KdTree.from_bytes(KdTree.build(ids, points, leaf_size=2).to_bytes())
    query_indices, neighbour_ids, scores = tree.search(ids[:20], points[:20], k=7)
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), points.tolist())), ids[:20].tolist(), 7
    )
    assert sorted(zip(ids[query_indices], neighbour_ids, scores)) == sorted(
        (q, n, s) for q, _, n, s in expected
    )


@pytest.mark.parametrize("spread", [1, 1000], ids=["all equal", "spread out"])
def test_most_leaves_are_pruned_in_low_dimensions(monkeypatch, spread):
    points = np.random.default_rng(1).integers(0, spread, (20_000, 3)) + 1
    tree = KdTree.build(np.arange(20_000), points, 16)
    leaf_visits = []
    insert = kdtree._TopK.insert
    monkeypatch.setattr(
        kdtree._TopK, "insert", lambda *args: leaf_visits.append(insert(*args))
    )
    tree.search(np.array([0]), points[:1], k=5)
    assert 0 < len(leaf_visits) < 20


def test_search_across_shards_and_blocks_matches_brute_force(large_spark):
    points = (
        np.random.default_rng(2).integers(-2, 3, (150, 4)).tolist()
        + [[2, 2, 2, 2]] * 75
    )
    vectors = dict(enumerate(points))
    assert search_all(large_spark, list(vectors.items()), 6) == brute_force_top_k(
        vectors, vectors, 6
    )


def test_handles_duplicate_ids_nulls_and_mixed_dimensions(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, 0, 5]}
    ignored_rows = [(1, [1, 2]), (2, [4]), (None, [9, 9]), (5, None), (6, [None, 9])]
    assert search_all(
        spark, [*ignored_rows, *valid_vectors.items()], 20
    ) == brute_force_top_k(valid_vectors, valid_vectors, 20)


def test_overflowing_scores_saturate_at_long_max(spark):
    assert search_all(spark, [(1, [2**62]), (2, [8])], 1)[0] == (1, 1, 2, 2**63 - 1)


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_returns_no_rows_with_fewer_than_two_vectors(spark, rows):
    assert search_all(spark, rows, 3) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [-float("inf"), 1.0],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    quantized = [row[0] for row in df.select(quantize(F.col("v"), 64)).collect()]
    assert quantized == [[32, -1], [], None, None, None, None]


def test_sample_neighbours_match_reference_sql(spark, sample_dir):
    neighbours_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_corpus_sql(
        neighbours_df, queries_sql.HIGHEST_INNER_PRODUCTS, sample_dir
    )
