"""Tests that the skew-safe helpers match their standard equivalents and distribute hot keys."""

import random
import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglake.scale.checkpoints import new_scratch_path, get_checkpoint_dir
from listinglake.scale.joins import Lookup, lookup_join
from listinglake.scale.parallelism import run_concurrently
from listinglake.scale.ranking import quantile, running_total, with_sort_position
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_df,
    collect_sorted_rows,
    create_isolated_session,
)


@pytest.fixture(params=["spark", "large_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_df(session):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL ELSE string(id) END AS key"
    return session.range(6000, numPartitions=32).selectExpr(key_expr)


def make_lookup_df(session):
    return session.range(0, 6000, 2).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(session, how):
    skewed_df = make_skewed_df(session)
    lookup_df = make_lookup_df(session)
    expected = collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(lookup_join(skewed_df, lookup_df, ["key"], how)) == expected
    )


def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    session = create_isolated_session(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "16"}
    )
    joined_df = lookup_join(make_skewed_df(session), make_lookup_df(session), ["key"])
    per_partition_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == "hot")
    )
    hot_key_counts = [row[1] for row in per_partition_df.collect()]
    assert sum(hot_key_counts) == 2000
    assert max(hot_key_counts) <= 2000 / 3


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    session = create_isolated_session(
        spark, {"spark.listinglake.broadcastBytes": "10000"}
    )
    assert Lookup(make_df(session, "key string", [("a",)]), ["key"]).is_small
    assert not Lookup(
        make_df(session, "key string", [("a" * 10_000,)]), ["key"]
    ).is_small


def test_narrowed_lookup_contains_only_requested_keys(large_spark):
    keys_df = make_df(large_spark, "key string", [("hot",), ("hot",), ("4",), ("5",)])
    narrowed = Lookup(make_lookup_df(large_spark), ["key"]).narrowed_to(keys_df)
    assert collect_sorted_rows(narrowed.rows) == [("4", 4), ("hot", 0)]


def test_quantiles_match_numpy(session):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(20, 2) for _ in range(1001)],
        "one value dominates": [5.0] * 400 + [rng.uniform(0, 10) for _ in range(600)],
        "four": [1.0, 2.0, 3.0, 4.0],
        "two": [1.0, 1e12],
        "one": [7.0],
    }
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    df = make_df(
        session, "name string, x double", [(k, x) for k in groups for x in groups[k]]
    )
    ranked_df = running_total(df.groupBy("name", "x").count(), ["name"], ["x"], "count")
    actual = (
        ranked_df.groupBy("name")
        .agg(F.array(*(quantile("x", q) for q in probabilities)))
        .collect()
    )
    assert dict(actual) == {
        name: pytest.approx(np.quantile(xs, probabilities), rel=1e-12)
        for name, xs in groups.items()
    }


def test_sort_positions_are_consecutive_in_code_point_order(session):
    words = ["", "Z", "a", "á", "Ｚ", "🏠", *(f"id{n}" for n in range(300))]
    numbered_df = with_sort_position(
        make_df(session, "word string", [(w,) for w in words]), ["word"]
    )
    assert dict(numbered_df.collect()) == {
        word: n for n, word in enumerate(sorted(words), 1)
    }


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise KeyError("first")

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, lambda: finished.append(failed.wait(10)))
    assert finished == [True]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
