"""Tests for random forest training, serialization and broadcasting, using synthetic listings."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglake.ml import forest, growing
from listinglake.ml.forest import (
    ForestSettings,
    PriceModel,
    TrainingSet,
    train_price_model,
)
from listinglake.ml.trees import Sample, bin_features, build_subtree
from tests.test_price_model import collect_predictions, make_synthetic_listings

FOREST = ForestSettings(trees=3, max_depth=6)


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(make_synthetic_listings(spark))


@pytest.fixture(scope="module")
def model(training):
    return train_price_model(training, FOREST)


def reference_tree_predictions(bins, counts, prices, depth):
    """Return per-row predictions from a brute-force tree with at least two samples per leaf."""

    def squared_error(mask):
        mean = np.average(prices[mask], weights=counts[mask])
        return (counts[mask] * (prices[mask] - mean) ** 2).sum()

    predictions = np.full(len(prices), np.average(prices, weights=counts))
    left_masks = [
        feature_bins <= threshold
        for feature_bins in bins
        for threshold in np.unique(feature_bins)
    ]
    left_masks = [
        left for left in left_masks if min(counts[left].sum(), counts[~left].sum()) >= 2
    ]
    if depth and left_masks:
        best_split = min(
            left_masks, key=lambda left: squared_error(left) + squared_error(~left)
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = reference_tree_predictions(
                bins[:, mask], counts[mask], prices[mask], depth - 1
            )
    return predictions


@pytest.mark.parametrize(("ranges", "depth"), [(8, 3), (8, 15), (1024, 15)])
def test_subtree_chooses_best_split_at_every_node(ranges, depth):
    rng = np.random.default_rng(1)
    bins = rng.integers(ranges, size=(3, 120), dtype=np.uint16)
    counts = rng.integers(1, 4, 120).astype(float)
    prices = rng.lognormal(21, 1, 120)
    tree = build_subtree(Sample(bins, counts, counts * prices), depth, ranges, 2)
    expected = reference_tree_predictions(bins, counts, prices, depth)
    assert tree.prices[tree.leaves_of(bins, tree.depth())] == pytest.approx(expected)


def test_subtree_row_limit_does_not_change_predictions(
    spark, training, model, monkeypatch
):
    subtree_counts = []
    original_finish_trees = growing.finish_trees

    def finish_trees_spy(blocks, partial_trees, **kwargs):
        subtree_counts.extend(len(tree.small) for tree in partial_trees)
        return original_finish_trees(blocks, partial_trees, **kwargs)

    monkeypatch.setattr(growing, "ROWS_PER_BRANCH", 100)
    monkeypatch.setattr(growing, "finish_trees", finish_trees_spy)
    actual = dict(
        collect_predictions(
            train_price_model(training, FOREST), make_synthetic_listings(spark)
        )
    )
    assert actual == pytest.approx(
        dict(collect_predictions(model, make_synthetic_listings(spark)))
    )
    assert min(subtree_counts) >= 5


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_trees_stop_at_max_depth(training, depth):
    (subforest,) = train_price_model(training, replace(FOREST, max_depth=depth)).groves
    assert [tree.depth() for tree in subforest.trees] == [depth] * 3


def test_model_is_saved_as_one_row_per_tree_with_15_bytes_per_node(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    assert spark.read.parquet(str(tmp_path / "model" / "trees")).count() == 3
    (loaded,) = PriceModel.load(spark, str(tmp_path / "model")).groves
    for tree, fitted in zip(loaded.trees, model.groves[0].trees, strict=True):
        assert all(map(np.array_equal, tree, fitted))
        assert sum(values.nbytes for values in tree[:4]) == 15 * len(tree.left)


def test_trees_are_broadcast_once_across_batches(spark, model, monkeypatch):
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda x: broadcast_values.append(x) or broadcast(x),
    )
    model_copy = replace(
        model, groves=[replace(subforest) for subforest in model.groves]
    )
    assert collect_predictions(
        model_copy, make_synthetic_listings(spark, 9)
    ) == collect_predictions(model_copy, make_synthetic_listings(spark, 9))
    assert [len(trees) for trees in broadcast_values] == [3]


def test_scoring_coalesces_small_batches_to_target_size(monkeypatch):
    monkeypatch.setattr(forest, "ROWS_SCORED_AT_ONCE", 5)
    bins = np.arange(28).reshape(2, 14)
    coalesced = list(forest._coalesce_batches(np.hsplit(bins, 7)))
    assert [batch.shape[1] for batch in coalesced] == [6, 6, 2]
    assert np.array_equal(np.hstack(coalesced), bins)


def test_predictions_stay_aligned_with_rows_across_batches(spark, model):
    # The synthetic features repeat every 3,570 ids.
    first_cycle = dict(
        collect_predictions(model, make_synthetic_listings(spark, 3_570))
    )
    actual = dict(
        collect_predictions(model, make_synthetic_listings(spark, 25_000).coalesce(1))
    )
    assert actual == {str(n): first_cycle[str(n % 3_570)] for n in range(25_000)}


@pytest.fixture
def packings(monkeypatch):
    """Capture the blocks returned by each `pack_blocks` call during the test."""
    captured = []
    original_pack_blocks = growing.pack_blocks

    def pack_blocks_spy(*args):
        captured.append(blocks := original_pack_blocks(*args))
        return blocks

    monkeypatch.setattr(growing, "pack_blocks", pack_blocks_spy)
    return captured


def rows_and_entries(blocks):
    entries_per_block = [
        np.frombuffer(block.entries, np.int64) for block in blocks.collect()
    ]
    return [len(entries) for entries in entries_per_block], sum(
        len(set(entries)) for entries in entries_per_block
    )


def test_duplicate_feature_rows_merge_into_one_entry_across_partitions(
    spark, packings, monkeypatch
):
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 300)
    constant_area_df = make_synthetic_listings(spark).withColumn("area", F.lit(50.0))
    train_price_model(TrainingSet.of(constant_area_df), FOREST)
    row_counts, entry_count = rows_and_entries(*packings)
    assert (sum(row_counts), entry_count) == (600, 3 * 7)


def test_heavily_duplicated_feature_rows_do_not_skew_blocks(
    spark, packings, monkeypatch
):
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 1_000)
    constant_features = {
        "area": F.lit(50.0),
        "city": F.lit("A"),
        "district": F.lit("1"),
    }
    train_price_model(
        TrainingSet.of(
            make_synthetic_listings(spark, 4_000).withColumns(constant_features)
        ),
        FOREST,
    )
    row_counts, _ = rows_and_entries(*packings)
    assert sum(row_counts) == 4_000 and max(row_counts) < 1_200


def test_training_data_is_packed_as_one_row_per_partition(training):
    partitions = training.partitions.collect()
    vectors = training.vectors.collect()
    assert [row.block for row in partitions] == list(range(training.tasks))
    features = np.hstack(
        [np.frombuffer(row.inputs).reshape(8, -1) for row in partitions]
    )
    prices = np.concatenate([np.frombuffer(row.prices) for row in partitions])
    assert list(zip(features.T.tolist(), prices)) == vectors


def test_fits_differing_only_in_depth_reuse_bootstrap_samples(spark, model, packings):
    training = TrainingSet.of(make_synthetic_listings(spark))
    train_price_model(training, replace(FOREST, max_depth=2))
    deeper_model = train_price_model(training, FOREST)
    assert len(packings) == 1
    assert collect_predictions(
        deeper_model, make_synthetic_listings(spark)
    ) == collect_predictions(model, make_synthetic_listings(spark))
    train_price_model(training, replace(FOREST, max_depth=1, max_ranges=4))
    assert len(packings) == 2


def test_small_input_keeps_partitioning_and_merging_preserves_bootstrap_counts(
    spark, packings, monkeypatch
):
    df = make_synthetic_listings(spark).withColumn("area", F.expr("round(area, -2)"))
    training = TrainingSet.of(df)
    unmerged_predictions = collect_predictions(train_price_model(training, FOREST), df)
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 300)
    assert (
        collect_predictions(train_price_model(TrainingSet.of(df), FOREST), df)
        == unmerged_predictions
    )
    (row_counts, entry_count), (_, merged_entry_count) = map(rows_and_entries, packings)
    assert row_counts == [
        len(np.frombuffer(row.prices)) for row in training.partitions.collect()
    ]
    assert merged_entry_count < entry_count


@pytest.mark.parametrize("lone_rows", [0, 40])
def test_high_frequency_entries_are_preaggregated_without_changing_predictions(
    spark, packings, lone_rows
):
    # Listings in a city have identical features, except for the first `lone_rows` ids. Prices are non-integer.
    area = F.expr(f"if(int(id) < {lone_rows}, area, 20D)")
    overrides = {"area": area, "district": F.lit("1"), "price": F.col("price") / 7}
    training = TrainingSet.of(
        make_synthetic_listings(spark, 4_000).withColumns(overrides)
    )
    fitted = train_price_model(training, replace(FOREST, trees=1))
    for block in packings[0].collect():
        entry_count = len(np.frombuffer(block.bins, np.uint16)) // 8
        assert len(block.draws[0]) <= lone_rows
        assert len(block.draws[0]) + len(block.totals[0]) <= 12 * entry_count

    samples = []
    for partition in training.partitions.collect():
        bins = bin_features(
            np.frombuffer(partition.inputs).reshape(8, -1), fitted.split_points
        )
        order = np.lexsort(bins)
        counts = growing._sample_bootstrap_counts(
            [partition.block, 0, FOREST.seed], len(order)
        ).astype(float)
        sample = Sample(
            bins[:, order], counts, counts * np.frombuffer(partition.prices)[order]
        )
        samples.append(sample.take(np.flatnonzero(counts)))
    bootstrap_sample = Sample(*map(np.hstack, zip(*samples)))
    trees = (
        fitted.groves[0].trees[0],
        build_subtree(bootstrap_sample, FOREST.max_depth, 32, 2),
    )
    actual, expected = (
        t.prices[t.leaves_of(bootstrap_sample.bins, t.depth())] for t in trees
    )
    assert actual == pytest.approx(expected, rel=1e-13)


@pytest.mark.parametrize(("kept", "descents"), [(9, [3, 1, 0, 1]), (3, [3, 1, 1, 1])])
def test_scoring_reuses_predictions_from_bounded_cache(monkeypatch, kept, descents):
    cache_misses = []

    def predict(bins):
        cache_misses.append(bins.shape[1])
        return bins[0] + bins[1] / 2

    monkeypatch.setattr(forest, "ESTIMATES_KEPT", kept)
    batch_values = [[5, 3, 5, 8], [8, 1, 3], [1, 5, 1], [7, 8]]
    batches = (np.uint16([values, values]) for values in batch_values)
    actual = [
        predictions.tolist()
        for predictions in forest._predict_with_cache(batches, predict)
    ]
    assert actual == [[1.5 * value for value in values] for values in batch_values]
    assert cache_misses == descents


def test_histogram_with_many_bins_is_exact_and_has_low_peak_memory():
    rng, size = np.random.default_rng(1), 100_000
    bins = 100 * rng.integers(10, size=(8, size), dtype=np.uint16)
    sample = Sample(
        bins, rng.integers(1, 4, size).astype(float), rng.lognormal(21, 1, size)
    )
    # Node 0 is large enough to span several chunks of sorted entries.
    nodes = np.maximum(rng.integers(-25, 400, size), 0)
    tracemalloc.start()
    actual = sample.histogram(nodes, 400, 1024)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    keys = (nodes * 8 + np.arange(8)[:, None]) * 1024 + bins
    unique_keys, inverse = np.unique(keys.ravel(), return_inverse=True)
    totals = [np.bincount(inverse, np.tile(values, 8)) for values in sample[1:]]
    assert all(map(np.array_equal, actual, [unique_keys, *totals]))
    assert peak_bytes < keys.nbytes
