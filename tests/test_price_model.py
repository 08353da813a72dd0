"""Tests for the random forest price model: structure, determinism, metrics and stored results."""

import json
import math
from dataclasses import replace

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from listinglake.ml import evaluation, features, predictions, records
from listinglake.ml.forest import (
    ForestSettings,
    PriceModel,
    TrainingSet,
    train_price_model,
)
from listinglake.plans import modelling
from listinglake.queries import models, models_sql
from listinglake.queries.common import SETTINGS
from listinglake.sources.exports import read_table, create_scratch_warehouse
from listinglake.streaming.runner import run_available_batches
from listinglake.warehouse.schemas import FEATURES, RESULT_TABLES
from tests.support import NOW, assert_matches_sql, make_df, collect_sorted_rows

SMALL_FOREST = ForestSettings(trees=15, max_depth=5)
FAST_SETTINGS = replace(SETTINGS, forest=SMALL_FOREST)


def make_synthetic_listings(spark, count=600):
    """Build listings priced as area times a city-specific rate."""
    return spark.range(count).selectExpr(
        "string(id) AS id",
        "double(30 + id * 37 % 170) AS area",
        "array('A', 'B', NULL)[int(id % 3)] AS city",
        "string(id % 7) AS district",
        "int(NULL) AS bedrooms",
        "1 AS bathrooms",
        "1 AS rooms_total",
        "double(NULL) AS latitude",
        "106D AS longitude",
        "(30 + id * 37 % 170) * (2e7 + id % 3 * 1e7) AS price",
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_price_model(
        TrainingSet.of(make_synthetic_listings(spark)), SMALL_FOREST
    )


def collect_predictions(model, df):
    return collect_sorted_rows(model.predict_prices(df), "id", "predicted_price")


def test_default_forest_has_100_trees_with_distinct_seeds_and_expected_hyperparameters(
    spark,
):
    estimators = ForestSettings().groves()
    assert sum(estimator.getNumTrees() for estimator in estimators) == 100
    assert len({estimator.getSeed() for estimator in estimators}) == len(estimators)
    assert {
        (
            estimator.getMaxDepth(),
            estimator.getMinInstancesPerNode(),
            estimator.getFeatureSubsetStrategy(),
        )
        for estimator in estimators
    } == {(15, 2, "all")}


def test_subforests_use_different_bootstrap_samples(model):
    first, second = (
        subforest.trees[0].toDebugString.split("\n", 1)[1] for subforest in model.groves
    )
    assert first != second


def test_feature_importance_reflects_synthetic_signal(model):
    importance = model.feature_importance()
    assert sum(importance.values()) == pytest.approx(1)
    assert (
        importance["area"]
        > importance["city_encoded"]
        > 10 * importance["district_encoded"]
    )
    assert importance["latitude"] == 0


def test_training_is_independent_of_row_order_and_partitioning(
    large_spark, spark, model
):
    shuffled_df = make_synthetic_listings(large_spark).orderBy(F.rand(1)).repartition(5)
    retrained = train_price_model(TrainingSet.of(shuffled_df), SMALL_FOREST)
    assert collect_predictions(retrained, shuffled_df) == collect_predictions(
        model, make_synthetic_listings(spark)
    )


def test_loaded_model_matches_original_on_unlabelled_rows_with_unseen_city(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    loaded = PriceModel.load(spark, str(tmp_path / "model"))
    df = (
        make_synthetic_listings(spark)
        .drop("price")
        .withColumn("city", F.expr("nvl(city, 'new town')"))
    )
    assert collect_predictions(loaded, df) == collect_predictions(model, df)
    assert all(
        model.lowest_price <= x <= model.highest_price
        for _, x in collect_predictions(loaded, df)
    )


def test_duplicate_listings_get_same_prediction_in_batch_and_streaming(
    spark, model, tmp_path
):
    df = make_synthetic_listings(spark, 50).union(make_synthetic_listings(spark, 50))
    df.write.parquet(str(tmp_path / "rows"))
    stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))
    streamed = []
    run_available_batches(
        model.predict_prices(stream_df),
        str(tmp_path / "position"),
        lambda batch_df, load_id: streamed.extend(
            collect_sorted_rows(batch_df, "id", "predicted_price")
        ),
    )
    assert collect_predictions(model, df) == streamed
    assert (len(streamed), len(set(streamed))) == (100, 50)


def test_constant_label_gives_constant_prediction_and_null_r2(spark):
    result = modelling.train_on_split(
        make_synthetic_listings(spark).withColumn("price", F.lit(3.0)), FAST_SETTINGS
    )
    assert collect_sorted_rows(result.scored.select("predicted_price").distinct()) == [
        (3.0,)
    ]
    assert collect_sorted_rows(result.metrics, "train_r2", "test_r2", "test_mae") == [
        (None, None, 0.0)
    ]
    assert set(result.model.feature_importance().values()) == {0}
    assert result.model.most_split_points(spark) == 0


def test_training_partition_count_scales_with_row_count(spark, monkeypatch):
    assert (
        TrainingSet.of(make_synthetic_listings(spark)).vectors.rdd.getNumPartitions()
        >= 2
    )
    monkeypatch.setattr("listinglake.ml.forest.ROWS_PER_TASK", 10)
    vectors = TrainingSet.of(make_synthetic_listings(spark)).vectors
    assert (vectors.rdd.getNumPartitions(), vectors.count()) == (60, 600)


def test_scoring_scans_input_once_without_shuffle(spark, model, capsys):
    model.predict_prices(make_synthetic_listings(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Range (") == 1 and " Exchange" not in plan


def test_district_rate_baseline_keeps_extreme_outlier(spark):
    rows = [
        ("huge", "A", 1e18, 1e18),
        ("small", "A", 50.0, 100.0),
        ("alone", "B", 10.0, 7.0),
    ]
    listings = [dict(zip(("id", "city", "area", "price"), row)) for row in rows]
    predictions_df = predictions.district_rate_predictions(
        make_df(spark, FEATURES.ddl, listings)
    )
    expected = [("alone", 10), ("huge", 2e18), ("small", 50)]
    assert collect_sorted_rows(predictions_df, "id", "predicted_price") == expected
    assert predictions.district_rate_predictions(
        make_df(spark, FEATURES.ddl, listings[:1])
    ).isEmpty()


def test_training_requires_at_least_100_rows(spark):
    assert [
        features.has_enough_training_rows(make_synthetic_listings(spark, n))
        for n in (99, 100)
    ] == [False, True]


def test_prediction_errors_are_signed_and_error_pct_is_zero_for_zero_price(spark):
    scored_df = make_df(
        spark, "predicted_price double, actual_price double", [(90, 100), (5, 0)]
    )
    errors_df = evaluation.add_prediction_errors(scored_df)
    assert collect_sorted_rows(
        errors_df, "prediction_error", "prediction_error_pct"
    ) == [(-10, -10), (5, 0)]


def test_metrics_match_mllib(spark, model):
    scored_df = model.predict_prices(
        features.assign_train_test_split(make_synthetic_listings(spark))
    )
    scored_df = scored_df.withColumnRenamed("price", "actual_price")
    metrics = evaluation.regression_metrics(scored_df, 0.0).first()
    for split, name in [
        ("train", "r2"),
        ("test", "r2"),
        ("test", "mae"),
        ("test", "rmse"),
    ]:
        evaluator = RegressionEvaluator(
            predictionCol="predicted_price", labelCol="actual_price", metricName=name
        )
        expected = evaluator.evaluate(scored_df.filter(F.col("split") == split))
        assert metrics[f"{split}_{name}"] == pytest.approx(expected)


def test_feature_ranking_preserves_input_order_on_ties(spark):
    ranking_df = records.rank_features(
        spark, {"b": 0.25, "a": 0.25, "c": 0.5, "d": 1e-20}
    )
    assert collect_sorted_rows(ranking_df, "rank", "feature_name") == [
        (1, "c"),
        (2, "b"),
        (3, "a"),
        (4, "d"),
    ]


def test_split_ratio_holds_overall_and_within_large_cities(spark, sample_dir):
    split_df = models.split_training_rows(spark, sample_dir)
    assert_matches_sql(
        split_df.drop("split"), models_sql.TRAINABLE_LISTINGS, sample_dir
    )
    with_city_df = split_df.join(
        read_table(spark, sample_dir, FEATURES).select("id", "city"), "id"
    )
    fractions_df = with_city_df.rollup("city").agg(
        F.count("*"), F.expr("avg(int(split = 'test'))")
    )
    for _, count, test_fraction in fractions_df.collect():
        assert count < 100 or abs(test_fraction - 0.2) <= 2 / math.sqrt(count)


def test_retraining_updates_only_current_model_version(spark, tiny_dir):
    warehouse = create_scratch_warehouse(spark, tiny_dir, FEATURES, *RESULT_TABLES)
    tables = (warehouse.predictions, warehouse.importance, warehouse.registry)
    is_current_version = F.col("model_version") == "v1.0.0"
    other_version_rows = [
        collect_sorted_rows(table.read().filter(~is_current_version))
        for table in tables
    ]
    entry = warehouse.registry.read().filter(is_current_version).first().asDict()

    metrics = modelling.retrain(warehouse, FAST_SETTINGS).figures["metrics"]

    assert [
        collect_sorted_rows(table.read().filter(~is_current_version))
        for table in tables
    ] == other_version_rows
    test_df = models.split_training_rows(spark, tiny_dir).filter("split = 'test'")
    stored_df = warehouse.predictions.read().filter(is_current_version)
    assert collect_sorted_rows(stored_df, "id", "actual_price") == collect_sorted_rows(
        test_df, "id", "price"
    )
    metadata = ("RandomForestRegressor", json.dumps(features.MODEL_FEATURES), NOW)
    assert set(
        collect_sorted_rows(stored_df, "model_type", "features_used", "predicted_at")
    ) == {metadata}
    (updated,) = warehouse.registry.read().filter(is_current_version).collect()
    assert json.loads(updated.metrics) == {
        name: metrics[name] for name in records.TRAINING_METRICS
    }
    changes = {"metrics": updated.metrics, "is_active": True, "updated_at": NOW}
    assert updated.asDict() == entry | changes


def test_new_model_version_is_registered_with_its_parameters(spark, tiny_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, tiny_dir, FEATURES)
    path = str(tmp_path / "model")
    modelling.retrain(
        warehouse, replace(FAST_SETTINGS, model_version="v2", model_path=path)
    )
    (entry,) = warehouse.registry.read().collect()
    assert (entry.model_version, entry.model_name) == ("v2", "House Price Predictor")
    assert json.loads(entry.parameters)["trees"] == 15
    assert len(PriceModel.load(spark, path).groves) == 2
