"""Tests for the output and holdout accuracy of queries that train the full random forest."""

from functools import partial

import numpy as np
import pytest

from listinglake.ml import features
from listinglake.queries import models, models_sql, streams, streams_sql
from listinglake.scale.parallelism import run_concurrently
from listinglake.warehouse.schemas import IMPORTANCE
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    create_isolated_session,
)

TRAINING_QUERIES = (
    streams.stream_price_estimates,
    models.estimate_listing_prices,
    models.tune_price_model,
    models.train_price_model,
    models.backtest_price_model,
    models.price_model_metrics,
    models.price_model_importance,
    models.measure_split_resolution,
)

# Spark session settings for each dataset fixture.
SETTINGS_BY_EXPORT = {"planted_dir": LARGE_SCALE_SETTINGS, "sample_dir": {}}


@pytest.fixture(scope="module", params=SETTINGS_BY_EXPORT)
def export(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, export):
    return request.getfixturevalue(export)


@pytest.fixture(scope="module")
def results(spark, export, data_dir):
    """Map each query to its result on the export, running them concurrently to save time."""
    tasks = [
        partial(
            query, create_isolated_session(spark, SETTINGS_BY_EXPORT[export]), data_dir
        )
        for query in TRAINING_QUERIES
    ]
    return dict(zip(TRAINING_QUERIES, run_concurrently(spark, *tasks)))


def assert_beats_mean_baseline(predictions_df, data_dir):
    """Assert predictions are in the training price range and beat the mean baseline on unseen IDs."""
    training = run_sql(models_sql.TRAINABLE_LISTINGS, data_dir).to_pandas()
    predictions = predictions_df.toArrow().to_pandas()
    assert predictions.estimated_price.between(
        training.price.min(), training.price.max()
    ).all()
    holdout = predictions[(predictions.price > 0) & ~predictions.id.isin(training.id)]
    mae = (holdout.estimated_price - holdout.price).abs().mean()
    assert mae <= 0.85 * (training.price.mean() - holdout.price).abs().mean()


@pytest.mark.parametrize("query", TRAINING_QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_trained_model_beats_mean_baseline_on_test_set(spark, results, data_dir):
    predictions_df = results[models.train_price_model]
    expected_split = collect_sorted_rows(
        models.split_training_rows(spark, data_dir), "id", "price", "split"
    )
    assert (
        collect_sorted_rows(predictions_df, "id", "actual_price", "split")
        == expected_split
    )
    predictions = predictions_df.toArrow().to_pandas()
    train_prices = predictions[predictions.split == "train"].actual_price
    test_rows = predictions[predictions.split == "test"]
    assert predictions.predicted_price.between(
        train_prices.min(), train_prices.max()
    ).all()
    baseline_mae = (test_rows.actual_price - train_prices.mean()).abs().mean()
    assert test_rows.prediction_error.abs().mean() <= 0.85 * baseline_mae


def test_reported_metrics_are_consistent(spark, results, data_dir):
    (metrics,) = results[models.price_model_metrics].collect()
    dataset = models.split_training_rows(spark, data_dir).toArrow().to_pandas()
    train_prices, test_prices = (
        dataset[dataset.split == name].price for name in ("train", "test")
    )
    assert metrics[:5] == (
        "v1.0.0",
        True,
        len(dataset),
        len(train_prices),
        len(test_prices),
    )
    assert metrics.baseline_mae == pytest.approx(
        (test_prices - train_prices.mean()).abs().mean()
    )
    assert metrics.test_mae <= metrics.test_rmse and 0.4 < metrics.train_r2 <= 1
    assert metrics.test_mae <= 0.85 * metrics.baseline_mae


def test_stored_importance_ranks_all_features_in_order(results, data_dir):
    importance_df = results[models.price_model_importance]
    ranking = (
        importance_df.where("model_version = 'v1.0.0'")
        .sort("rank")
        .toArrow()
        .to_pandas()
    )
    assert sorted(ranking.feature_name) == sorted(features.MODEL_FEATURES)
    assert ranking.importance_score.sum() == pytest.approx(1)
    assert ranking.importance_score.is_monotonic_decreasing
    assert ranking.is_top_five.tolist() == [True] * 5 + [False] * 3
    assert "area" in ranking.feature_name.tolist()[:5]
    other_versions_df = importance_df.where("model_version <> 'v1.0.0'").select(
        IMPORTANCE.columns
    )
    assert_matches_sql(
        other_versions_df, models_sql.OTHER_VERSIONS_IMPORTANCE, data_dir
    )


def test_batch_predictions_cover_silver_rows_with_area_and_beat_baseline(
    results, data_dir
):
    predictions_df = results[models.estimate_listing_prices]
    assert_matches_sql(
        predictions_df.drop("estimated_price"), models_sql.LISTINGS_TO_VALUE, data_dir
    )
    assert_beats_mean_baseline(predictions_df, data_dir)


def test_streaming_predictions_cover_listings_with_area_and_beat_baseline(
    results, data_dir
):
    predictions_df = results[streams.stream_price_estimates]
    assert_matches_sql(
        predictions_df.drop("estimated_price"), streams_sql.MESSAGES_TO_SCORE, data_dir
    )
    assert_beats_mean_baseline(predictions_df, data_dir)


def test_cross_validation_scores_every_listing_once_per_depth(results, data_dir):
    prices = run_sql(models_sql.TRAINABLE_LISTINGS, data_dir)["price"].to_numpy()
    trials = (
        results[models.tune_price_model].toArrow().to_pandas().sort_values("cv_rmse")
    )
    assert sorted(trials.max_depth) == [5, 10, 15]
    assert trials.is_best.tolist() == [True, False, False]
    assert (trials.scored_rows == len(prices)).all() and (
        trials.cv_mae <= trials.cv_rmse
    ).all()
    assert np.allclose(trials.baseline_mae, np.abs(prices - prices.mean()).mean())
    assert trials.cv_mae.min() <= 0.85 * trials.baseline_mae.min()


def test_more_bins_yield_more_split_points(results, data_dir):
    coarse, fine = results[models.measure_split_resolution].sort("max_ranges").collect()
    matrix = run_sql(models_sql.TRAINING_MATRIX, data_dir).to_pandas()
    expected_counts = (
        len(matrix),
        matrix.city_encoded.nunique(),
        matrix.district_encoded.nunique(),
    )
    assert (coarse[:4], fine[:4]) == ((32, *expected_counts), (1024, *expected_counts))
    assert 0 < coarse.most_split_points < min(32, fine.most_split_points)
    assert fine.most_split_points < 1024 and coarse.baseline_mae == fine.baseline_mae
    assert min(coarse.test_mae, fine.test_mae) <= 0.85 * fine.baseline_mae


def test_backtest_evaluates_exactly_the_holdout_months(results, data_dir):
    backtest_df = results[models.backtest_price_model]
    baseline_df = backtest_df.drop("avg_predicted", "model_mae")
    assert_matches_sql(baseline_df, models_sql.BACKTEST_MONTHS, data_dir)
    mae_ratio_expr = (
        "sum(model_mae * listing_count) / sum(baseline_mae * listing_count)"
    )
    assert backtest_df.selectExpr(mae_ratio_expr).first()[0] <= 0.85
