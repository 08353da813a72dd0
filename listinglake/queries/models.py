"""Queries that train, register and evaluate the price model."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.ml import drift, evaluation, features, predictions, records
from listinglake.ml.forest import PriceModel
from listinglake.operators.gold import best_row_per_id, apply_quality_gate
from listinglake.plans import modelling
from listinglake.queries.common import SETTINGS
from listinglake.scale.checkpoints import materialize, new_scratch_path
from listinglake.sources.exports import read_table, create_scratch_warehouse
from listinglake.warehouse.schemas import (
    ALERTS,
    FEATURES,
    IMPORTANCE,
    PREDICTIONS,
    REGISTRY,
    SILVER,
)

TUNING_DEPTHS = (5, 10, 15)
TUNING_TREES = 20
TUNING_FOLDS = 3
SPLIT_RESOLUTIONS = (32, 1024)
BACKTEST_CUTOFF = date(2025, 7, 1)
BARGAINS_PER_CITY = 10

_SCORED_COLUMNS = """id string, split string, actual_price double, predicted_price double,
    prediction_error double, prediction_error_pct double, model_version string"""
_METRIC_COLUMNS = """model_version string, is_active boolean, total_samples bigint,
    train_samples bigint, test_samples bigint, train_r2 double, test_r2 double, test_mae double,
    test_rmse double, baseline_mae double"""


def training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data: row count, summary statistics and category counts."""
    return features.training_stats(read_table(spark, data_dir, FEATURES))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight numeric features and the label for each listing eligible for training."""
    training_df = _training_rows(spark, data_dir)
    return features.training_matrix(training_df, features.PlaceCodes.fit(training_df))


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 80/20 train/test split and whether it has enough rows to train."""
    training_df = _training_rows(spark, data_dir)
    can_train = F.lit(features.has_enough_training_rows(training_df)).alias("can_train")
    return features.assign_train_test_split(training_df).select(
        "id", "price", "split", can_train
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and listings not yet loaded into Gold."""
    gold_df = read_table(spark, data_dir, FEATURES)
    deduped_df = best_row_per_id(
        apply_quality_gate(read_table(spark, data_dir, SILVER)), up_to="longitude"
    )
    recent_df = features.with_rooms_total(deduped_df.join(gold_df, "id", "left_anti"))
    return drift.input_drift(
        features.select_training_rows(gold_df), features.select_training_rows(recent_df)
    )


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, store its test predictions, and return train and test predictions."""
    warehouse = create_scratch_warehouse(spark, data_dir, FEATURES, PREDICTIONS)
    trial = modelling.train_on_split(warehouse.features.read(), SETTINGS)
    if trial is None:
        return spark.createDataFrame([], _SCORED_COLUMNS)
    modelling.replace_predictions(warehouse, trial, SETTINGS)
    return trial.scored.withColumn("model_version", F.lit(SETTINGS.model_version))


def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, log its metrics to the registry, and return them with the baseline MAE."""
    warehouse = create_scratch_warehouse(spark, data_dir, FEATURES, REGISTRY)
    empty_metrics_df = spark.createDataFrame([], _METRIC_COLUMNS)
    trial = modelling.train_on_split(warehouse.features.read(), SETTINGS)
    if trial is None:
        return empty_metrics_df
    modelling.register_trial(warehouse, trial, SETTINGS)
    version = F.lit(SETTINGS.model_version)
    registry_df = warehouse.registry.read().filter(F.col("model_version") == version)
    extra_columns = {
        "model_version": version,
        "is_active": registry_df.select(F.bool_and("is_active")).scalar(),
        "total_samples": F.expr("train_samples + test_samples"),
    }
    return trial.metrics.withColumns(extra_columns).select(*empty_metrics_df.columns)


def price_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, store its feature importances, and return the rankings for all versions."""
    warehouse = create_scratch_warehouse(spark, data_dir, FEATURES, IMPORTANCE)
    if trial := modelling.train_on_split(warehouse.features.read(), SETTINGS):
        modelling.replace_importance(warehouse, trial, SETTINGS)
    return warehouse.importance.read().selectExpr(
        *IMPORTANCE.key,
        "model_type",
        "importance_score",
        "rank",
        f"rank <= {records.TOP_FEATURES} AS is_top_five",
        "created_at",
    )


def estimate_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model trained on all of Gold, then score Silver rows with area > 0."""
    silver_df = read_table(spark, data_dir, SILVER).filter("area > 0")
    listings_df = features.with_rooms_total(silver_df).select(*features.LISTING_COLUMNS)
    model_path = new_scratch_path(spark, "model")
    if modelling.save_full_model(
        read_table(spark, data_dir, FEATURES), model_path, SETTINGS
    ):
        scored_df = PriceModel.load(spark, model_path).predict_prices(
            listings_df, "estimated_price"
        )
    else:
        scored_df = listings_df.filter("false").selectExpr(
            "*", "double(NULL) AS estimated_price"
        )
    return scored_df.select(
        "id", "city", "district", "area", "price", "estimated_price"
    )


def tune_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a smaller random forest at each candidate depth and identify the best."""
    forest_params = replace(SETTINGS.forest, trees=TUNING_TREES)
    training_df = _training_rows(spark, data_dir)
    return evaluation.cross_validate_depths(
        training_df, TUNING_DEPTHS, forest_params, TUNING_FOLDS
    )


def measure_split_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how bins fine enough to isolate cities and districts affect a smaller forest."""
    forest_params = replace(SETTINGS.forest, trees=TUNING_TREES)
    training_df = _training_rows(spark, data_dir)
    return evaluation.compare_resolutions(training_df, SPLIT_RESOLUTIONS, forest_params)


def backtest_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Train on listings posted before `cutoff` and evaluate the model on each later month."""
    deduped_df = best_row_per_id(
        apply_quality_gate(read_table(spark, data_dir, SILVER))
    )
    dated_df = features.with_rooms_total(
        deduped_df.filter("area > 0 AND posted_date IS NOT NULL")
    )
    listings_df = materialize(dated_df.select(*features.LISTING_COLUMNS, "posted_date"))
    return evaluation.backtest(listings_df, cutoff, SETTINGS.forest)


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each version's stored predictions, upsert into the registry, and return its rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, PREDICTIONS, REGISTRY)
    evaluated_df = modelling.register_stored_versions(warehouse, SETTINGS)
    is_evaluated = F.col("model_version").isin(evaluated_df.select("model_version"))
    metrics = F.when(is_evaluated, F.from_json("metrics", records.TEST_METRICS_SCHEMA))
    return (
        warehouse.registry.read()
        .withColumn("metrics", metrics)
        .select(
            "model_version",
            "model_name",
            "model_type",
            "is_active",
            "training_date",
            "created_at",
            "updated_at",
            "metrics.*",
        )
    )


def replace_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a baseline (area * district price per sqm) and return predictions for all versions."""
    warehouse = create_scratch_warehouse(spark, data_dir, FEATURES, PREDICTIONS)
    modelling.store_baseline(warehouse, SETTINGS)
    return warehouse.predictions.read().select(
        *PREDICTIONS.key,
        "model_type",
        "predicted_price",
        "actual_price",
        "prediction_error",
        "prediction_error_pct",
        "predicted_at",
    )


def prediction_accuracy_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction error metrics by model version and city."""
    predictions_df = read_table(spark, data_dir, PREDICTIONS)
    return predictions.accuracy_by_city(
        predictions_df, read_table(spark, data_dir, FEATURES)
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of model versions on the listings common to both test sets."""
    return predictions.head_to_head(read_table(spark, data_dir, PREDICTIONS))


def underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings per city priced furthest below the model's prediction.

    These may be real bargains or data entry errors.
    """
    tables = [
        read_table(spark, data_dir, schema)
        for schema in (PREDICTIONS, FEATURES, ALERTS)
    ]
    return predictions.find_underpriced_listings(
        *tables, SETTINGS.model_version, BARGAINS_PER_CITY
    )


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_training_rows(read_table(spark, data_dir, FEATURES))
