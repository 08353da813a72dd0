"""Model version metadata: feature importance rankings and model registry entries."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.functions.dates import timestamp_literal
from listinglake.ml.evaluation import error_metrics
from listinglake.warehouse.schemas import REGISTRY, conform_to_table

# Metadata identifying the price model in the result tables.
MODEL_NAME = "House Price Predictor"
MODEL_TYPE = "RandomForestRegressor"
MODEL_VERSION = "v1.0.0"

# Fields of a trained version's `metrics`, and the subset computable from stored predictions.
TRAINING_METRICS = (
    "train_r2",
    "test_r2",
    "test_mae",
    "test_rmse",
    "train_samples",
    "test_samples",
)
TEST_METRICS_SCHEMA = (
    "test_samples bigint, test_mae double, test_rmse double, test_r2 double"
)

TOP_FEATURES = 5


def rank_features(spark: SparkSession, importance: Mapping[str, float]) -> DataFrame:
    """Rank features by descending importance, starting at 1. Ties keep their input order."""
    ranked = sorted(importance.items(), key=lambda item: -item[1])
    rows = ", ".join(
        f"('{name}', {score!r}D, {n})" for n, (name, score) in enumerate(ranked, 1)
    )
    return spark.sql(f"VALUES {rows} AS ranking(feature_name, importance_score, rank)")


def top_features(importance: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Return the `k` most important features of a stored ranking, in rank order."""
    return importance.orderBy("rank").limit(k)


def compute_version_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each model version's `metrics` JSON from its stored test predictions."""
    metrics = F.to_json(F.struct(*error_metrics("test")), {"ignoreNullFields": "false"})
    return predictions.groupBy("model_version").agg(metrics.alias("metrics"))


def register_model(
    registry: DataFrame, versions: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert `versions` (model_version, metrics, optional parameters) and return the registry.

    Every row of an existing version gets the new metrics and is marked active. New versions are
    inserted.
    """
    updates = {
        "metrics": F.col("new_metrics"),
        "is_active": F.lit(True),
        "updated_at": timestamp_literal(run_ts),
    }
    has_update = F.col("new_metrics").isNotNull()
    new_metrics = versions.selectExpr("model_version", "metrics AS new_metrics")
    updated = registry.join(new_metrics, "model_version", "left").withColumns(
        {
            name: F.when(has_update, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    inserted = versions.join(registry, "model_version", "left_anti").withColumns(
        {"model_name": F.lit(MODEL_NAME), "model_type": F.lit(MODEL_TYPE)}
    )
    return conform_to_table(updated, REGISTRY).union(
        conform_to_table(inserted, REGISTRY, run_ts)
    )
