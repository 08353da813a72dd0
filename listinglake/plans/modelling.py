"""Steps downstream of Gold: train and register the price model, and detect anomalies."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.ml import evaluation, features, predictions, records
from listinglake.ml.forest import PriceModel, TrainingSet, train_price_model
from listinglake.operators import anomalies
from listinglake.plans.settings import RunSettings, StepReport, log, profile, report
from listinglake.scale.checkpoints import materialize
from listinglake.scale.parallelism import run_concurrently
from listinglake.warehouse import Warehouse
from listinglake.warehouse.schemas import ALERTS, IMPORTANCE, PREDICTIONS, RESULT_TABLES


@dataclass
class Trial:
    """A model fitted on the train split of `rows`. Predictions are computed lazily and cached."""

    rows: DataFrame
    model: PriceModel
    mean_train_price: float

    @cached_property
    def scored(self) -> DataFrame:
        """Predictions and errors for every listing in the train and test splits."""
        predictions_df = self.model.predict_prices(self.rows).selectExpr(
            "id", "split", "price AS actual_price", "predicted_price"
        )
        return evaluation.add_prediction_errors(materialize(predictions_df))

    @cached_property
    def metrics(self) -> DataFrame:
        return materialize(
            evaluation.regression_metrics(self.scored, self.mean_train_price)
        )


def train_on_split(listings: DataFrame, settings: RunSettings) -> Trial | None:
    """Fit the random forest on a train split of eligible listings; return None if too few exist."""
    df = _training_rows_if_sufficient(listings)
    if df is None:
        return None
    df = features.assign_train_test_split(df, seed=settings.forest.seed)
    training_set = TrainingSet.of(
        df.filter("split = 'train'"), features.PlaceCodes.fit(df)
    )
    return Trial(
        df, train_price_model(training_set, settings.forest), training_set.mean_price
    )


def save_full_model(listings: DataFrame, path: str, settings: RunSettings) -> bool:
    """Fit the random forest on all eligible listings and save it; return False if too few exist."""
    df = _training_rows_if_sufficient(listings)
    if df is None:
        return False
    train_price_model(TrainingSet.of(df), settings.forest).save(df.sparkSession, path)
    return True


def replace_predictions(
    warehouse: Warehouse, trial: Trial, settings: RunSettings
) -> None:
    """Overwrite this model version's predictions with the trial's test set predictions."""
    test_df = trial.scored.filter("split = 'test'")
    output_df = _with_model_metadata(
        test_df, records.MODEL_TYPE, features.MODEL_FEATURES
    )
    warehouse.predictions.replace_version(
        output_df, settings.model_version, settings.run_ts
    )


def replace_importance(
    warehouse: Warehouse, trial: Trial, settings: RunSettings
) -> None:
    """Overwrite this model version's feature importance ranking with the trial's."""
    ranking = records.rank_features(warehouse.spark, trial.model.feature_importance())
    output_df = ranking.withColumn("model_type", F.lit(records.MODEL_TYPE))
    warehouse.importance.replace_version(
        output_df, settings.model_version, settings.run_ts
    )


def register_trial(warehouse: Warehouse, trial: Trial, settings: RunSettings) -> None:
    """Upsert the trial's metrics into the registry. Parameters are stored for new versions only."""
    metrics = F.to_json(
        F.struct(*records.TRAINING_METRICS), {"ignoreNullFields": "false"}
    )
    entry = trial.metrics.select(
        F.lit(settings.model_version).alias("model_version"),
        metrics.alias("metrics"),
        F.lit(json.dumps(asdict(settings.forest))).alias("parameters"),
    )
    _register(warehouse, entry, settings)


def register_stored_versions(warehouse: Warehouse, settings: RunSettings) -> DataFrame:
    """Compute, register and return metrics for each model version's stored predictions."""
    versions = materialize(
        records.compute_version_metrics(warehouse.predictions.read())
    )
    _register(warehouse, versions, settings)
    return versions


def store_baseline(warehouse: Warehouse, settings: RunSettings) -> None:
    """Store the district-rate baseline predictions as a separate model version."""
    df = predictions.district_rate_predictions(warehouse.features.read())
    output_df = _with_model_metadata(
        df, predictions.BASELINE_TYPE, predictions.BASELINE_FEATURES
    )
    warehouse.predictions.replace_version(
        output_df, predictions.BASELINE_VERSION, settings.run_ts
    )


def retrain(warehouse: Warehouse, settings: RunSettings) -> StepReport:
    """Train once, then write the test predictions, feature importances and registry entry.

    If there are too few listings to train on, all three tables are left unchanged.
    """
    warehouse.create(*RESULT_TABLES)
    listings = warehouse.features.read()
    stats = profile(listings, training_stats=features.training_stats)
    trial = train_on_split(listings, settings)
    if trial is None:
        return report("model", {}, **stats)
    metrics = trial.metrics.first()
    writers = (replace_predictions, replace_importance, register_trial)
    write_tasks = [partial(writer, warehouse, trial, settings) for writer in writers]
    run_concurrently(warehouse.spark, *write_tasks)
    if settings.model_path:
        trial.model.save(warehouse.spark, settings.model_path)
    ranking = warehouse.importance.read().filter(
        F.col("model_version") == settings.model_version
    )
    top = dict(
        records.top_features(ranking)
        .select("feature_name", "importance_score")
        .collect()
    )
    written = {
        PREDICTIONS.name: metrics.test_samples,
        IMPORTANCE.name: len(features.MODEL_FEATURES),
    }
    return report("model", written, metrics=metrics, top_features=top, **stats)


def append_alerts(
    warehouse: Warehouse,
    settings: RunSettings,
    detectors: Sequence[anomalies.Detector] = anomalies.DETECTORS,
) -> int:
    """Append alerts for outliers with no existing alert of the same type; return the count."""
    alerts = warehouse.alerts
    outliers = anomalies.detect_new_outliers(
        warehouse.features.read(), alerts.read(), detectors, settings.z_threshold
    )
    appended = alerts.append(outliers, settings.run_ts)
    log.info("raised %d new alerts", appended)
    return appended


def detect_anomalies(warehouse: Warehouse, settings: RunSettings) -> StepReport:
    """Run both detectors and summarise the open alerts. The price model is not used."""
    appended = append_alerts(warehouse, settings)
    stats = profile(warehouse.alerts.read(), open_alerts=anomalies.anomaly_summary)
    return report("alerts", {ALERTS.name: appended}, **stats)


def _training_rows_if_sufficient(listings: DataFrame) -> DataFrame | None:
    df = features.select_training_rows(listings)
    if features.has_enough_training_rows(df):
        return df
    log.warning(
        "Fewer than %d trainable listings; not training", features.MIN_TRAINING_ROWS
    )
    return None


def _with_model_metadata(
    df: DataFrame, model_type: str, feature_cols: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {
            "model_type": F.lit(model_type),
            "features_used": F.lit(json.dumps(feature_cols)),
        }
    )


def _register(warehouse: Warehouse, versions: DataFrame, settings: RunSettings) -> None:
    registry = warehouse.registry
    registry.replace(records.register_model(registry.read(), versions, settings.run_ts))
