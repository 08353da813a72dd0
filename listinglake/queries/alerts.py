"""City baselines, outlier alerts and reports on the alert log."""

from pyspark.sql import DataFrame, SparkSession

from listinglake.operators import anomalies
from listinglake.plans import maintenance
from listinglake.plans.modelling import append_alerts
from listinglake.queries.common import RUN_TIME, SETTINGS
from listinglake.sources.exports import read_table, create_scratch_warehouse
from listinglake.warehouse import Warehouse
from listinglake.warehouse.schemas import ALERTS, FEATURES
from listinglake.warehouse.views import v_active_anomalies


def city_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean, standard deviation and alert limits for price and price per sqm."""
    baselines = anomalies.compute_city_baselines(read_table(spark, data_dir, FEATURES))
    return anomalies.with_alert_limits(baselines)


def clipped_city_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's price per sqm baseline, sigma-clipped to avoid outlier bias and masking."""
    return anomalies.clipped_baselines(read_table(spark, data_dir, FEATURES))


def all_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of both types that the next run would raise, without writing them."""
    features = read_table(spark, data_dir, FEATURES)
    return anomalies.detect_new_outliers(features, read_table(spark, data_dir, ALERTS))


def detect_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return alerts for each city's price outliers, skipping existing alerts."""
    return _run_detector(spark, data_dir, anomalies.PRICE)


def detect_price_per_sqm_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return alerts for each city's price per sqm outliers, skipping existing alerts."""
    return _run_detector(spark, data_dir, anomalies.PRICE_PER_SQM)


def resolve_stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alerts whose listing is no longer an outlier; return all alerts with current scores."""
    warehouse = create_scratch_warehouse(spark, data_dir, FEATURES, ALERTS)
    return maintenance.resolve_stale_alerts(warehouse, RUN_TIME).select(
        "alert_id", *anomalies.ALERT_KEY, "current_score", "is_resolved", "resolved_at"
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean score of open alerts by type and severity, with a sort position."""
    summary = anomalies.anomaly_summary(read_table(spark, data_dir, ALERTS))
    return anomalies.order_summary(summary)


def active_anomalies_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts from the reporting view, ranked by severity label, then newest first."""
    warehouse = create_scratch_warehouse(spark, data_dir, ALERTS)
    warehouse.register(ALERTS)
    return anomalies.rank_alerts(warehouse.read_named(v_active_anomalies))


def alert_rates_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of listings with an open alert per city and district."""
    features = read_table(spark, data_dir, FEATURES)
    return anomalies.alert_rates(features, read_table(spark, data_dir, ALERTS))


def new_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts appended to a scratch warehouse, without `alert_id` and `resolved_at`."""
    return warehouse.alerts.read_appended().drop("alert_id", "resolved_at")


def _run_detector(
    spark: SparkSession, data_dir: str, detector: anomalies.Detector
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, FEATURES, ALERTS)
    append_alerts(warehouse, SETTINGS, [detector])
    return new_alerts(warehouse)
