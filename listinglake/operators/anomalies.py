"""Per-city z-score outlier detection on listing price and price per square metre."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.dates import timestamp_literal
from listinglake.functions.measures import alert_description, severity, z_score
from listinglake.operators.gold import fill_unknown
from listinglake.operators.market import DISTRICT_KEY
from listinglake.scale.joins import Lookup, lookup_join
from listinglake.scale.ranking import running_total

Z_THRESHOLD = 3.0
MIN_CITY_ROWS = 5
MAX_CLIPPING_PASSES = 10

ALERT_KEY = ("property_id", "anomaly_type")


@dataclass(frozen=True)
class Detector:
    """An outlier check: the feature column to score, its alert type and its display label."""

    measure: str
    anomaly_type: str
    label: str


PRICE = Detector("price", "PRICE_OUTLIER", "Price")
PRICE_PER_SQM = Detector("price_per_sqm", "PRICE_PER_SQM_OUTLIER", "Price per sqm")
DETECTORS = (PRICE, PRICE_PER_SQM)


def compute_city_baselines(
    features: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_rows: int = MIN_CITY_ROWS,
) -> DataFrame:
    """Compute count, mean and sample stddev per city and measure with at least `min_rows` rows."""
    return (
        _unpivot_measures(features, detectors)
        .groupBy("city", "measure")
        .agg(F.count("*").alias("listing_count"), *_mean_and_stddev())
        .filter(f"listing_count >= {min_rows}")
    )


def with_alert_limits(
    baselines: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Add the lower and upper limits outside which a listing raises an alert."""
    return baselines.selectExpr(
        "*",
        f"mean_value - {threshold} * std_value AS lower_limit",
        f"mean_value + {threshold} * std_value AS upper_limit",
    )


def baseline_lookup(
    features: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> Lookup:
    """Snapshot the city baselines as a lookup table for joining to listings."""
    return Lookup(
        compute_city_baselines(features, detectors).drop("listing_count"),
        ["city", "measure"],
    )


def attach_city_baseline(
    listings: DataFrame, baselines: Lookup, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return one row per listing and measure that has a baseline, with its `anomaly_score`.

    Uses a join to avoid skew: a window partitioned by city would put a large city in one task.
    """
    score = z_score(F.col("value"), F.col("mean_value"), F.col("std_value"))
    joined = baselines.attach(_unpivot_measures(listings, detectors))
    return joined.withColumn("anomaly_score", score).withColumnRenamed(
        "id", "property_id"
    )


def build_outlier_alerts(
    scored: DataFrame, threshold: float = Z_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Build alert records from the rows that score above `threshold`."""
    score = F.col("anomaly_score")
    return scored.filter(score > threshold).select(
        *ALERT_KEY,
        *keep,
        score,
        F.expr("mean_value AS expected_value"),
        F.expr("value AS actual_value"),
        alert_description(F.col("label"), score).alias("description"),
        severity(score).alias("severity"),
    )


def suppress_known_alerts(candidates: DataFrame, alerts: DataFrame) -> DataFrame:
    """Drop candidates whose listing already has an alert of that type, resolved or not."""
    return candidates.join(
        alerts.select(*ALERT_KEY).distinct(), list(ALERT_KEY), "left_anti"
    )


def detect_new_outliers(
    features: DataFrame,
    alerts: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return new alerts for all `detectors`, sharing scans between them.

    Each listing is included in the baseline it is scored against.
    """
    scored = attach_city_baseline(
        features, baseline_lookup(features, detectors), detectors
    )
    return suppress_known_alerts(build_outlier_alerts(scored, threshold), alerts)


def recheck_alerts(
    alerts: DataFrame,
    features: DataFrame,
    run_ts: datetime,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Add `current_score` to every alert and resolve open alerts now within `threshold`."""
    alerted_ids = alerts.selectExpr("property_id AS id").distinct()
    listings = features.join(alerted_ids, "id", "left_semi")
    scores = attach_city_baseline(listings, baseline_lookup(features)).selectExpr(
        *ALERT_KEY, "anomaly_score AS current_score"
    )
    is_stale = F.expr(f"NOT is_resolved AND current_score <= {threshold}")
    return lookup_join(alerts, scores, ALERT_KEY, "left").withColumns(
        {
            "is_resolved": F.when(is_stale, True).otherwise(F.col("is_resolved")),
            "resolved_at": F.when(is_stale, timestamp_literal(run_ts)).otherwise(
                F.col("resolved_at")
            ),
        }
    )


def filter_open_alerts(alerts: DataFrame) -> DataFrame:
    """Return unresolved alerts. A null `is_resolved` counts as neither open nor resolved."""
    return alerts.filter("is_resolved = false")


def anomaly_summary(alerts: DataFrame, *extra: Column) -> DataFrame:
    """Summarize open alerts by type and severity: count, mean score and `extra` aggregates."""
    return (
        filter_open_alerts(alerts)
        .groupBy("anomaly_type", "severity")
        .agg(
            F.count("*").alias("alert_count"),
            *extra,
            F.avg("anomaly_score").alias("avg_score"),
        )
    )


def order_summary(summary: DataFrame) -> DataFrame:
    """Add `sort_position` by alert type, then severity label. Assumes a small summary."""
    position = F.row_number().over(Window.orderBy("anomaly_type", "severity"))
    return summary.withColumn("sort_position", position)


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Rank alerts by severity label descending, then newest first. Ties share a rank.

    All alerts from a run share a timestamp, so tie groups are very large. Ranks are computed
    from the group counts and joined back.
    """
    keys = ["severity", "detected_at"]
    tie_groups = running_total(
        alerts.groupBy(*keys).count(), [], list(map(F.desc, keys)), "count"
    )
    ranks = tie_groups.selectExpr(*keys, "preceding + 1 AS sort_position")
    return lookup_join(alerts, ranks, keys).select(*alerts.columns, "sort_position")


def alert_rates(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count total listings and listings with open alerts per city and district."""
    has_every_type = " AND ".join(
        f"bool_or(anomaly_type = '{d.anomaly_type}')" for d in DETECTORS
    )
    flags = (
        filter_open_alerts(alerts)
        .groupBy(F.col("property_id").alias("id"))
        .agg(
            F.expr("bool_or(severity = 'HIGH') AS is_high"),
            F.expr(f"{has_every_type} AS both"),
        )
    )
    return (
        fill_unknown(features, DISTRICT_KEY)
        .join(flags, "id", "left")
        .groupBy(*DISTRICT_KEY)
        .agg(
            F.expr("count(*) AS listing_count"),
            F.expr("count(is_high) AS flagged_listings"),
            F.expr("count_if(is_high) AS high_listings"),
            F.expr("count_if(`both`) AS both_type_listings"),
            F.expr("count(is_high) / count(*) AS flagged_share"),
        )
    )


def clipped_baselines(
    features: DataFrame,
    detector: Detector = PRICE_PER_SQM,
    threshold: float = Z_THRESHOLD,
    max_passes: int = MAX_CLIPPING_PASSES,
) -> DataFrame:
    """Compute city baselines by iterative sigma clipping, until convergence or `max_passes`.

    The retained values always form an interval, so a city's state is one row of statistics. Its
    min and max show whether another pass would remove anything, so converged cities skip all
    later passes.
    """
    values = _unpivot_measures(features, [detector]).select("city", "value")
    aggs = [
        F.expr("count(*) AS kept_count"),
        *_mean_and_stddev(),
        F.expr("min(value) AS min_kept"),
        F.expr("max(value) AS max_kept"),
    ]

    def is_outlier(column: str) -> Column:
        score = z_score(F.col(column), F.col("mean_value"), F.col("std_value"))
        return F.coalesce(score > threshold, F.lit(False))

    should_clip = (is_outlier("min_kept") | is_outlier("max_kept")) & (
        F.col("rounds") < max_passes
    )
    is_retained = (
        should_clip
        & F.expr("value BETWEEN min_kept AND max_kept")
        & ~is_outlier("value")
    )

    stats = (
        values.groupBy("city")
        .agg(*aggs)
        .filter(f"kept_count >= {MIN_CITY_ROWS}")
        .selectExpr("*", "kept_count AS total_count", "0 AS rounds")
    )
    results = []
    for _ in range(max_passes + 1):
        state = Lookup(stats, ["city"])
        results.append(state.rows.filter(~should_clip))
        if state.count == 0:
            break
        inliers = state.attach(values).filter(is_retained)
        stats = inliers.groupBy(
            "city", "total_count", F.expr("rounds + 1 AS rounds")
        ).agg(*aggs)
    return reduce(DataFrame.unionByName, results).select(
        "city",
        "total_count",
        "kept_count",
        "rounds",
        "mean_value",
        "std_value",
        "max_kept",
    )


def _unpivot_measures(listings: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Unpivot to one `value` row per listing and detector, dropping null cities and values."""
    rows = ", ".join(
        f"'{d.measure}', '{d.anomaly_type}', '{d.label}', {d.measure}"
        for d in detectors
    )
    unpivot = (
        f"stack({len(detectors)}, {rows}) AS (measure, anomaly_type, label, value)"
    )
    return (
        listings.filter("city IS NOT NULL")
        .selectExpr("*", unpivot)
        .filter("value IS NOT NULL")
    )


def _mean_and_stddev() -> list[Column]:
    """Return the mean and sample standard deviation aggregates.

    Constant groups get a stddev of exactly 0, since rounding error would raise false alerts.
    """
    all_equal = "min(value) = max(value)"
    return [
        F.expr(f"if({all_equal}, min(value), avg(value)) AS mean_value"),
        F.expr(f"if({all_equal}, 0, stddev_samp(value)) AS std_value"),
    ]
