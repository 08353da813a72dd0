"""Tests for outlier detection, alert resolution and sigma clipping."""

import statistics

import pytest

from listinglake.operators import anomalies
from listinglake.plans.maintenance import resolve_stale_alerts
from listinglake.plans.modelling import append_alerts
from listinglake.queries.common import SETTINGS
from listinglake.warehouse.schemas import ALERTS
from tests.support import EARLIER, NOW, make_df, collect_sorted_rows


def make_listings_df(spark, prices_by_city: dict):
    rows = [
        (f"{city}-{n}", city, price, price)
        for city, prices in prices_by_city.items()
        for n, price in enumerate(prices)
    ]
    return make_df(
        spark, "id string, city string, price double, price_per_sqm double", rows
    )


def make_prices_with_outlier(size: int) -> list[float]:
    return [9e9] + [1e9] * (size - 1)


def test_city_requires_11_listings_for_alert_and_18_for_high_severity(spark):
    prices_by_city = {
        str(size): make_prices_with_outlier(size) for size in (10, 11, 17, 18)
    }
    features_df = make_listings_df(
        spark, prices_by_city | {None: make_prices_with_outlier(30)}
    )
    alerts_df = anomalies.detect_new_outliers(
        features_df, make_df(spark, ALERTS.ddl, []), [anomalies.PRICE]
    )
    expected = [("11-0", "MEDIUM"), ("17-0", "MEDIUM"), ("18-0", "HIGH")]
    assert collect_sorted_rows(alerts_df, "property_id", "severity") == expected


def test_lower_threshold_produces_low_severity_alerts_of_both_types(spark):
    features_df = make_listings_df(spark, {"A": make_prices_with_outlier(10)})
    alerts_df = anomalies.detect_new_outliers(
        features_df, make_df(spark, ALERTS.ddl, []), threshold=2
    )
    expected = [("PRICE_OUTLIER", "LOW"), ("PRICE_PER_SQM_OUTLIER", "LOW")]
    assert collect_sorted_rows(alerts_df, "anomaly_type", "severity") == expected


def test_identical_prices_have_zero_stddev_regardless_of_partitioning(spark):
    price = 4099999999.9999995
    features_df = make_listings_df(
        spark, {"A": [price] * 53, "too small": [1.0] * 4}
    ).repartition(7)
    baselines_df = anomalies.compute_city_baselines(features_df, [anomalies.PRICE])
    assert collect_sorted_rows(baselines_df) == [("A", "price", 53, price, 0.0)]


def test_alert_is_raised_once_resolved_on_correction_and_not_raised_again(
    spark, warehouse
):
    with_outlier_df = make_listings_df(spark, {"A": make_prices_with_outlier(20)})
    warehouse.features.replace(with_outlier_df)
    assert [append_alerts(warehouse, SETTINGS) for _ in range(2)] == [2, 0]
    resolve_stale_alerts(warehouse, EARLIER)
    assert (
        collect_sorted_rows(warehouse.alerts.read(), "is_resolved", "resolved_at")
        == [(False, None)] * 2
    )

    warehouse.features.replace(make_listings_df(spark, {"A": [1e9, 2e9] * 10}))
    for run_ts in (EARLIER, NOW):
        resolve_stale_alerts(warehouse, run_ts)
        stored_alerts = collect_sorted_rows(
            warehouse.alerts.read(), "is_resolved", "resolved_at"
        )
        assert stored_alerts == [(True, EARLIER)] * 2

    warehouse.features.replace(with_outlier_df)
    assert append_alerts(warehouse, SETTINGS) == 0


def reference_sigma_clip(values: list[float]) -> tuple:
    inliers, iterations = values, 0
    while iterations < 10:
        mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
        remaining = [x for x in inliers if abs(x - mean) <= 3 * stddev]
        if len(remaining) == len(inliers):
            break
        inliers, iterations = remaining, iterations + 1
    return (
        len(values),
        len(inliers),
        iterations,
        statistics.mean(inliers),
        statistics.stdev(inliers),
        max(inliers),
    )


def test_sigma_clipping_matches_python_reference(spark):
    prices_by_city = {
        "never settles": [1.0, 2.0] * 20 + [10.0**power for power in range(2, 15)],
        "both ends": [1000.0, 1001.0] * 30 + [1.0, 990.0, 1030.0, 1e6],
        "becomes flat": make_prices_with_outlier(20),
        "calm": [1.0, 2.0, 3.0, 4.0, 5.0],
    }
    baselines = anomalies.clipped_baselines(
        make_listings_df(spark, prices_by_city)
    ).collect()
    expected = {
        city: pytest.approx(reference_sigma_clip(prices))
        for city, prices in prices_by_city.items()
    }
    assert {row.city: tuple(row[1:]) for row in baselines} == expected
    assert reference_sigma_clip(prices_by_city["never settles"])[2] == 10
