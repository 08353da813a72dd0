"""Tests for the Gold quality gate, features, market metrics, trends and approximate aggregates."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from listinglake.operators import bronze, gold, market, trends
from listinglake.queries import ingestion
from listinglake.warehouse.schemas import SILVER
from tests.support import make_df, collect_sorted_rows, run_sql, make_silver_row


def silver(spark, *rows):
    return make_df(spark, SILVER.ddl, list(rows))


def assert_within_rank_error(sorted_prices, estimates, probabilities, relative_error):
    n = len(sorted_prices)
    for estimate, q in zip(estimates, probabilities, strict=True):
        assert sorted_prices[0] <= estimate <= sorted_prices[-1]
        assert bisect_left(sorted_prices, estimate) <= (q + relative_error) * n + 1
        assert bisect_right(sorted_prices, estimate) >= (q - relative_error) * n - 1


def test_price_on_quartile_boundary_gets_lower_category(spark):
    prices = {"a": 1.8e9, "b": 2.5e9, "c": 3.2e9, "d": 5.5e9, "e": 1.5e10}
    features_df = gold.listing_features(
        silver(spark, *(make_silver_row(*item) for item in prices.items()))
    )
    assert collect_sorted_rows(
        features_df, "id", "price_category", "is_high_value"
    ) == [
        ("a", "Budget", False),
        ("b", "Budget", False),
        ("c", "Standard", False),
        ("d", "Premium", False),
        ("e", "Luxury", True),
    ]


def test_quartiles_include_all_versions_and_use_defaults_without_valid_rows(spark):
    versions_df = silver(
        spark, *(make_silver_row("a", price) for price in (1.0, 2.0, 3.0, 4.0))
    )
    assert collect_sorted_rows(gold.price_quartiles(versions_df)) == [
        (4, 1.75, 2.5, 3.25)
    ]
    invalid_df = silver(
        spark, make_silver_row("a", 0.0), make_silver_row("b", data_quality_score=0.4)
    )
    assert collect_sorted_rows(gold.price_quartiles(invalid_df)) == [(0, 1e9, 3e9, 7e9)]
    assert collect_sorted_rows(gold.estimate_price_quartiles(invalid_df, 0.01)) == [
        (0, 1e9, 3e9, 7e9)
    ]


def test_deduplication_after_quality_gate_breaks_ties_with_nulls_last(spark):
    silver_df = silver(
        spark,
        make_silver_row("a", None),
        make_silver_row("a", 5.0, data_quality_score=0.6),
        make_silver_row("b", 1.0),
        make_silver_row("b", 2.0, property_type="Nhà"),
    )
    deduplicated_df = gold.best_row_per_id(gold.apply_quality_gate(silver_df))
    assert collect_sorted_rows(deduplicated_df, "id", "price") == [
        ("a", 5.0),
        ("b", 2.0),
    ]


def test_market_analytics_averages_ratios_and_includes_zero_areas(spark):
    silver_df = silver(
        spark,
        make_silver_row("a", 100.0, area=10.0, city="Unknown"),
        make_silver_row("b", 100.0, area=50.0),
        make_silver_row("c", 400.0, area=0.0),
        make_silver_row("d", 600.0),
    )
    expected_metrics = (300.0, 250.0, 100.0, 600.0, 6.0, 4, 20.0, None)
    assert collect_sorted_rows(market.market_analytics(silver_df)) == [
        ("Unknown",) * 3 + expected_metrics
    ]


def test_trend_changes_do_not_forward_fill_missing_months(spark):
    price_by_date = {
        date(2024, 3, 1): 50.0,
        date(2025, 1, 1): 100.0,
        date(2025, 3, 1): 200.0,
    }
    silver_df = silver(
        spark,
        *(
            make_silver_row("a", price, posted_date=day)
            for day, price in price_by_date.items()
        ),
    )
    march_df = trends.trend_changes(trends.price_trends(silver_df)).filter(
        "year_month = '2025-03'"
    )
    assert collect_sorted_rows(
        march_df, "month_ratio", "year_ratio", "avg_price_3m"
    ) == [(None, 4.0, 150.0)]


def test_adjusted_index_is_unaffected_by_district_mix_shift(spark):
    listing_counts = {(1, "cheap"): 3, (1, "dear"): 1, (2, "cheap"): 1, (2, "dear"): 3}
    prices = {"cheap": 100.0, "dear": 400.0}
    rows = [
        make_silver_row(
            "a",
            prices[district],
            area=1.0,
            district=district,
            posted_date=date(2025, month, 1),
        )
        for (month, district), count in listing_counts.items()
        for _ in range(count)
    ]
    january, february = (
        trends.mix_adjusted_index(silver(spark, *rows)).sort("year_month").collect()
    )
    assert february.raw_index / january.raw_index == pytest.approx(2)
    assert [january.adjusted_index, february.adjusted_index] == pytest.approx(
        [100, 100]
    )


def test_approx_quartiles_stay_within_rank_error_at_high_cardinality(spark):
    row_count = 300_000
    prices_df = spark.range(row_count, numPartitions=16).selectExpr(
        f"double(1 + id * 7919 % {row_count}) AS price", "1D AS data_quality_score"
    )
    actual_count, *estimates = gold.estimate_price_quartiles(prices_df, 0.001).first()
    assert actual_count == row_count
    assert_within_rank_error(
        range(1, row_count + 1), estimates, (0.25, 0.5, 0.75), 0.001
    )


@pytest.mark.parametrize("export", ["sample_dir", "awkward_dir"])
def test_approx_id_counts_are_within_tolerance_and_row_counts_are_exact(
    spark, request, export
):
    data_dir = request.getfixturevalue(export)
    sql = "SELECT ingested_at::DATE AS day, id FROM bronze_listings"
    bronze_rows = run_sql(sql, data_dir).to_pylist()
    daily_counts = ingestion.approx_unique_ids(spark, data_dir).collect()
    assert {day.ingested_on for day in daily_counts} == {
        row["day"] for row in bronze_rows
    }
    for day in daily_counts:
        daily_ids = [row["id"] for row in bronze_rows if row["day"] == day.ingested_on]
        cumulative_ids = [
            row["id"] for row in bronze_rows if row["day"] <= day.ingested_on
        ]
        assert (day.record_count, day.records_to_date) == (
            len(daily_ids),
            len(cumulative_ids),
        )
        for estimate, ids in [
            (day.unique_ids, daily_ids),
            (day.unique_ids_to_date, cumulative_ids),
        ]:
            assert estimate == pytest.approx(len(set(ids) - {None}), rel=0.05, abs=2)


def test_approx_id_counts_ignore_duplicates_and_row_order(spark):
    bronze_df = spark.range(200_000, numPartitions=1).selectExpr(
        "string(id) AS id",
        "make_timestamp_ntz(2025, 1, 1 + id % 2, 0, 0, 0) AS ingested_at",
    )
    shuffled_df = (
        bronze_df.union(bronze_df)
        .repartition(7)
        .sortWithinPartitions("id", ascending=False)
    )
    columns = ("ingested_on", "unique_ids", "unique_ids_to_date")
    estimates = collect_sorted_rows(
        bronze.estimate_daily_unique_ids(bronze_df), *columns
    )
    assert (
        collect_sorted_rows(bronze.estimate_daily_unique_ids(shuffled_df), *columns)
        == estimates
    )
    assert estimates[1][1:] == pytest.approx((100_000, 200_000), rel=0.05)
