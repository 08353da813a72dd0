"""Tests for updates, price history, relistings, comparables and validation, using synthetic data."""

import json
import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from listinglake.operators import comparables
from listinglake.operators.comparables import value_by_comparables
from listinglake.operators.history import price_history, time_to_first_cut
from listinglake.operators.relistings import (
    market_without_relistings,
    find_relisted_properties,
)
from listinglake.operators.trends import price_trends, trend_changes
from listinglake.plans import maintenance, validation
from listinglake.queries.common import SETTINGS
from listinglake.sources.exports import create_scratch_warehouse
from listinglake.warehouse.schemas import BRONZE, SILVER, WAREHOUSE_TABLES
from tests.support import (
    EARLIER,
    NOW,
    make_df,
    make_listing_json,
    collect_sorted_rows,
    make_silver_row,
)


def message(listing_id, price: str, offset: int, day: int) -> tuple:
    return (
        listing_id,
        make_listing_json(listing_id, price),
        EARLIER + timedelta(day),
        "s",
        0,
        offset,
    )


def make_geolocated_row(
    listing_id: str, latitude: float, longitude: float, price: float = 1e9
) -> dict:
    coordinates = {"latitude": latitude, "longitude": longitude}
    return make_silver_row(
        listing_id, price, property_type="Nhà", area=50.0, **coordinates
    )


def test_price_history_adds_step_for_reverted_price_and_ignores_replays(large_spark):
    prices = ["3 tỷ", "3 tỷ", "Thỏa thuận", "2 tỷ", "3000 triệu", "1 tỷ"]
    bronze_rows = [message("a", price, day, day) for day, price in enumerate(prices)]
    bronze_rows += [
        message("a", "3 tỷ", 0, 30),
        bronze_rows[3],
        message("unknown", "1 tỷ", 9, 0),
    ]
    history_df = price_history(make_df(large_spark, BRONZE.ddl, bronze_rows))
    columns = ("step_number", "price", "message_count", "previous_price", "cuts_so_far")
    assert collect_sorted_rows(history_df, *columns) == [
        (1, 3e9, 2, None, 0),
        (2, 2e9, 1, 3e9, 1),
        (3, 3e9, 1, 2e9, 1),
        (4, 1e9, 1, 3e9, 2),
    ]


def test_time_to_first_cut_ends_at_first_price_drop_and_is_undefined_without_one(spark):
    prices_by_id = {
        "a": [4, 4, 3, 1],
        "b": [2, 4, 4, 4, 2],
        "c": [1, 2],
        "d": [5],
        "unknown": [2, 1],
    }
    bronze_rows = [
        message(listing_id, f"{price} tỷ", day, day)
        for listing_id, prices in prices_by_id.items()
        for day, price in enumerate(prices)
    ]
    replayed = message("a", "4 tỷ", 0, 30)
    first_cut_df = time_to_first_cut(
        make_df(spark, BRONZE.ddl, [*bronze_rows, replayed])
    )
    assert collect_sorted_rows(first_cut_df) == [
        ("Sông Mây", "Nhà", 4, 2, 0.5, 37.5, 72)
    ]


def test_deduplicates_versions_and_relistings_but_not_listings_without_address(spark):
    prices = [("a", 9e9), ("a", 9e9), ("b", 8e9), ("unknown", 9e9)]
    same_property = [
        make_geolocated_row(listing_id, 0, 0, price) | {"location": "Đê Sen"}
        for listing_id, price in prices
    ]
    no_address = [make_geolocated_row("unknown", 0, 0, price) for price in (1e9, 2e9)]
    other_city = make_geolocated_row("c", 0, 0, 9e9) | {
        "location": "ĐÊ  SEN",
        "city": "X",
    }
    silver_df = make_df(spark, SILVER.ddl, [*same_property, *no_address, other_city])
    columns = (
        "city",
        "total_listings",
        "property_count",
        "median_property_price",
        "median_bias",
    )
    metrics = collect_sorted_rows(market_without_relistings(silver_df), *columns)
    assert metrics == [("Unknown", 6, 3, 2e9, 4.25), ("X", 1, 0, None, None)]


def test_latest_valid_update_replaces_listing_idempotently(spark, warehouse):
    existing_rows = [
        make_silver_row("a", posted_date=date(2025, 1, day)) for day in (9, 2)
    ] + [make_silver_row("b")]
    update_rows = [
        message("a", "4 tỷ", 1, 1),
        message("a", "5 tỷ", 2, 2),
        message("a", "0 tỷ", 3, 3),
    ]
    replayed_rows = [message("b", "7 tỷ", 0, -1), message("b", "7 tỷ", 0, 5)]
    warehouse.silver.append(make_df(spark, SILVER.ddl, existing_rows))
    warehouse.bronze.append(make_df(spark, BRONZE.ddl, update_rows + replayed_rows))

    updates_df = maintenance.apply_listing_updates(warehouse, SETTINGS)
    assert collect_sorted_rows(updates_df, "id", "posted_date", "rows_replaced") == [
        ("a", date(2025, 1, 2), 2)
    ]
    for table in (warehouse.silver, warehouse.features):
        assert collect_sorted_rows(table.read(), "id", "price") == [
            ("a", 5e9),
            ("b", 1e9),
        ]
    generation = warehouse.silver.generation
    assert maintenance.apply_listing_updates(warehouse, SETTINGS).isEmpty()
    assert warehouse.silver.generation == generation


def test_address_matching_ignores_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    addresses = {
        "a": "Đê Sen",
        "b": " ĐE\u0302\xa0\tsen\n",
        "c": "De Sen",
        "unknown": "Đê Sen",
    }
    listings = [
        make_geolocated_row(listing_id, 0, 0) | {"location": address}
        for listing_id, address in addresses.items()
    ]
    relisted_df = find_relisted_properties(
        make_df(spark, SILVER.ddl, listings + listings[:1])
    )
    actual = collect_sorted_rows(relisted_df, "id", "first_id", "id_count", "row_count")
    assert actual == [("a", "a", 2, 3), ("b", "a", 2, 3)]


def test_comparables_avoid_self_join_explosion_on_identical_coordinates(spark):
    listings_df = spark.range(100_000, 150_000).selectExpr(
        "string(id) AS id", "1D AS price", "1D AS area", "'Nhà' AS property_type"
    )
    valuations_df = value_by_comparables(
        listings_df.selectExpr("*", "10D AS latitude", "106D AS longitude")
    )
    counts_df = valuations_df.groupBy(
        "nearest_id", "comparable_count", "farthest_m"
    ).count()
    assert collect_sorted_rows(counts_df) == [
        ("100000", 5, 0, 49_999),
        ("100001", 5, 0, 1),
    ]


def test_comparables_skip_small_search_radii_for_sparse_listings(spark, monkeypatch):
    radii = []
    original_search = comparables._pairs_in_reach
    monkeypatch.setattr(
        comparables,
        "_pairs_in_reach",
        lambda *args: radii.append(args[2]) or original_search(*args),
    )
    sparse_listings = [
        make_geolocated_row(f"id{n}", 10 + n / 400, 106.0, 1e9) for n in range(20)
    ]
    valuations_df = value_by_comparables(make_df(spark, SILVER.ddl, sparse_listings))
    assert collect_sorted_rows(valuations_df, "comparable_count") == [(5,)] * 20
    assert radii == [2000]


def test_quarantines_each_failing_row_once_per_rule(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir, *WAREHOUSE_TABLES)
    results = validation.validate(warehouse, NOW)
    quarantine_df = warehouse.table(validation.QUARANTINE).read()
    failure_counts = {result.rule_name: result.failed_rows for result in results}
    assert dict(quarantine_df.groupBy("rule_name").count().collect()) == failure_counts
    duplicates = collect_sorted_rows(
        quarantine_df.filter("rule_name = 'registry_version'"), "failing_row"
    )
    assert [json.loads(row_json)["model_id"] for (row_json,) in duplicates] == [
        "model1",
        "model2",
    ]


def test_trends_support_dates_after_year_9999(spark):
    posted_dates = F.expr("explode(array(DATE'9999-12-31', DATE'+10000-01-01'))")
    silver_df = make_df(spark, SILVER.ddl, [make_silver_row("a")]).withColumn(
        "posted_date", posted_dates
    )
    changes_df = trend_changes(price_trends(silver_df))
    assert collect_sorted_rows(changes_df, "year_month", "month_ratio") == [
        ("+10000-01", 1),
        ("9999-12", None),
    ]
