"""Tests for the location, drift and consumer lag reports, using synthetic data."""

import unicodedata

import pytest

from listinglake.ml.drift import MONITORED_COLUMNS, input_drift
from listinglake.operators.bronze import partition_lag
from listinglake.operators.places import (
    find_coordinate_outliers,
    find_spelling_variants,
)
from listinglake.warehouse.schemas import TOPIC
from tests.support import EARLIER, NOW, make_df, collect_sorted_rows


def test_spelling_variants_map_to_most_common_form_and_are_accent_sensitive(spark):
    decomposed = unicodedata.normalize("NFD", "Sông Mây")
    variants = [
        "TP. Sông Mây",
        "SÔNG MÂY",
        "Sông Mây\xa0",
        decomposed,
        "5 A - B - Sông Mây.",
    ]
    cities = ["Sông Mây", *variants, "Song May", "Núi Gió", "", " ", None]
    variants_df = find_spelling_variants(
        make_df(spark, "city string", [(city,) for city in cities])
    )
    assert set(collect_sorted_rows(variants_df)) == {
        (variant, "Sông Mây", 1) for variant in variants
    }


def test_detects_coordinate_outliers_and_flags_swapped_coordinates(spark):
    inliers = [(f"near{n}", "A", 10 + n / 100, 106.0) for n in range(7)]
    anomalies = [
        ("north", "A", 12.04, 106.0),
        ("swapped", "A", 106.0, 10.0),
        ("nowhere", None, 0.0, 0.0),
    ]
    features_df = make_df(
        spark,
        "id string, city string, latitude double, longitude double",
        inliers + anomalies,
    )
    north, swapped = find_coordinate_outliers(features_df).sort("id").collect()
    assert (north.id, north.looks_swapped, swapped.looks_swapped) == (
        "north",
        False,
        True,
    )
    assert north.distance_km == pytest.approx(222.4, abs=0.1)


def test_detects_drift_only_in_shifted_feature(spark):
    training_df = spark.range(1000).selectExpr(
        *(f"id AS {name}" for name in MONITORED_COLUMNS)
    )
    recent_df = training_df.withColumn("area", training_df["area"] + 500)
    psi_by_feature = dict(
        collect_sorted_rows(
            input_drift(training_df, recent_df), "input_name", "stability_index"
        )
    )
    assert psi_by_feature.pop("area") > 0.25
    assert set(psi_by_feature.values()) == {0}


def test_lag_counts_unconsumed_messages_and_offsets_lost_to_retention(spark):
    bronze_df = make_df(
        spark, "kafka_partition int, kafka_offset bigint", [(0, 11), (1, 4)]
    )
    messages = [
        (10 + n, partition, None, ts)
        for partition in range(3)
        for n, ts in enumerate((EARLIER, NOW))
    ]
    assert collect_sorted_rows(
        partition_lag(bronze_df, make_df(spark, TOPIC.ddl, messages))
    ) == [
        (0, 11, 11, 0, None, 0),
        (1, 4, 11, 2, EARLIER, 5),
        (2, None, 11, 2, EARLIER, 0),
    ]
