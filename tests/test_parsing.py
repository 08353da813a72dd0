"""Tests for free-text parsing and derived labels. All inputs are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from listinglake.functions import dates, measures, parsing
from listinglake.functions.payload import parse_payload
from listinglake.operators.silver import clean_listings
from tests.support import evaluate, make_df, make_listing_json

TEXT_CASES = {
    parsing.parse_price: {
        "2,5 tỷ": 2.5e9,
        "850 triệu": 8.5e8,
        "4,1 tỷ": 4099999999.9999995,
        "45 triệu/m²": 4.5e7,
        "1 tỷ 200 triệu": 1e9,
        "900 triệu - 1 tỷ": 9e11,
        "1.200 tỷ": 1.2e9,
        "0 tỷ": 0.0,
        "1.200,5 tỷ": None,
        "2 Tỷ": None,
        "2 ty\u0309": None,
        "Giá. 3 tỷ": None,
        "500 nghìn": None,
        "Thỏa thuận": None,
        "9" * 305 + " tỷ": None,
    },
    parsing.parse_area: {
        "75,5 m²": 75.5,
        "1.200 m²": 1.2,
        "5x20 m": 5.0,
        "khoảng\n80, rộng": 80.0,
        ",5": 0.5,
        "1.200,5 m²": None,
        "75,5.": None,
        "７５ m²": None,
        "": None,
    },
    parsing.parse_room_count: {
        "3 phòng": 3,
        "2-3": 2,
        "0": 0,
        "0000000000007": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "12345678901 hay 2": None,
        "nhiều": None,
    },
    parsing.parse_coordinate: {
        " 10.5 ": 10.5,
        "999": 999.0,
        "-1.5E2": -150.0,
        "10,5": None,
        "N/A": None,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "10d": None,
        "0x1p3": None,
    },
    parsing.city_from_address: {
        "A, B, Hà Nội ": "Hà Nội",
        "Hà Nội": "Hà Nội",
        "A,\tB\n": "\tB\n",
        "A, ": "",
        "A,": None,
        "": None,
    },
    parsing.clean_text: {"  a b ": "a b", " \ta\xa0 ": "\ta\xa0", " ": ""},
    parsing.parse_posted_date: {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-30": None,
        "2025-1-3": None,
        "2025-01-03 ": None,
        "2025-01-03\n": None,
        "0000-01-01": None,
    },
}

NUMBER_CASES = {
    measures.area_category: {
        0.0: "Small",
        50.0: "Medium",
        100.0: "Large",
        200.0: "Very Large",
        None: "Very Large",
    },
    measures.quality_bucket: {
        0.2: "Poor (0-0.4)",
        0.4: "Fair (0.4-0.6)",
        0.6: "Good (0.6-0.8)",
        0.8: "Excellent (0.8-1.0)",
    },
    measures.severity: {3.0: "LOW", 3.01: "MEDIUM", 4.0: "MEDIUM", 4.01: "HIGH"},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_parsers_return_expected_values(spark, function):
    cases = TEXT_CASES[function] | {None: None}
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


@pytest.mark.parametrize(
    "function", NUMBER_CASES, ids=lambda function: function.__name__
)
def test_labels_at_bucket_boundaries(spark, function):
    cases = NUMBER_CASES[function]
    assert evaluate(spark, function, list(cases), "double") == list(cases.values())


def test_property_type_uses_first_matching_rule(spark):
    links = [
        "/ban-nha-biet-thu",
        "/ban-dat/ban-can-ho",
        "ban-dat",
        "ban-biet-thu",
        "BAN-NHA",
        None,
    ]
    expected = ["Nhà", "Căn hộ", "Đất", "Biệt thự", "Khác", "Khác"]
    assert evaluate(spark, parsing.property_type, links) == expected


def test_quality_score_measures_completeness_not_validity(spark):
    cases = {
        make_listing_json("a"): 1.0,
        make_listing_json("a", price="abc"): 1.0,
        make_listing_json("a", **{"Diện tích": None}): 1.0,
        make_listing_json("a", price="Giá Thỏa thuận"): 0.8,
        make_listing_json("a", price=None): 0.8,
        '{"Diện tích": "", "Địa chỉ": "", "Số phòng ngủ": "", "Latitude": 1}': 0.6,
        "[]": 0.0,
    }
    scores = evaluate(
        spark, lambda text: parsing.quality_score(parse_payload(text)), list(cases)
    )
    assert scores == list(cases.values())


def test_malformed_payload_yields_row_with_defaults(spark):
    cleaned = clean_listings(
        make_df(spark, "id string, raw_data string", [(None, "{")])
    ).first()
    non_null_fields = {
        name: value for name, value in cleaned.asDict().items() if value is not None
    }
    assert non_null_fields == {
        "id": "unknown",
        "property_type": "Khác",
        "data_quality_score": 0.0,
    }


def test_posted_date_is_parsed_only_when_key_is_specified(spark):
    bronze_df = make_df(
        spark,
        "id string, raw_data string",
        [("a", make_listing_json("a", on="2025-11-03"))],
    )
    assert clean_listings(bronze_df).first().posted_date is None
    assert clean_listings(bronze_df, "on").first().posted_date == date(2025, 11, 3)


def test_parses_fields_after_very_long_string(spark):
    raw_json = '{"Mô tả": "' + "dài " * 100_000 + '", "Diện tích": 12345678.5}'
    bronze_df = make_df(spark, "id string, raw_data string", [("a", raw_json)])
    assert clean_listings(bronze_df).first().area == 12345678.5


def test_room_totals_treat_null_as_zero_and_never_overflow(spark):
    totals = evaluate(
        spark, lambda n: measures.rooms_total(n, n), [None, 2, 2**31 - 1], "int"
    )
    assert totals == [0, 4, 2**31 - 1]


def test_alert_description_formats_score_to_one_decimal(spark):
    scores = [4.0, 3.25, 3.05, 2e7]
    descriptions = evaluate(
        spark, partial(measures.alert_description, F.lit("Price")), scores, "double"
    )
    assert descriptions[0] == "Price deviates 4.0 std deviations from city average"
    assert [text.split()[2] for text in descriptions] == [
        "4.0",
        "3.3",
        "3.1",
        "20000000.0",
    ]


def test_month_numbers_are_consecutive_across_year_boundary(spark):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(987, 5, 1)]
    months = evaluate(spark, dates.year_month, days, "date")
    assert months == ["2024-12", "2025-01", "0987-05"]
    december, january, _ = evaluate(spark, dates.month_number, months)
    assert january == december + 1
