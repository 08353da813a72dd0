"""Small synthetic tables covering edge cases that are rare in the sample data.

The data is skewed: one id, one city and one topic partition each hold about a third of the rows.
It also includes frequent nulls, duplicate rows and deliberately corrupt payloads.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support import EARLIER

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CITIES = ["Sông Mây"] * 4 + [
    "Núi Gió",
    "sông mây",
    "",
    "Unknown",
    None,
    "*",
    "Ｚ",
    "🏠",
]
DISTRICTS = ["Khu 1", "Khu 1", "Khu 2", "", "Unknown", None]
TYPES = ["Nhà", "Nhà", "Đất", None]
ADDRESSES = ["X", " x\xa0", "Đê  Sen", "đe\u0302\tSEN\n", "De Sen", "\u2003", None]
VERSIONS = ["v0.9.0", "v0.10.0", "v1.0.0", "baseline", "it's"]
ALERT_TYPES = ["PRICE_OUTLIER", "PRICE_PER_SQM_OUTLIER", "HAND_MADE"]
MONTHS = [(1970, 1), (2024, 1), (2024, 11), (2024, 12), (2025, 1), (2025, 3), (2052, 6)]

PAYLOAD_FIELD_VALUES = {
    "Link": [
        "/ban-nha-biet-thu/",
        "/ban-dat/ban-can-ho",
        "/BAN-NHA",
        "/ban-biet-thu",
        "",
    ],
    "Mức giá": [
        "2,5 tỷ",
        "4,1 tỷ",
        "850 triệu",
        "900 tỷ",
        "Thỏa thuận",
        "1.2,5 tỷ",
        "0 tỷ",
        7,
    ],
    "Diện tích": ["75,5 m²", "1.200 m²", "1.200,5 m²", "0 m²", "７５", ",5", 80, 62.5],
    "Số phòng ngủ": ["2 phòng", "2-3", "nhiều", "12345678901", "007", 3],
    "Số toilet": ["1", "", True],
    "Địa chỉ": ["5, Khu 1, Sông Mây"] * 4 + ["A,", "A, ", "", "Núi Gió\n", " A,\tB "],
    "Huyện": [" Khu 1 ", "Khu 1", "", "\xa0Khu 2"],
    "Latitude": [10.5, " 10.25 ", "10,5", "N/A", "1e1", 0],
    "Longitude": [106.5, "-106", ""],
    "Tiêu đề": ['Bán "gấp"\n🏠', " x ", ":1.50,"],
    "posted_date": [
        "2025-01-31",
        "2024-12-01",
        "2025-02-30",
        "2025-1-3",
        "03/11/2025",
        20250101,
    ],
    "Dự án": [{"_id": "nested", "Diện tích": "9 m²"}, [], [1, None]],
}
CORRUPT_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b'{"_id": "cut',
    b"{'_id': 1}",
    b"[{}]",
    b"17",
    b"{} {}",
]

# In the edge-case session's time zone, the DST transition skips the hour after this one.
BEFORE_DST_CHANGE = datetime(2025, 3, 9, 1, 30)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(start: int, stop: int) -> str:
        return "unknown" if rng.random() < 0.33 else f"id{rng.randrange(start, stop)}"

    def random_document(doc_id) -> str:
        fields = {
            key: choice([*values, None]) for key, values in PAYLOAD_FIELD_VALUES.items()
        }
        included_fields = [item for item in fields.items() if rng.random() < 0.9]
        if doc_id != "unknown":
            included_fields.insert(rng.randrange(3), ("_id", doc_id))
        return json.dumps(dict(included_fields), ensure_ascii=rng.random() < 0.5)

    def random_price() -> float:
        return choice([1e9, 2e9, 2.5e9, 4.1e9, 7e9]) * choice([1] * 30 + [9, 40, 300])

    def random_area() -> float | None:
        return choice([30.5, 50.0, 64.0, 100.0, 200.0, 1.25, 0.0, None])

    def random_ts() -> datetime:
        return BEFORE_DST_CHANGE + timedelta(hours=choice([0, 1, 2, 30, 900]))

    # Offsets cluster around block boundaries, with gaps of billions in between.
    partition_offsets = [
        (partition, base + step)
        for partition in (0, 1, 40)
        for base in (0, 2**20 - 10, 2**21, 2**33)
        for step in range(20)
    ]
    messages = []
    for partition, offset in rng.sample(partition_offsets, 170):
        payload = random_document(
            choice([random_id(250, 420)] * 8 + [None, 12])
        ).encode()
        messages.append(
            (
                offset,
                partition,
                choice([payload] * 6 + [choice(CORRUPT_PAYLOADS)]),
                random_ts(),
            )
        )

    bronze = []
    for partition, offset in rng.sample(
        [pair for pair in partition_offsets[:150] if pair[1] != 2**21], 70
    ):
        listing_id = choice([random_id(200, 330)] * 9 + [None])
        raw_data = random_document(listing_id)[: choice([None] * 12 + [25])]
        bronze += [
            (listing_id, raw_data, random_ts(), "mongodb", partition, offset)
        ] * choice([1, 1, 2])
        if rng.random() < 0.2:
            bronze.append(
                (listing_id, raw_data, random_ts(), "mongodb", partition, offset)
            )

    silver = [
        {
            "id": random_id(100, 280),
            "property_type": choice(TYPES),
            "price": choice([random_price()] * 8 + [0.0, None]),
            "area": random_area(),
            "bedrooms": choice([0, 2, 3, None]),
            "bathrooms": choice([1, None]),
            "location": choice(["x", "", None]),
            "city": choice(CITIES),
            "district": choice(DISTRICTS),
            "latitude": choice([10.5, None]),
            "description": choice(["Ｚ", "🏠", None]),
            "posted_date": choice([date(*choice(MONTHS), 28), None]),
            "processed_at": random_ts(),
            "data_quality_score": choice([0.0, 0.4, 0.6, 0.8, 1.0, 1.0]),
        }
        for _ in range(500)
    ]

    features = []
    for i in range(60, 200):
        price, area = random_price(), random_area()
        city = "Phẳng" if i < 70 else choice(CITIES)
        price, area = (4099999999.9999995, 30.5) if city == "Phẳng" else (price, area)
        price_per_sqm = price / area if area else None
        labels = (
            rng.random() < 0.3,
            choice(["Budget", "Luxury", "Other"]),
            choice(["Small", "Large"]),
        )
        location = (city, choice(DISTRICTS), None, 106.5)
        features.append(
            (
                f"id{i}",
                price,
                price_per_sqm,
                area,
                None,
                1,
                1,
                *location,
                *labels,
                EARLIER,
            )
        )

    predictions = [
        (
            f"id{i}",
            random_price(),
            choice([random_price()] * 9 + [0.0]),
            0.0,
            0.0,
            version,
            "t",
            "[]",
            EARLIER,
        )
        for i in range(50, 150)
        for version in VERSIONS
        if rng.random() < 0.6
    ]
    alerts = [
        {
            "alert_id": f"alert{i}",
            "property_id": choice(["id100", random_id(50, 200), random_id(50, 420)]),
            "anomaly_type": choice(ALERT_TYPES),
            "anomaly_score": rng.uniform(2, 6),
            "expected_value": 1.0,
            "actual_value": 2.0,
            "description": "",
            "severity": choice(["LOW", "MEDIUM", "HIGH"]),
            "detected_at": random_ts(),
            "is_resolved": choice([False, False, True, None]),
            "resolved_at": choice([EARLIER, None]),
        }
        for i in range(60)
    ]
    for row in silver:
        row["longitude"] = choice(
            [106.5, 106.5, 106.5 + 10 ** rng.uniform(-6, -1), 999.0, None]
        )
    agency_listings = [
        choice(silver)
        | {"row_key": i, "id": random_id(250, 300), "location": choice(ADDRESSES)}
        for i in range(200)
    ]
    return {
        "agency_listings": agency_listings,
        "listing_documents": [
            (f"id{i}", choice([random_document({"$oid": f"id{i}"})] * 9 + ["[1]", "{"]))
            for i in range(300, 380)
        ],
        "topic_messages": messages,
        "bronze_listings": bronze,
        "silver_listings": silver + silver[:60] + silver[:1] * 40,
        "gold_features": features,
        "gold_market": [
            (city, "Khu 1", "Nhà", 1.0, 1.0, 1.0, 1.0, None, 1, 5.0, None, EARLIER)
            for city in ("Sông Mây", "Unknown", "Đã Mất")
        ],
        "gold_trends": [
            (city, "2025-01", 1.0, None, 1, EARLIER)
            for city in ("Sông Mây", "Unknown", "Đã Mất")
        ],
        "price_predictions": predictions,
        "anomaly_alerts": alerts,
        "model_registry": [
            (
                f"model{i}",
                "Trial",
                version,
                "t",
                EARLIER,
                '{"test_mae": 1}',
                None,
                False,
            )
            + (EARLIER, EARLIER)
            for i, version in enumerate(["v0.1.0", "v0.9.0", "v0.9.0"])
        ],
        "feature_importance": [("v0.9.0", "t", "area", 1.0, 1, EARLIER)],
    }
