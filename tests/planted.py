"""Small synthetic tables with prices derived from area and city, plus edge-case rows."""

from datetime import date

from tests.support import EARLIER, make_listing_json, make_silver_row

PRICE_PER_SQM_BY_CITY = {"Sông Mây": 2e7, "Núi Gió": 5e7, "": 3e7, None: 3e7}

EDGE_CASE_ROWS = [
    {"area": 0.0},
    {"area": None},
    {"price": 0.0},
    {"bedrooms": 2**31 - 1, "latitude": 999.0},
    {"city": "🏠", "district": "never seen"},
]


def make_synthetic_listing(index: int) -> dict:
    city = list(PRICE_PER_SQM_BY_CITY)[index % len(PRICE_PER_SQM_BY_CITY)]
    area = 30.0 + index * 37 % 170
    return {
        "area": area,
        "price": area * PRICE_PER_SQM_BY_CITY[city],
        "city": city,
        "district": f"{index % 3}",
    }


def generate_synthetic_tables() -> dict[str, list]:
    """Generate gold listings for training, and separate silver and topic listings for scoring."""
    feature_defaults = {
        "rooms_total": 0,
        "is_high_value": False,
        "price_category": "",
        "area_category": "",
    }
    training_rows = [make_synthetic_listing(n) for n in range(150)] + [
        make_synthetic_listing(1) | overrides for overrides in EDGE_CASE_ROWS[:-1]
    ]
    scoring_rows = [make_synthetic_listing(n) for n in range(1000, 1240)] + [
        make_synthetic_listing(1) | overrides for overrides in EDGE_CASE_ROWS
    ]
    silver_rows = [
        make_silver_row(f"silver{n}", posted_date=date(2025, 1 + n // 4 % 12, 1), **row)
        for n, row in enumerate(scoring_rows)
    ]
    payloads = [
        make_listing_json(
            f"topic{n}",
            f"{row['price'] / 1e6:.0f} triệu",
            **{"Diện tích": row["area"], "Địa chỉ": row["city"]},
        ).encode()
        for n, row in enumerate(scoring_rows[-60:])
    ]
    payloads += [
        payloads[0],
        make_listing_json(None, "Thỏa thuận").encode(),
        b'{"cut off',
        None,
    ]
    return {
        "gold_features": [
            {"id": f"gold{n}", "processed_at": EARLIER} | feature_defaults | row
            for n, row in enumerate(training_rows)
        ],
        "silver_listings": [
            *silver_rows,
            silver_rows[0],
            make_silver_row("negotiable", None, area=50.0),
        ],
        "topic_messages": [
            (n, 0, payload, EARLIER) for n, payload in enumerate(payloads)
        ],
    }
