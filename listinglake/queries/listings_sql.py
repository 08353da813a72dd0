"""DuckDB SQL reference implementations of the `listings` queries."""

from listinglake.queries.common_sql import apply_quality_gate, upsert, fill_unknown


def quartiles(silver: str = "silver_listings") -> str:
    return f"""(
        SELECT count(*) AS listing_count, coalesce(quantile_cont(price, 0.25), 1e9) AS p25,
               coalesce(quantile_cont(price, 0.5), 3e9) AS p50,
               coalesce(quantile_cont(price, 0.75), 7e9) AS p75
        FROM {apply_quality_gate(silver)}
    )"""


def best_rows(silver: str = "silver_listings") -> str:
    return f"""(
        SELECT * FROM {apply_quality_gate(silver)}
        QUALIFY row_number() OVER (
            PARTITION BY id
            ORDER BY data_quality_score DESC, property_type, price, area, bedrooms, bathrooms,
                     location, city, district, latitude, longitude, description, posted_date,
                     processed_at
        ) = 1
    )"""


def features(silver: str = "silver_listings") -> str:
    return f"""(
        SELECT id, price, if(area > 0, price / area, NULL) AS price_per_sqm, area, bedrooms,
               bathrooms,
               greatest(least(coalesce(bedrooms, 0)::BIGINT + coalesce(bathrooms, 0), 2147483647),
                        -2147483648)::INTEGER AS rooms_total,
               city, district, latitude, longitude, price > p75 AS is_high_value,
               CASE WHEN price <= p25 THEN 'Budget' WHEN price <= p50 THEN 'Standard'
                    WHEN price <= p75 THEN 'Premium' ELSE 'Luxury' END AS price_category,
               CASE WHEN area < 50 THEN 'Small' WHEN area < 100 THEN 'Medium'
                    WHEN area < 200 THEN 'Large' ELSE 'Very Large' END AS area_category
        FROM (SELECT *, limits.* FROM (SELECT *, (SELECT q FROM {quartiles(silver)} q) AS limits
                                       FROM {best_rows(silver)}))
    )"""


def merged_features(silver: str = "silver_listings") -> str:
    return upsert("gold_features", features(silver), "id", "processed_at")


def _km_from_centre(latitude: str, longitude: str) -> str:
    """Build SQL for the great-circle distance in km to `centre`, using the unit-sphere chord."""

    def to_unit_vector(lat: str, lon: str) -> str:
        lat, lon = f"radians({lat})", f"radians({lon})"
        return f"[cos({lat}) * cos({lon}), cos({lat}) * sin({lon}), sin({lat})]"

    chord = f"list_distance({to_unit_vector(latitude, longitude)}, {to_unit_vector('centre[1]', 'centre[2]')})"
    return f"2 * 6371 * asin(least({chord} / 2, 1))"


PRICE_QUARTILES = f"SELECT * FROM {quartiles()}"

BEST_ROWS = f"SELECT * FROM {best_rows()}"

LISTING_FEATURES = f"SELECT * FROM {features()}"

MERGED_FEATURES = f"SELECT * FROM {merged_features()}"

PRICE_CATEGORY_TRANSITIONS = f"""
SELECT coalesce(old.price_category, 'New') AS old_category,
       coalesce(new.price_category, 'Absent') AS new_category, count(*) AS listing_count,
       avg(new.price / old.price) FILTER (old.price > 0) AS avg_price_ratio
FROM gold_features old FULL JOIN {features()} new USING (id) GROUP BY ALL
"""

GOLD_STATS = """
SELECT count(*) AS total_features, count(DISTINCT city) AS unique_cities,
       count(*) FILTER (is_high_value) AS high_value_count, avg(price) AS avg_price,
       avg(price_per_sqm) AS avg_price_per_sqm
FROM gold_features
"""

PRICE_CATEGORIES = """
SELECT price_category, count(*) AS listing_count,
       list_position(['Budget', 'Standard', 'Premium', 'Luxury'], price_category) AS sort_position
FROM gold_features GROUP BY price_category
"""

CITY_BREAKDOWN = f"""
SELECT city, price_category, area_category, count(*) AS listing_count,
       count(*) FILTER (is_high_value) AS high_value_count,
       count(*) / any_value(city_total) AS city_share, avg(price) AS avg_price,
       avg(price_per_sqm) AS avg_price_per_sqm, avg(rooms_total) AS avg_rooms
FROM (SELECT *, count(*) OVER (PARTITION BY city) AS city_total
      FROM {fill_unknown("gold_features", "city")})
GROUP BY ALL
"""

DISTRICT_COMPARISON = f"""
SELECT id, city, district, price_per_sqm, count(*) OVER peers AS peer_count,
       median(price_per_sqm) OVER peers AS district_median,
       price_per_sqm / district_median AS median_ratio,
       cume_dist() OVER (peers ORDER BY price_per_sqm) AS share_at_or_below
FROM {fill_unknown("gold_features", "city", "district")} WHERE price_per_sqm > 0
WINDOW peers AS (PARTITION BY city, district)
"""

PROPERTY_LISTINGS = (
    "SELECT id AS property_id, * EXCLUDE (id, processed_at) FROM gold_features"
)

COORDINATE_OUTLIERS = f"""
SELECT id, city, latitude, longitude, {_km_from_centre("latitude", "longitude")} AS distance_km,
       {_km_from_centre("longitude", "latitude")} <= 100 AS looks_swapped
FROM (SELECT *, [median(latitude) OVER place, median(longitude) OVER place] AS centre
      FROM gold_features WHERE city NOT IN ('', 'Unknown') AND latitude + longitude IS NOT NULL
      WINDOW place AS (PARTITION BY city))
WHERE distance_km > 100
"""

NORMALIZED_ADDRESS = (
    r"trim(regexp_replace(lower(nfc_normalize(location)), '[\pZ\t-\r\x85]+', ' ', 'g'))"
)

RELISTED_PROPERTIES = f"""
SELECT DISTINCT id, min(location) OVER property AS location, property_type, area,
       min(id) OVER property AS first_id, count(DISTINCT id) OVER property AS id_count,
       count(*) OVER property AS row_count, min(price) OVER property AS min_price,
       max(price) OVER property AS max_price
FROM (SELECT *, {NORMALIZED_ADDRESS} AS address
      FROM {apply_quality_gate("(FROM silver_listings UNION ALL BY NAME FROM agency_listings)")})
WHERE area > 0 AND property_type IS NOT NULL AND id <> 'unknown' AND address <> ''
WINDOW property AS (PARTITION BY address, property_type, area)
QUALIFY id_count >= 2
"""

VALUED_BY_COMPARABLES = f"""
WITH located AS MATERIALIZED (
    SELECT id, price, area, property_type, latitude, longitude FROM {best_rows()}
    WHERE area > 0 AND property_type IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND NOT (latitude = 0 AND longitude = 0)),
nearest AS (
    SELECT id, peer, rate, round(1000 * {_km_from_centre("latitude", "longitude")})::INTEGER AS metres
    FROM located JOIN (SELECT id AS peer, property_type, [latitude, longitude] AS centre,
                              price / area AS rate FROM located) USING (property_type)
    WHERE id <> peer AND abs(latitude - centre[1]) < 0.02 AND metres <= 2000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY metres, peer) <= 5)
SELECT id, price, count(peer)::INTEGER AS comparable_count,
       first(peer ORDER BY metres, peer) AS nearest_id, max(metres) AS farthest_m,
       area * median(rate) AS comparable_price, price / comparable_price AS price_ratio
FROM located LEFT JOIN nearest USING (id) GROUP BY id, price, area
"""
