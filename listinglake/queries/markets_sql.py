"""DuckDB SQL reference implementations of the `markets` queries."""

from listinglake.queries.common_sql import (
    apply_quality_gate,
    upsert,
    fill_unknown,
    parse_bronze,
)
from listinglake.queries.listings_sql import NORMALIZED_ADDRESS, best_rows

_AVG_PRICE_PER_SQM = "avg(price / area) FILTER (area > 0) AS avg_price_per_sqm"
_MARKET_AGGS = f"""avg(price) AS avg_price, median(price) AS median_price, min(price) AS min_price,
    max(price) AS max_price, {_AVG_PRICE_PER_SQM}, count(*) AS total_listings, avg(area) AS avg_area,
    avg(bedrooms) AS avg_bedrooms"""


def segments(silver: str = "silver_listings") -> str:
    return fill_unknown(apply_quality_gate(silver), "city", "district", "property_type")


def market(silver: str = "silver_listings") -> str:
    return f"""(
        SELECT city, district, property_type, {_MARKET_AGGS} FROM {segments(silver)} GROUP BY ALL
    )"""


def trends(silver: str = "silver_listings") -> str:
    return f"""(
        SELECT city, strftime(posted_date, '%Y-%m') AS year_month, avg(price) AS avg_price,
               {_AVG_PRICE_PER_SQM}, count(*) AS listing_count
        FROM {segments(silver)} WHERE posted_date IS NOT NULL GROUP BY ALL
    )"""


def merged_market(silver: str = "silver_listings") -> str:
    return upsert(
        "gold_market", market(silver), "city, district, property_type", "updated_at"
    )


def merged_trends(silver: str = "silver_listings") -> str:
    return upsert("gold_trends", trends(silver), "city, year_month", "updated_at")


MARKET_FROM_BRONZE = f"SELECT * FROM {market(parse_bronze('bronze_listings'))}"

MARKET_METRICS = f"SELECT * FROM {market()}"

MERGED_MARKET = f"SELECT * FROM {merged_market()}"

MARKET_ROLLUP = f"""
WITH listings AS {segments()}
SELECT 'segment' AS rollup_level, city, district, property_type, {_MARKET_AGGS}
FROM listings GROUP BY city, district, property_type
UNION ALL SELECT 'district', city, district, '*', {_MARKET_AGGS} FROM listings GROUP BY city, district
UNION ALL SELECT 'city', city, '*', '*', {_MARKET_AGGS} FROM listings GROUP BY city
UNION ALL SELECT 'type', '*', '*', property_type, {_MARKET_AGGS} FROM listings GROUP BY property_type
UNION ALL SELECT 'all', '*', '*', '*', {_MARKET_AGGS} FROM listings HAVING count(*) > 0
"""

_DEDUPLICATED_PROPERTIES = f"""(
    SELECT *, {NORMALIZED_ADDRESS} AS address
    FROM (FROM {best_rows()} WHERE id <> 'unknown'
          UNION ALL BY NAME FROM {apply_quality_gate()} WHERE coalesce(id, 'unknown') = 'unknown')
    QUALIFY (area > 0 AND property_type IS NOT NULL AND address <> '') IS NOT TRUE
         OR row_number() OVER (
             PARTITION BY address, property_type, area
             ORDER BY price, id, bedrooms, bathrooms, location, city, district) = 1
)"""

MARKET_BY_PROPERTY = f"""
SELECT city, district, property_type, every.total_listings,
       coalesce(once.total_listings, 0) AS property_count,
       every.avg_price, once.avg_price AS avg_property_price,
       every.median_price, once.median_price AS median_property_price,
       every.median_price / once.median_price AS median_bias
FROM {market()} every LEFT JOIN {market(_DEDUPLICATED_PROPERTIES)} once USING (city, district, property_type)
"""

TRENDS_FROM_BRONZE = f"SELECT * FROM {trends(parse_bronze('bronze_listings'))}"

MONTHLY_TRENDS = f"SELECT * FROM {trends()}"

MERGED_TRENDS = f"""
SELECT *, row_number() OVER (ORDER BY city, year_month) AS sort_position FROM {merged_trends()}
"""

TREND_CHANGES = f"""
WITH months AS (SELECT *, (year_month || '-01')::DATE AS first_day FROM {trends()})
SELECT city, year_month, listing_count, avg_price,
       avg_price / (SELECT avg_price FROM months o WHERE o.city = m.city
                    AND o.first_day = m.first_day - INTERVAL 1 MONTH) AS month_ratio,
       avg_price / (SELECT avg_price FROM months o WHERE o.city = m.city
                    AND o.first_day = m.first_day - INTERVAL 1 YEAR) AS year_ratio,
       (SELECT weighted_avg(avg_price, listing_count) FROM months o WHERE o.city = m.city
        AND o.first_day BETWEEN m.first_day - INTERVAL 2 MONTH AND m.first_day) AS avg_price_3m
FROM months m
"""

_ALTERNATING_FITS = "".join(f""",
segment_{n} AS MATERIALIZED (
    SELECT segment, avg(y - effect) AS effect
    FROM points JOIN month_{n - 1} USING (year_month) GROUP BY segment
), month_{n} AS MATERIALIZED (
    SELECT year_month, avg(y - effect) AS effect
    FROM points JOIN segment_{n} USING (segment) GROUP BY year_month
)""" for n in range(1, 11))

MIX_ADJUSTED_INDEX = f"""
WITH points AS (
    SELECT [city, district, property_type] AS segment,
           strftime(posted_date, '%Y-%m') AS year_month, ln(price / area) AS y
    FROM {segments()} WHERE area > 0 AND posted_date IS NOT NULL
), month_0 AS (SELECT DISTINCT year_month, 0 AS effect FROM points){_ALTERNATING_FITS}
SELECT year_month, count(*) AS listing_count,
       100 * exp(avg(y) - (SELECT avg(y) FROM points)) AS raw_index,
       100 * exp(any_value(effect)) AS adjusted_index
FROM points JOIN month_10 USING (year_month) GROUP BY year_month
"""
