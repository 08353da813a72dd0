"""DuckDB SQL reference implementations of the `cleaning` queries."""

from listinglake.queries.common_sql import (
    INSPECTED_MESSAGES,
    apply_quality_gate,
    to_bronze_rows,
    fill_unknown,
    new_silver_rows,
    parse_bronze,
)
from listinglake.queries.listings_sql import best_rows

_PARSED = parse_bronze("bronze_listings")

PARSED_NUMBERS = f"""
SELECT id, kafka_partition, kafka_offset, price, area, bedrooms, bathrooms, latitude, longitude
FROM {_PARSED}
"""

PARSED_TEXT = f"""
SELECT id, kafka_partition, kafka_offset, property_type, location, city, district, description
FROM {_PARSED}
"""

QUALITY_SCORES = f"""
SELECT id, kafka_partition, kafka_offset, has_price, has_area, has_address, has_bedrooms,
       has_coordinates, data_quality_score
FROM {_PARSED}
"""

CLEANED_LISTINGS = f"""
SELECT id, kafka_partition, kafka_offset, price, area, bedrooms, bathrooms, latitude, longitude,
       property_type, location, city, district, description, posted_date, data_quality_score
FROM {_PARSED}
"""

PENDING_ROWS = """
FROM (SELECT * REPLACE (coalesce(id, 'unknown') AS id) FROM bronze_listings)
ANTI JOIN silver_listings USING (id)
"""

APPENDED_SILVER_ROWS = f"SELECT * FROM {new_silver_rows('bronze_listings')}"

BACKFILLED_DATES = f"""
SELECT id, price, coalesce(posted_date, offered) AS posted_date, processed_at,
       s.posted_date IS NULL AND offered IS NOT NULL AS was_filled
FROM silver_listings s LEFT JOIN (
    SELECT id, min(posted_date) AS offered FROM {_PARSED} WHERE id <> 'unknown' GROUP BY id
) USING (id)
"""

SILVER_BACKLOG_BY_DAY = """
SELECT ingested_at::DATE AS ingested_on, count(*) AS bronze_rows,
       count(*) FILTER (is_pending) AS pending_rows,
       count(DISTINCT listing) FILTER (is_pending) AS pending_ids
FROM (SELECT ingested_at, coalesce(id, 'unknown') AS listing,
             listing NOT IN (SELECT id FROM silver_listings) AS is_pending
      FROM bronze_listings)
GROUP BY ALL
"""

SILVER_STATS = """
SELECT count(*) AS total_records, avg(data_quality_score) AS avg_quality_score,
       count(*) FILTER (data_quality_score >= 0.6) AS high_quality_records,
       count(DISTINCT city) AS unique_cities, avg(price) AS avg_price, avg(area) AS avg_area
FROM silver_listings
"""

QUALITY_BUCKETS = """
SELECT quality_bucket, count(*) AS record_count,
       row_number() OVER (ORDER BY quality_bucket DESC)::INTEGER AS sort_position
FROM (SELECT CASE WHEN data_quality_score >= 0.8 THEN 'Excellent (0.8-1.0)'
                  WHEN data_quality_score >= 0.6 THEN 'Good (0.6-0.8)'
                  WHEN data_quality_score >= 0.4 THEN 'Fair (0.4-0.6)'
                  ELSE 'Poor (0-0.4)' END AS quality_bucket
      FROM silver_listings)
GROUP BY quality_bucket
"""

QUALITY_LISTINGS = "SELECT * FROM silver_listings WHERE data_quality_score >= 0.6"

PAYLOAD_KEYS = f"""
SELECT member.key AS member_key,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS row_count, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM {_PARSED}, LATERAL json_each(doc) member GROUP BY ALL
"""

PARSE_FAILURES = f"""
WITH attempts AS (
    SELECT unnest(['price', 'area', 'bedrooms', 'bathrooms', 'latitude', 'longitude'])
               AS field_name,
           unnest(doc ->> ['Mức giá', 'Diện tích', 'Số phòng ngủ', 'Số toilet', 'Latitude',
                           'Longitude']) AS written,
           unnest([price, area, bedrooms, bathrooms, latitude, longitude]) AS value
    FROM {_PARSED}
), supplied AS (SELECT field_name, count(written) AS total FROM attempts GROUP BY ALL)
SELECT field_name, regexp_replace(written, '[0-9]+', '9', 'g') AS shape, count(*) AS failed_rows,
       count(*) / any_value(total) AS share, min(written) AS example
FROM attempts JOIN supplied USING (field_name)
WHERE written IS NOT NULL AND value IS NULL GROUP BY ALL
"""

QUALITY_SCORE_COMPARISON = """
SELECT round(data_quality_score * 5)::INTEGER AS stored_points,
       list_sum([price > 0, area > 0, location <> '', bedrooms IS NOT NULL, city <> '']::INT[])
           ::INTEGER AS parsed_points,
       count(*) AS record_count, count(*) FILTER (price > 0) AS priced_count
FROM silver_listings GROUP BY ALL
"""

SPELLING_VARIANTS = r"""
WITH spellings AS (
    SELECT city, count(*) AS row_count,
           regexp_extract(string_split(city, ' - ')[-1],
                          '(?si)^[\s\xa0]*(?:(?:tp\.|thành phố |tỉnh ) *)?(.*?)[\s\xa0.]*$', 1)
               AS name
    FROM silver_listings GROUP BY city
), names AS (SELECT name, sum(row_count) AS uses FROM spellings GROUP BY name)
SELECT city, (SELECT first(n.name ORDER BY uses DESC, n.name) FROM names n
              WHERE lower(nfc_normalize(n.name)) = lower(nfc_normalize(s.name))) AS suggested_city,
       row_count
FROM spellings s WHERE name <> '' AND city <> suggested_city
"""

QUALITY_GATE_SUMMARY = f"""
SELECT city, count(*) AS total_rows, count(*) FILTER (NOT low AND priced) AS passed_rows,
       count(*) FILTER (low AND priced) AS low_score_only,
       count(*) FILTER (NOT low AND NOT priced) AS unpriced_only,
       count(*) FILTER (low AND NOT priced) AS failed_both,
       passed_rows / total_rows AS pass_share, count(DISTINCT id) FILTER (lost) AS lost_ids
FROM (SELECT id, city, data_quality_score < 0.6 AS low, coalesce(price > 0, false) AS priced,
             id NOT IN (SELECT id FROM {apply_quality_gate()}) AS lost
      FROM {fill_unknown("silver_listings", "city")})
GROUP BY city
"""

STALE_PRICES = f"""
SELECT id, best.city, best.price AS stored_price, latest.price AS latest_price,
       latest.price / best.price AS price_ratio, latest.ingested_at AS latest_ingested_at
FROM {best_rows()} best JOIN (
    SELECT DISTINCT ON (id) * FROM {_PARSED} WHERE id <> 'unknown' AND price > 0
    ORDER BY ingested_at DESC, kafka_offset DESC, price DESC
) latest USING (id)
WHERE abs(latest.price - best.price) >= 1
"""

IDS_BY_LAYERS = f"""
SELECT 'documents' IN layers AS in_documents, 'topic' IN layers AS in_topic,
       'bronze' IN layers AS in_bronze, 'silver' IN layers AS in_silver,
       'features' IN layers AS in_features, count(*) AS id_count
FROM (
    SELECT id, list(DISTINCT layer) AS layers
    FROM (SELECT doc_id AS id, 'documents' AS layer FROM listing_documents
          UNION ALL SELECT id, 'topic' FROM {to_bronze_rows(INSPECTED_MESSAGES)}
          UNION ALL SELECT id, 'bronze' FROM bronze_listings
          UNION ALL SELECT id, 'silver' FROM silver_listings
          UNION ALL SELECT id, 'features' FROM gold_features)
    WHERE id <> 'unknown' GROUP BY id
) GROUP BY ALL
"""

PRICE_HISTORY = f"""
WITH messages AS (
    SELECT id, kafka_partition, kafka_offset, round(price) AS price, min(ingested_at) AS seen_at
    FROM {_PARSED} WHERE round(price) > 0 AND id <> 'unknown' GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER seen AS place, price IS DISTINCT FROM lag(price) OVER seen AS is_new
    FROM messages WINDOW seen AS (PARTITION BY id ORDER BY seen_at, kafka_offset, price)),
runs AS (
    SELECT id, step_number, price, count(*) AS message_count, min(seen_at) AS first_seen,
           max(seen_at) AS last_seen
    FROM (SELECT *, (count_if(is_new) OVER (PARTITION BY id ORDER BY place))::BIGINT AS step_number
          FROM placed)
    GROUP BY ALL)
SELECT *, price / previous_price AS price_ratio,
       count(*) FILTER (price < previous_price) OVER (PARTITION BY id ORDER BY step_number)
           AS cuts_so_far
FROM (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY step_number) AS previous_price FROM runs)
"""

TIME_TO_FIRST_CUT = f"""
WITH steps AS ({PRICE_HISTORY}),
listed AS (SELECT id, min(first_seen) AS listed_at FROM steps GROUP BY id),
cut AS (
    SELECT id, first_seen AS cut_at, 100 * (1 - price_ratio) AS pct FROM steps
    WHERE price < previous_price QUALIFY step_number = min(step_number) OVER (PARTITION BY id)),
places AS (
    SELECT id, coalesce(city, 'Unknown') AS place, property_type FROM {_PARSED}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY ingested_at NULLS FIRST, place, property_type) = 1)
SELECT place AS city, property_type, count(*) AS listing_count, count(pct) AS cut_count,
       cut_count / listing_count AS cut_share, avg(pct) AS avg_cut_pct,
       median(date_sub('hour', listed_at, cut_at))::DOUBLE AS median_hours_to_cut
FROM listed JOIN places USING (id) LEFT JOIN cut USING (id) GROUP BY place, property_type
"""
