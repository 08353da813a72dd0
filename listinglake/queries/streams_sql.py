"""DuckDB SQL for the final results of `streams`, computed as a single batch over all rows."""

from listinglake.queries.alerts_sql import scored
from listinglake.queries.common_sql import (
    INSPECTED_MESSAGES,
    apply_quality_gate,
    to_bronze_rows,
    new_silver_rows,
    parse_bronze,
)
from listinglake.queries.listings_sql import best_rows
from listinglake.queries.markets_sql import segments, trends

CLEANED_MESSAGES = (
    f"SELECT * FROM {new_silver_rows(to_bronze_rows(INSPECTED_MESSAGES))}"
)

HOURLY_VOLUME = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
       count(*) FILTER (accepted) AS accepted_count,
       count(*) FILTER (NOT accepted) AS rejected_count,
       count(*) FILTER (accepted AND try(raw_data ->> '_id') IS NULL) AS missing_id_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM {INSPECTED_MESSAGES} GROUP BY ALL
"""

BEST_ROWS_WITH_COUNTS = f"""
SELECT * FROM {best_rows()}
JOIN (SELECT id, count(*) AS rows_seen FROM {apply_quality_gate()} GROUP BY id) USING (id)
"""

_INCOMING_LISTINGS = f"""(
    SELECT id, kafka_partition, kafka_offset, city, price,
           if(area > 0, price / area, NULL) AS price_per_sqm
    FROM {apply_quality_gate(parse_bronze(to_bronze_rows(INSPECTED_MESSAGES)))}
)"""

# All messages that could trigger an alert. The stream keeps one per listing and anomaly type.
ALERTING_MESSAGES = f"""
SELECT property_id, anomaly_type, kafka_partition, kafka_offset, anomaly_score, expected_value,
       actual_value, severity
FROM {scored(_INCOMING_LISTINGS)} ANTI JOIN anomaly_alerts USING (property_id, anomaly_type)
WHERE anomaly_score > 3
"""

MESSAGES_TO_SCORE = f"""
SELECT kafka_partition, kafka_offset, id, city, area, price
FROM {parse_bronze(to_bronze_rows(INSPECTED_MESSAGES))} WHERE area > 0
"""

TRENDS_AFTER_BACKFILL = f"""
WITH offers AS (
    SELECT id, min(posted_date) AS offered FROM {parse_bronze("bronze_listings")}
    WHERE id <> 'unknown' GROUP BY id),
silver AS MATERIALIZED (
    SELECT * REPLACE (coalesce(posted_date, offered) AS posted_date)
    FROM (FROM silver_listings UNION ALL FROM {new_silver_rows("bronze_listings")})
    LEFT JOIN offers USING (id))
SELECT * FROM {trends("silver")}
JOIN (SELECT city, count(*) AS city_listings FROM {segments("silver")} GROUP BY city) USING (city)
"""
