"""DuckDB SQL reference implementations of the `ingestion` queries."""

from listinglake.queries.common_sql import (
    INSPECTED_MESSAGES,
    NEW_DOCUMENTS,
    PENDING_MESSAGES,
    json_object,
    to_bronze_rows,
)

DOCUMENT_FIELDS = f"""
SELECT doc_id AS id, doc ->> 'Link' AS link, doc ->> 'Mức giá' AS price_text,
       doc ->> 'Diện tích' AS area_text, doc ->> 'Số phòng ngủ' AS bedrooms_text,
       doc ->> 'Số toilet' AS bathrooms_text, doc ->> 'Địa chỉ' AS address,
       doc ->> 'Huyện' AS district, doc ->> 'Latitude' AS latitude_text,
       doc ->> 'Longitude' AS longitude_text, doc ->> 'Tiêu đề' AS title
FROM (SELECT doc_id, {json_object("body")} AS doc FROM listing_documents)
"""

CAPPED_BATCH = f"""
SELECT doc_id AS id, row_number() OVER (ORDER BY doc_id) AS sort_position,
       greatest(count(*) OVER () - 10000, 0) AS left_over
FROM {NEW_DOCUMENTS} QUALIFY sort_position <= 10000
"""

LOAD_COUNTS = f"""
SELECT documents_read, documents_read - documents_produced AS documents_skipped,
       documents_produced, messages_waiting, messages_dropped,
       documents_produced + messages_waiting - messages_dropped AS rows_loaded
FROM (SELECT (SELECT count(*) FROM listing_documents) AS documents_read,
             (SELECT count(*) FROM {NEW_DOCUMENTS}) AS documents_produced,
             count(*) AS messages_waiting, count(*) FILTER (NOT accepted) AS messages_dropped
      FROM {PENDING_MESSAGES})
"""

REJECTED_MESSAGES = f"""
SELECT kafka_partition, kafka_offset, sent_at,
       CASE WHEN payload IS NULL THEN 'null_payload' WHEN raw_data IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(raw_data) THEN 'bad_json' ELSE 'not_object' END AS reason,
       octet_length(payload) AS payload_bytes
FROM {INSPECTED_MESSAGES} WHERE NOT accepted
"""

BRONZE_FROM_ALL_MESSAGES = f"SELECT * FROM {to_bronze_rows(INSPECTED_MESSAGES)}"

BRONZE_FROM_PENDING_MESSAGES = f"SELECT * FROM {to_bronze_rows(PENDING_MESSAGES)}"

IDS_LOADED_WITHOUT_SERVICES = f"""
SELECT id, 'export' AS document_source, 'folder' AS broker
FROM (SELECT id FROM {to_bronze_rows(INSPECTED_MESSAGES)} UNION ALL SELECT doc_id FROM listing_documents)
"""

PARTITIONS_AFTER_REPLAY = f"""
SELECT kafka_partition, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_appended, count(*) FILTER (was_stored) AS rows_reloaded,
       count(*) AS rows_after, count(DISTINCT kafka_offset) AS distinct_offsets
FROM (
    SELECT kafka_partition, kafka_offset, false AS is_new, false AS was_stored FROM bronze_listings
    UNION ALL
    SELECT kafka_partition, kafka_offset, true,
           EXISTS (FROM bronze_listings b WHERE b.kafka_partition = m.kafka_partition
                                            AND b.kafka_offset = m.kafka_offset)
    FROM {to_bronze_rows(INSPECTED_MESSAGES)} m
) GROUP BY ALL
"""

BRONZE_STATS = """
SELECT coalesce(sum(copies), 0)::BIGINT AS total_records, count(id) AS unique_ids,
       min(earliest) AS first_ingestion, max(latest) AS last_ingestion
FROM (SELECT id, count(*) AS copies, min(ingested_at) AS earliest, max(ingested_at) AS latest
      FROM bronze_listings GROUP BY id)
"""

PARTITION_LAG = f"""
SELECT kafka_partition, last_loaded_offset, last_topic_offset,
       coalesce(waiting, 0) AS waiting_messages, waiting_since,
       if(oldest > last_loaded_offset, oldest - last_loaded_offset - 1, 0) AS expired_offsets
FROM (SELECT kafka_partition, min(kafka_offset) AS oldest, max(kafka_offset) AS last_topic_offset
      FROM topic_messages GROUP BY ALL)
LEFT JOIN (SELECT kafka_partition, max(kafka_offset) AS last_loaded_offset
           FROM bronze_listings GROUP BY ALL) USING (kafka_partition)
LEFT JOIN (SELECT kafka_partition, count(*) AS waiting, min(sent_at) AS waiting_since
           FROM {PENDING_MESSAGES} GROUP BY ALL) USING (kafka_partition)
"""

OFFSET_GAPS = f"""
WITH gaps AS (
    SELECT kafka_partition, kafka_offset + 1 AS first_missing,
           lead(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) - 1
               AS last_missing
    FROM bronze_listings QUALIFY last_missing >= first_missing
)
SELECT g.kafka_partition, first_missing, last_missing,
       last_missing - first_missing + 1 AS missing_count,
       count(m.kafka_offset) AS on_topic, count(*) FILTER (accepted) AS recoverable
FROM gaps g LEFT JOIN {INSPECTED_MESSAGES} m
  ON m.kafka_partition = g.kafka_partition AND kafka_offset BETWEEN first_missing AND last_missing
GROUP BY ALL
"""

COMPACTED_BRONZE = """
SELECT id, raw_data, min(ingested_at) AS ingested_at, source, kafka_partition, kafka_offset,
       count(*) AS copies
FROM bronze_listings GROUP BY ALL
"""
