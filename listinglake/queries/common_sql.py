"""Shared DuckDB SQL fragments. Most helpers take and return a relation as a SQL string.

They reimplement the business rules in plain SQL and share no code with the Spark jobs, so that
parity tests compare two independent implementations.
"""

RUN_TIME = "TIMESTAMP '2026-01-01 00:00:00'"

INSPECTED_MESSAGES = """(
    SELECT *, coalesce(try(json_type(raw_data)) = 'OBJECT', false) AS accepted
    FROM (SELECT *, try(decode(payload)) AS raw_data FROM topic_messages)
)"""

PENDING_MESSAGES = f"""(
    SELECT * FROM {INSPECTED_MESSAGES} m
    WHERE coalesce(kafka_offset > (SELECT max(kafka_offset) FROM bronze_listings b
                                   WHERE b.kafka_partition = m.kafka_partition), true)
)"""

NEW_DOCUMENTS = (
    "(SELECT * FROM listing_documents ANTI JOIN bronze_listings ON doc_id = id)"
)


def json_object(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr}::JSON END"


def to_bronze_rows(messages: str) -> str:
    """Build SQL that filters inspected messages to accepted ones and maps them to Bronze rows."""
    return f"""(
        SELECT coalesce(try(raw_data ->> '_id'), 'unknown') AS id, raw_data,
               {RUN_TIME} AS ingested_at, 'mongodb' AS source, kafka_partition, kafka_offset
        FROM {messages} WHERE accepted
    )"""


def parse_bronze(bronze: str) -> str:
    """Build SQL that adds the parsed JSON (`doc`) and all cleaned columns to Bronze rows."""

    def parse_number(key: str) -> str:
        return f"try_cast(replace(regexp_extract(doc ->> '{key}', '[0-9.,]+'), ',', '.') AS DOUBLE)"

    def parse_room_count(key: str) -> str:
        return f"try_cast(regexp_extract(doc ->> '{key}', '[0-9]+') AS INTEGER)"

    def parse_coordinate(key: str) -> str:
        value = f"try_cast(doc ->> '{key}' AS DOUBLE)"
        return f"if(isfinite({value}), {value}, NULL)"

    def has_key(key: str) -> str:
        return f"coalesce(list_contains(json_keys(doc), '{key}'), false)"

    return f"""(
        SELECT * REPLACE (coalesce(id, 'unknown') AS id),
            CASE WHEN contains(doc ->> 'Link', 'ban-can-ho') THEN 'Căn hộ'
                 WHEN contains(doc ->> 'Link', 'ban-nha') THEN 'Nhà'
                 WHEN contains(doc ->> 'Link', 'ban-dat') THEN 'Đất'
                 WHEN contains(doc ->> 'Link', 'ban-biet-thu') THEN 'Biệt thự'
                 ELSE 'Khác' END AS property_type,
            {parse_number("Mức giá")} * CASE WHEN contains(doc ->> 'Mức giá', 'tỷ') THEN 1e9
                 WHEN contains(doc ->> 'Mức giá', 'triệu') THEN 1e6 END AS price,
            {parse_number("Diện tích")} AS area,
            {parse_room_count("Số phòng ngủ")} AS bedrooms,
            {parse_room_count("Số toilet")} AS bathrooms,
            trim(doc ->> 'Địa chỉ', ' ') AS location,
            trim(nullif(string_split(doc ->> 'Địa chỉ', ',')[-1], ''), ' ') AS city,
            trim(doc ->> 'Huyện', ' ') AS district,
            {parse_coordinate("Latitude")} AS latitude,
            {parse_coordinate("Longitude")} AS longitude,
            trim(doc ->> 'Tiêu đề', ' ') AS description,
            if(regexp_full_match(doc ->> 'posted_date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'),
               try_cast(doc ->> 'posted_date' AS DATE), NULL) AS posted_date,
            coalesce(NOT contains(doc ->> 'Mức giá', 'Thỏa thuận'), false) AS has_price,
            {has_key("Diện tích")} AS has_area,
            {has_key("Địa chỉ")} AS has_address,
            {has_key("Số phòng ngủ")} AS has_bedrooms,
            {has_key("Latitude")} AND {has_key("Longitude")} AS has_coordinates,
            list_sum([has_price, has_area, has_address, has_bedrooms, has_coordinates]::INT[]) / 5
                AS data_quality_score
        FROM (SELECT *, {json_object("raw_data")} AS doc FROM {bronze})
    )"""


def new_silver_rows(bronze: str) -> str:
    """Build SQL that selects the cleaned Bronze rows whose ids are not yet in Silver."""
    return f"""(
        SELECT id, property_type, price, area, bedrooms, bathrooms, location, city, district,
               latitude, longitude, description, NULL::DATE AS posted_date,
               {RUN_TIME} AS processed_at, data_quality_score
        FROM {parse_bronze(bronze)} ANTI JOIN silver_listings USING (id)
    )"""


def apply_quality_gate(silver: str = "silver_listings") -> str:
    return f"(SELECT * FROM {silver} WHERE data_quality_score >= 0.6 AND price > 0)"


def fill_unknown(relation: str, *columns: str) -> str:
    """Build SQL that replaces nulls with 'Unknown' in the given columns of `relation`."""
    replacements = ", ".join(
        f"coalesce({name}, 'Unknown') AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def upsert(target: str, source: str, key: str, timestamp_col: str) -> str:
    """Build SQL for `target` after an upsert that sets `timestamp_col` to the run time."""
    return f"""(
        WITH fresh AS (SELECT *, {RUN_TIME} AS {timestamp_col} FROM {source})
        SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM {target} ANTI JOIN fresh USING ({key})
    )"""
