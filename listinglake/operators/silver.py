"""Parse raw JSON into typed, quality-scored Silver listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions import parsing
from listinglake.functions.measures import quality_bucket
from listinglake.functions.payload import (
    ID_KEY,
    UNKNOWN_ID,
    with_pushdown_barrier,
    listing_id,
    parse_members,
    parse_payload,
    payload_field,
)
from listinglake.operators.ingest import (
    LINEAGE_COLUMNS,
    existing_ids,
    select_new_ids,
    with_raw_data,
)
from listinglake.scale.joins import KeyFilter, lookup_join

HIGH_QUALITY_SCORE = 0.6

# Maps each numeric Silver column to its payload key and parser.
NUMBER_FIELDS = {
    "price": (parsing.PRICE_KEY, parsing.parse_price),
    "area": (parsing.AREA_KEY, parsing.parse_area),
    "bedrooms": (parsing.BEDROOMS_KEY, parsing.parse_room_count),
    "bathrooms": (parsing.BATHROOMS_KEY, parsing.parse_room_count),
    "latitude": (parsing.LATITUDE_KEY, parsing.parse_coordinate),
    "longitude": (parsing.LONGITUDE_KEY, parsing.parse_coordinate),
}
TEXT_FIELDS = {
    "property_type": (parsing.LINK_KEY, parsing.property_type),
    "location": (parsing.ADDRESS_KEY, parsing.clean_text),
    "city": (parsing.ADDRESS_KEY, parsing.city_from_address),
    "district": (parsing.DISTRICT_KEY, parsing.clean_text),
    "description": (parsing.TITLE_KEY, parsing.clean_text),
}

# Fields whose cleaned value depends on the exact formatting of an unquoted JSON number.
_VERBATIM_KEYS = (
    parsing.PRICE_KEY,
    parsing.AREA_KEY,
    parsing.BEDROOMS_KEY,
    parsing.BATHROOMS_KEY,
    parsing.ADDRESS_KEY,
    parsing.DISTRICT_KEY,
    parsing.TITLE_KEY,
)


def with_document(rows: DataFrame, verbatim_keys: Sequence[str] = ()) -> DataFrame:
    """Parse all fields of `raw_data` once into `document` for downstream columns and filters."""
    document = parse_payload(F.col("raw_data"), verbatim_keys)
    return rows.select("*", with_pushdown_barrier(document).alias("document"))


def with_partial_document(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse only `keys` into `document`. Faster, but cannot distinguish null from missing."""
    document = parse_members(
        F.col("raw_data"), keys, [k for k in keys if k in _VERBATIM_KEYS]
    )
    return rows.select("*", with_pushdown_barrier(document).alias("document"))


def field_columns(fields: dict) -> list[Column]:
    """Build expressions that parse `NUMBER_FIELDS` or `TEXT_FIELDS` from the `document` column."""
    document = F.col("document")
    return [
        parse(payload_field(document, key)).alias(name)
        for name, (key, parse) in fields.items()
    ]


def clean_listings(
    bronze: DataFrame, date_key: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each Bronze row to a Silver row in a single pass, without filtering or shuffling.

    `posted_date` is null unless `date_key` names its source field. `keep` lists Bronze columns
    to pass through.
    """
    return _clean(with_document(bronze, _VERBATIM_KEYS), date_key, keep)


def clean_messages(messages: DataFrame) -> DataFrame:
    """Decode and clean topic messages with one parse, keeping their partition and offset."""
    parsed = with_document(with_raw_data(messages), [ID_KEY, *_VERBATIM_KEYS])
    with_ids = parsed.withColumn("id", payload_field(F.col("document"), ID_KEY))
    return _clean(with_ids.filter("document IS NOT NULL"), None, LINEAGE_COLUMNS)


def pending_ids(bronze: DataFrame, silver: DataFrame) -> KeyFilter:
    """Build a filter for Bronze ids missing from Silver, each with its Bronze row `count`."""
    return select_new_ids(
        bronze.groupBy(listing_id(F.col("id")).alias("id")).count(), "id", silver
    )


def count_pending(pending: KeyFilter) -> int:
    """Count the Bronze rows for the pending ids, including duplicates."""
    return pending.chosen.agg(F.sum("count")).first()[0] or 0


def pending_bronze(bronze: DataFrame, pending: KeyFilter) -> DataFrame:
    """Return all Bronze rows for the pending ids."""
    return pending.pick(bronze.withColumn("id", listing_id(F.col("id"))))


def backlog_by_day(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count total Bronze rows, pending rows and pending ids per ingestion date."""
    ingestion_date = F.expr("date(ingested_at) AS ingested_on")
    daily_ids = bronze.groupBy(
        listing_id(F.col("id")).alias("id"), ingestion_date
    ).count()
    cleaned_ids = existing_ids(silver).withColumn("cleaned", F.lit(True))
    return (
        daily_ids.join(cleaned_ids, "id", "left")
        .groupBy("ingested_on")
        .agg(
            F.expr("sum(count) AS bronze_rows"),
            F.expr("sum(if(cleaned, 0, count)) AS pending_rows"),
            F.expr("count_if(cleaned IS NULL) AS pending_ids"),
        )
    )


def fill_posted_dates(silver: DataFrame, bronze: DataFrame, date_key: str) -> DataFrame:
    """Backfill null posting dates with each id's earliest in Bronze, and flag them `was_filled`.

    Only payloads for ids with a missing date are parsed. Rows that have a date skip the join.
    """
    undated = silver.filter("posted_date IS NULL")
    undated_ids = existing_ids(undated).filter(F.col("id") != UNKNOWN_ID)
    parsed_date = parsing.parse_posted_date(payload_field(F.col("document"), date_key))
    earliest_dates = (
        with_partial_document(
            lookup_join(bronze, undated_ids, ["id"], "left_semi"), [date_key]
        )
        .groupBy("id")
        .agg(F.min(parsed_date).alias("posted_date"))
    )
    backfilled = lookup_join(
        undated.drop("posted_date"), earliest_dates, ["id"], "left"
    )
    dated = silver.filter("posted_date IS NOT NULL").selectExpr(
        "*", "false AS was_filled"
    )
    return dated.unionByName(
        backfilled.selectExpr("*", "posted_date IS NOT NULL AS was_filled")
    )


def silver_stats(silver: DataFrame) -> DataFrame:
    """Summarize Silver in one row: record count, quality, city count, and mean price and area."""
    return silver.selectExpr(
        "count(*) AS total_records",
        "avg(data_quality_score) AS avg_quality_score",
        f"count_if(data_quality_score >= {HIGH_QUALITY_SCORE}) AS high_quality_records",
        "count(DISTINCT city) AS unique_cities",
        "avg(price) AS avg_price",
        "avg(area) AS avg_area",
    )


def quality_distribution(silver: DataFrame) -> DataFrame:
    """Count rows per quality bucket. Empty buckets are omitted."""
    bucket = quality_bucket(F.col("data_quality_score")).alias("quality_bucket")
    return silver.groupBy(bucket).agg(F.count("*").alias("record_count"))


def order_quality_buckets(distribution: DataFrame) -> DataFrame:
    """Rank the buckets (at most four rows) by descending label: Poor, Good, Fair, Excellent."""
    position = F.row_number().over(Window.orderBy(F.desc("quality_bucket")))
    return distribution.withColumn("sort_position", position)


def _clean(parsed: DataFrame, date_key: str | None, keep: Sequence[str]) -> DataFrame:
    document = F.col("document")
    raw_date = (
        payload_field(document, date_key) if date_key else F.lit(None).cast("string")
    )
    return parsed.select(
        listing_id(F.col("id")).alias("id"),
        *keep,
        *field_columns(NUMBER_FIELDS | TEXT_FIELDS),
        parsing.parse_posted_date(raw_date).alias("posted_date"),
        parsing.quality_score(document).alias("data_quality_score"),
    )
