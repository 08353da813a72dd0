"""Encode source documents as topic messages and decode messages into Bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.functions import parsing
from listinglake.functions.payload import (
    with_pushdown_barrier,
    is_json,
    is_json_object,
    listing_id,
    quote_numbers,
    parse_id,
    parse_members,
    payload_field,
    decode_payload,
    with_id,
)
from listinglake.scale.joins import KeyFilter, lookup_join
from listinglake.scale.ranking import with_sort_position

DOCUMENT_FIELDS = {
    "link": parsing.LINK_KEY,
    "price_text": parsing.PRICE_KEY,
    "area_text": parsing.AREA_KEY,
    "bedrooms_text": parsing.BEDROOMS_KEY,
    "bathrooms_text": parsing.BATHROOMS_KEY,
    "address": parsing.ADDRESS_KEY,
    "district": parsing.DISTRICT_KEY,
    "latitude_text": parsing.LATITUDE_KEY,
    "longitude_text": parsing.LONGITUDE_KEY,
    "title": parsing.TITLE_KEY,
}
LINEAGE_COLUMNS = ("kafka_partition", "kafka_offset")

# Matches messages not yet loaded into Bronze. Requires a join to `last_offsets`.
PENDING_CONDITION = "last_offset IS NULL OR kafka_offset > last_offset"


def extract_document_fields(documents: DataFrame) -> DataFrame:
    """Extract each document's id and the ten fields needed for cleaning as raw strings."""
    # Most coordinates are decimals, so quoting up front is cheaper than parsing twice.
    payload = parse_members(quote_numbers(F.col("body")), DOCUMENT_FIELDS.values())
    parsed = documents.select(
        F.col("doc_id").alias("id"), with_pushdown_barrier(payload).alias("doc")
    )
    document = F.col("doc")
    fields = [
        payload_field(document, key).alias(name)
        for name, key in DOCUMENT_FIELDS.items()
    ]
    return parsed.select("id", *fields)


def existing_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null ids. Partial aggregation deduplicates before the shuffle."""
    return rows.select("id").filter("id IS NOT NULL").distinct()


def select_new_ids(ids: DataFrame, join_key: str, target: DataFrame) -> KeyFilter:
    """Build a filter for the distinct `ids` missing from `target`. Only ids are shuffled."""
    existing = existing_ids(target).selectExpr(f"id AS {join_key}", "false AS chosen")
    return KeyFilter(
        ids.join(existing, join_key, "left").fillna({"chosen": True}), [join_key]
    )


def skip_ingested(documents: DataFrame, bronze: DataFrame) -> KeyFilter:
    """Build a filter for documents not yet ingested into Bronze."""
    return select_new_ids(documents.select("doc_id"), "doc_id", bronze)


def cap_new_documents(id_filter: KeyFilter, max_records: int | None) -> KeyFilter:
    """Limit the filter to its `max_records` smallest selected ids. None means no limit.

    Uses distributed ranking because a sorted `limit` would send all candidates to a single task.
    """
    if max_records is None or id_filter.count <= max_records:
        return id_filter
    ranked = with_sort_position(id_filter.chosen, id_filter.keys)
    capped = ranked.selectExpr(
        *id_filter.keys, f"sort_position <= {max_records} AS chosen"
    )
    return KeyFilter(
        capped.unionByName(id_filter.marked.filter("NOT chosen")), id_filter.keys
    )


def encode_messages(documents: DataFrame) -> DataFrame:
    """Encode each document body as a UTF-8 JSON `payload`, with `_id` set to its id as a string.

    The rest of the body is unchanged. A body that is not a JSON object is treated as `{}`.
    """
    body = F.when(is_json_object(F.col("body")), F.col("body")).otherwise("{}")
    return documents.select(
        with_id(body, F.col("doc_id")).cast("binary").alias("payload")
    )


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate each payload, adding `raw_data`, `accepted` and `stated_id`.

    A message is accepted if it is valid UTF-8 containing a single standard JSON object.
    """
    document = with_pushdown_barrier(parse_id(F.col("raw_data")))
    parsed = with_raw_data(messages).select("*", document.alias("doc"))
    return parsed.selectExpr(
        "*", "doc IS NOT NULL AS accepted", "doc._id AS stated_id"
    ).drop("doc")


def with_raw_data(messages: DataFrame) -> DataFrame:
    """Add the decoded payload as `raw_data`, or null if it is not valid UTF-8."""
    return messages.withColumn("raw_data", decode_payload(F.col("payload")))


def to_bronze_rows(inspected: DataFrame) -> DataFrame:
    """Convert accepted messages to Bronze rows: id, raw text, partition and offset."""
    row_id = listing_id(F.col("stated_id")).alias("id")
    return inspected.filter("accepted").select(row_id, "raw_data", *LINEAGE_COLUMNS)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode valid messages into Bronze rows and drop the rest; see `get_rejected_messages`."""
    return to_bronze_rows(inspect_messages(messages))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages `decode_messages` drops, each with its first matching reason."""
    reason = (
        F.when(F.isnull("payload"), "null_payload")
        .when(F.isnull("raw_data"), "bad_utf8")
        .when(is_json(F.col("raw_data")), "not_object")
        .otherwise("bad_json")
    )
    payload_bytes = F.expr("bigint(octet_length(payload)) AS payload_bytes")
    rejected = inspect_messages(messages).filter("NOT accepted")
    return rejected.select(
        *LINEAGE_COLUMNS, "sent_at", reason.alias("reason"), payload_bytes
    )


def last_offsets(bronze: DataFrame) -> DataFrame:
    """Return the highest offset in Bronze for each topic partition."""
    return bronze.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("last_offset")
    )


def with_last_offset(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add Bronze's `last_offset` for each message's partition, or null if there is none."""
    return lookup_join(messages, last_offsets(bronze), ["kafka_partition"], "left")


def compute_load_counts(
    documents: DataFrame, messages: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return one row of dry-run counts: produced, skipped, loaded and dropped. Writes nothing."""
    existing = existing_ids(bronze).selectExpr("id AS doc_id", "'skipped' AS outcome")
    doc_outcomes = documents.join(existing, "doc_id", "left").selectExpr(
        "nvl(outcome, 'produced')"
    )
    pending = inspect_messages(
        with_last_offset(messages, bronze).filter(PENDING_CONDITION)
    )
    outcomes = doc_outcomes.union(
        pending.selectExpr("if(accepted, 'loaded', 'dropped')")
    )
    return outcomes.toDF("outcome").selectExpr(
        "count_if(outcome IN ('skipped', 'produced')) AS documents_read",
        "count_if(outcome = 'skipped') AS documents_skipped",
        "count_if(outcome = 'produced') AS documents_produced",
        "count_if(outcome IN ('loaded', 'dropped')) AS messages_waiting",
        "count_if(outcome = 'dropped') AS messages_dropped",
        "count_if(outcome IN ('produced', 'loaded')) AS rows_loaded",
    )


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Count messages, rejections, missing ids and bytes per `sent_at` hour. Supports streaming."""
    by_hour = inspect_messages(messages).groupBy(F.window("sent_at", "1 hour"))
    metrics = by_hour.agg(
        F.expr("count(*) AS message_count"),
        F.expr("count_if(accepted) AS accepted_count"),
        F.expr("count_if(NOT accepted) AS rejected_count"),
        F.expr("count_if(accepted AND stated_id IS NULL) AS missing_id_count"),
        F.expr("sum(nvl(octet_length(payload), 0)) AS payload_bytes"),
    )
    return metrics.selectExpr("window.start AS hour_start", "* EXCEPT (window)")
