"""Profiling and maintenance of the raw, append-only Bronze layer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.operators.ingest import (
    PENDING_CONDITION,
    LINEAGE_COLUMNS,
    inspect_messages,
    with_last_offset,
)

# Gap detection processes offsets in blocks of about a million to bound the rows per task.
OFFSET_BLOCK_BITS = 20

# The theta sketch is exact up to 2^14 distinct ids, with about 0.8% relative error beyond that.
_SKETCH_BITS = 14


def bronze_stats(bronze: DataFrame) -> DataFrame:
    """Return the row count, exact distinct id count, and first and last ingestion times."""
    return bronze.selectExpr(
        "count(*) AS total_records",
        "count(DISTINCT id) AS unique_ids",
        "min(ingested_at) AS first_ingestion",
        "max(ingested_at) AS last_ingestion",
    )


def estimate_daily_unique_ids(bronze: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct id counts, per ingestion date and cumulative.

    One pass builds a theta sketch of bounded size per day. The cumulative estimates merge those
    sketches, so the only window runs over one row per calendar day.
    """
    id_hash = F.expr("if(id IS NULL, NULL, xxhash64(id))")
    daily_stats = bronze.groupBy(F.expr("date(ingested_at) AS ingested_on")).agg(
        F.expr("count(*) AS record_count"),
        F.theta_sketch_agg(id_hash, _SKETCH_BITS).alias("ids"),
    )
    cumulative_window = Window.orderBy("ingested_on").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # A self-union trims the sketch to its nominal size, making it independent of row order.
    daily_sketch = F.theta_union("ids", "ids", _SKETCH_BITS)
    cumulative_sketch = F.theta_union_agg("ids", _SKETCH_BITS).over(cumulative_window)
    return daily_stats.select(
        "ingested_on",
        "record_count",
        F.sum("record_count").over(cumulative_window).alias("records_to_date"),
        F.theta_sketch_estimate(daily_sketch).alias("unique_ids"),
        F.theta_sketch_estimate(cumulative_sketch).alias("unique_ids_to_date"),
    )


def deduplicate_messages(bronze: DataFrame) -> DataFrame:
    """Return one row per message, with its earliest ingestion time and a `copies` count."""
    messages = bronze.groupBy("id", "raw_data", "source", *LINEAGE_COLUMNS)
    deduped = messages.agg(
        F.min("ingested_at").alias("ingested_at"), F.count("*").alias("copies")
    )
    return deduped.select(*bronze.columns, "copies")


def partition_lag(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Report consumer lag per topic partition: pending messages and their earliest send time.

    `expired_offsets` counts offsets between Bronze's last offset and the oldest retained message,
    which the topic dropped before they were ingested. No payload is read.
    """
    return (
        with_last_offset(messages, bronze)
        .groupBy("kafka_partition")
        .agg(
            F.expr("max(last_offset) AS last_loaded_offset"),
            F.expr("max(kafka_offset) AS last_topic_offset"),
            F.expr(f"count_if({PENDING_CONDITION}) AS waiting_messages"),
            F.expr(f"min(sent_at) FILTER (WHERE {PENDING_CONDITION}) AS waiting_since"),
            F.expr(
                "greatest(min(kafka_offset) - max(last_offset) - 1, 0) AS expired_offsets"
            ),
        )
    )


def find_offset_gaps(
    bronze: DataFrame, messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS
) -> DataFrame:
    """Find gaps between stored offsets and count the missing messages still on the topic.

    Stored offsets and retained messages are sorted together, which avoids enumerating gaps or
    using a range join. Sorting is done per block of offsets, because one Kafka partition may hold
    much of the table. Only the open-ended ranges at block boundaries are then merged.
    """
    stored = bronze.selectExpr(
        *LINEAGE_COLUMNS, "true AS is_stored", "false AS accepted"
    )
    retained = inspect_messages(messages).selectExpr(
        *LINEAGE_COLUMNS, "false AS is_stored", "accepted"
    )
    offsets = (
        stored.unionByName(retained)
        .groupBy(*LINEAGE_COLUMNS)
        .agg(
            F.expr("bool_or(is_stored) AS is_stored"),
            F.expr("bool_or(accepted) AS accepted"),
        )
    )

    block_window = Window.partitionBy("kafka_partition", "block").orderBy(
        "kafka_offset"
    )
    ranges = (
        offsets.selectExpr(
            "*",
            f"shiftright(kafka_offset, {block_bits}) AS block",
            "if(is_stored, kafka_offset, NULL) AS above",
        )
        .withColumn(
            "below",
            F.max("above").over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("kafka_partition", "block", "below")
        .agg(
            F.expr("max(above) AS above"),
            F.expr("count_if(NOT is_stored) AS on_topic"),
            F.expr("count_if(NOT is_stored AND accepted) AS recoverable"),
        )
        .selectExpr(
            "*", "max(above) OVER (PARTITION BY kafka_partition, block) AS block_last"
        )
        .filter("below IS NULL OR above IS NULL OR above > below + 1")
    )

    # Closed ranges stay grouped by block. A Kafka partition's open-ended ranges share a null
    # `closed_in`, so they can be merged across blocks.
    merge_window = Window.partitionBy("kafka_partition", "closed_in").orderBy(
        "block", "below"
    )
    prev_offset = F.max("block_last").over(
        merge_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = (
        ranges.selectExpr(
            "*", "if(below IS NULL OR above IS NULL, NULL, block) AS closed_in"
        )
        .withColumn("below", F.coalesce("below", prev_offset))
        .groupBy("kafka_partition", "closed_in", "below")
        .agg(
            F.expr("max(above) AS above"),
            F.expr("sum(on_topic) AS on_topic"),
            F.expr("sum(recoverable) AS recoverable"),
        )
    )
    return gaps.filter("above > below + 1").selectExpr(
        "kafka_partition",
        "below + 1 AS first_missing",
        "above - 1 AS last_missing",
        "above - below - 1 AS missing_count",
        "on_topic",
        "recoverable",
    )
