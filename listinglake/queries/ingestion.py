"""Queries for publishing source documents to the topic and ingesting them into Bronze."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.functions.parsing import TITLE_KEY
from listinglake.operators import bronze, ingest
from listinglake.operators.silver import with_document
from listinglake.plans import loading, maintenance
from listinglake.plans.runs import run_steps
from listinglake.plans.settings import RunSettings, StepReport
from listinglake.queries.common import RUN_TIME, SETTINGS
from listinglake.scale.ranking import with_sort_position
from listinglake.sources.exports import (
    read_table,
    replay_as_stream,
    create_scratch_warehouse,
)
from listinglake.sources.services import read_mongodb_documents, get_kafka_topic
from listinglake.sources.topics import FolderTopic
from listinglake.streaming.landing import load_bronze
from listinglake.streaming.runner import StreamLimits
from listinglake.warehouse.schemas import BRONZE, DOCUMENTS, TOPIC

MAX_DOCUMENTS = 10_000
DRAIN_SECONDS = 60


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the eleven text fields needed for cleaning from each source document."""
    return ingest.extract_document_fields(read_table(spark, data_dir, DOCUMENTS))


def publish_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish documents not yet in Bronze to an empty topic and summarize each message."""
    messages, _ = _publish(spark, data_dir, SETTINGS)
    return with_document(ingest.with_raw_data(messages)).selectExpr(
        "document._id AS id",
        "size(document) AS member_count",
        "size(document) - size(array_compact(map_values(document))) AS null_count",
        f"document['{TITLE_KEY}'] AS title",
        "raw_data AS message",
    )


def publish_capped_batch(
    spark: SparkSession, data_dir: str, max_documents: int | None = MAX_DOCUMENTS
) -> DataFrame:
    """Publish one capped batch; return its ids with sort positions and the remaining backlog."""
    messages, report = _publish(
        spark, data_dir, replace(SETTINGS, max_documents=max_documents)
    )
    published = with_sort_position(
        ingest.decode_messages(messages).select("id"), ["id"]
    )
    return published.withColumn(
        "left_over", F.lit(report.figures["left_over"]).cast("bigint")
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents produced or skipped and messages loaded or dropped for one ingestion run."""
    return ingest.compute_load_counts(
        read_table(spark, data_dir, DOCUMENTS),
        read_table(spark, data_dir, TOPIC),
        read_table(spark, data_dir, BRONZE),
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages rejected by the Bronze load, with reasons, to help trace faulty producers."""
    return ingest.get_rejected_messages(read_table(spark, data_dir, TOPIC))


def drain_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into an empty Bronze table and return that table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_bronze(replay_as_stream(spark, data_dir, TOPIC), warehouse, RUN_TIME)
    return warehouse.bronze.read()


def drain_until_timeout(
    spark: SparkSession, data_dir: str, seconds: float = DRAIN_SECONDS
) -> DataFrame:
    """Load an empty Bronze table until the topic is idle or the timeout expires, and return it.

    `caught_up` indicates which occurred. Unread messages can be resumed from the saved offsets.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    result = load_bronze(
        replay_as_stream(spark, data_dir, TOPIC),
        warehouse,
        RUN_TIME,
        StreamLimits(seconds),
    )
    return warehouse.bronze.read().withColumn("caught_up", F.lit(result.caught_up))


def resume_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from Bronze's last offsets, restart after one batch, and return the appended rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    messages = replay_as_stream(spark, data_dir, TOPIC)
    load_bronze(messages, warehouse, RUN_TIME, StreamLimits(batches=1))
    load_bronze(messages, warehouse, RUN_TIME)
    return warehouse.bronze.read_appended()


def replay_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic, append it to Bronze, and return row counts per Kafka partition."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    existing = warehouse.bronze.read().withColumn("is_new", F.lit(False))
    load_bronze(
        replay_as_stream(spark, data_dir, TOPIC), warehouse, RUN_TIME, rewind=True
    )
    return (
        existing.union(
            warehouse.bronze.read_appended().withColumn("is_new", F.lit(True))
        )
        .groupBy(*ingest.LINEAGE_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_new) AS old_rows"),
            F.expr("count_if(is_new) AS new_rows"),
        )
        .groupBy("kafka_partition")
        .agg(
            F.expr("sum(old_rows) AS rows_before"),
            F.expr("sum(new_rows) AS rows_appended"),
            F.expr("sum(if(old_rows > 0, new_rows, 0)) AS rows_reloaded"),
            F.expr("sum(old_rows + new_rows) AS rows_after"),
            F.expr("count(*) AS distinct_offsets"),
        )
    )


def load_from_live_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish MongoDB documents to Kafka, consume the topic, and return the Bronze rows.

    Services are configured in the Spark session (see `sources.services`). An unconfigured service
    falls back to the export; `document_source` and `broker` record which was used.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, TOPIC)
    mongo_docs = read_mongodb_documents(spark)
    kafka_topic = get_kafka_topic(spark)
    documents = (
        read_table(spark, data_dir, DOCUMENTS) if mongo_docs is None else mongo_docs
    )
    topic = kafka_topic or FolderTopic(warehouse.table(TOPIC))
    run_steps(warehouse, SETTINGS, ("publish", "bronze"), documents, topic)
    source_columns = {
        "document_source": F.lit("export" if mongo_docs is None else "mongodb"),
        "broker": F.lit("kafka" if kafka_topic else "folder"),
    }
    return warehouse.bronze.read().withColumns(source_columns)


def bronze_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze's row count, distinct id count, and first and last ingestion timestamps."""
    return bronze.bronze_stats(read_table(spark, data_dir, BRONZE))


def approx_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct listings ingested into Bronze."""
    return bronze.estimate_daily_unique_ids(read_table(spark, data_dir, BRONZE))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze's consumer lag per topic partition and any offsets lost to retention."""
    messages = read_table(spark, data_dir, TOPIC)
    return bronze.partition_lag(read_table(spark, data_dir, BRONZE), messages)


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in Bronze and count the missing messages that a replay would recover."""
    messages = read_table(spark, data_dir, TOPIC)
    return bronze.find_offset_gaps(read_table(spark, data_dir, BRONZE), messages)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite Bronze to deduplicate replayed messages and report each message's copy count."""
    return maintenance.compact_bronze(create_scratch_warehouse(spark, data_dir, BRONZE))


def _publish(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> tuple[DataFrame, StepReport]:
    """Publish to an empty topic; return its messages and the step's report."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE)
    topic = FolderTopic(warehouse.table(TOPIC))
    documents = read_table(spark, data_dir, DOCUMENTS)
    report = loading.publish_documents(documents, topic, warehouse, settings)
    return topic.read(), report
