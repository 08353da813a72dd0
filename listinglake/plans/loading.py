"""Ingestion steps: publish documents to the topic, load Bronze and clean into Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators import ingest, silver
from listinglake.operators.bronze import bronze_stats
from listinglake.plans.settings import RunSettings, StepReport, log, profile, report
from listinglake.scale.parallelism import repartition_if_small
from listinglake.sources.topics import Topic
from listinglake.streaming.landing import load_bronze
from listinglake.streaming.runner import StreamLimits
from listinglake.warehouse import Warehouse
from listinglake.warehouse.schemas import BRONZE, SILVER, TOPIC


def publish_documents(
    documents: DataFrame, topic: Topic, warehouse: Warehouse, settings: RunSettings
) -> StepReport:
    """Publish documents not yet in Bronze to the topic, lowest ids first if a limit is set.

    Selection uses only the ids. Payloads are read afterwards, for the selected documents.
    """
    bronze = warehouse.bronze.read().filter(F.lit(settings.skip_known))
    new_ids = ingest.skip_ingested(documents, bronze)
    selected = ingest.cap_new_documents(new_ids, settings.max_documents)
    produced = 0
    if selected.count:
        batch_df = repartition_if_small(
            selected.pick(documents, unique_keys=True), selected.count
        )
        produced = topic.publish(ingest.encode_messages(batch_df), settings.run_ts)
    skipped = new_ids.others
    remaining = new_ids.count - selected.count
    if remaining:
        log.warning(
            "The run is incomplete: the cap leaves %d documents unpublished", remaining
        )
    return report(
        "publish",
        {TOPIC.name: produced},
        produced=produced,
        skipped=skipped,
        left_over=remaining,
    )


def drain_topic(
    topic: Topic, warehouse: Warehouse, settings: RunSettings
) -> StepReport:
    """Load pending messages into Bronze until the topic is idle or the time limit is reached."""
    limits = StreamLimits(seconds=settings.drain_seconds)
    result = load_bronze(
        topic.stream(), warehouse, settings.run_ts, limits, settings.rewind
    )
    if not result.caught_up:
        log.warning(
            "The run is incomplete: messages are still waiting. Load them before publishing "
            "again, or their documents will be sent a second time"
        )
    return report(
        "bronze",
        {BRONZE.name: result.counts["loaded"]},
        dropped=result.counts["dropped"],
        caught_up=result.caught_up,
        **profile(warehouse.bronze.read(), stats=bronze_stats),
    )


def append_silver(warehouse: Warehouse, settings: RunSettings) -> StepReport:
    """Clean Bronze rows whose ids are not yet in Silver and append them atomically.

    Existing rows are never updated. With no pending rows, payload reads and the write are skipped.
    """
    warehouse.create(SILVER)
    bronze = warehouse.bronze.read()
    table = warehouse.silver
    pending = silver.pending_ids(bronze, table.read())
    appended = 0
    if pending_count := silver.count_pending(pending):
        raw_df = repartition_if_small(
            silver.pending_bronze(bronze, pending), pending_count
        )
        appended = table.append(
            silver.clean_listings(raw_df, settings.date_key), settings.run_ts
        )
    stats = profile(
        table.read(), stats=silver.silver_stats, quality=silver.quality_distribution
    )
    return report("silver", {SILVER.name: appended}, pending=pending_count, **stats)
