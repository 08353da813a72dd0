"""Streaming ingestion from the topic into Bronze and Silver, with hourly ingestion metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from listinglake.operators import ingest
from listinglake.operators.silver import clean_listings
from listinglake.streaming.runner import (
    UNLIMITED,
    StreamRunResult,
    StreamLimits,
    get_or_create_snapshot_lookup,
    run_available_batches,
)
from listinglake.streaming.upserts import keep_current
from listinglake.warehouse import Warehouse
from listinglake.warehouse.folders import AppendOnlyFolder
from listinglake.warehouse.schemas import TableSchema
from listinglake.warehouse.table import Table

INGEST_HOURS = TableSchema(
    "ingest_hours",
    "landing",
    """hour_start timestamp_ntz, message_count bigint, accepted_count bigint,
    rejected_count bigint, missing_id_count bigint, payload_bytes bigint""",
    ("hour_start",),
)

# Checkpoint directory suffix for a full topic replay, which ignores the offsets already in Bronze.
_FULL_REPLAY_SUFFIX = "-whole"


def load_bronze(
    messages: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    limits: StreamLimits = UNLIMITED,
    rewind: bool = False,
) -> StreamRunResult:
    """Append each parseable message to Bronze exactly once, and count loaded and dropped messages.

    The first run starts each partition after its highest offset in Bronze; later runs resume from
    the checkpoint. `rewind` starts a full replay of the topic, which appends previously loaded
    messages again. If a replay is interrupted, the next regular run completes it.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> dict[str, int]:
        return append_bronze(batch_df, warehouse.bronze, run_ts, load_id)

    return run_available_batches(
        *_resolve_bronze_checkpoint(messages, warehouse, rewind), write_batch, limits
    )


def append_bronze(
    inspected_df: DataFrame, bronze: Table, run_ts: datetime, load_id: str
) -> dict[str, int]:
    """Append a batch's accepted messages to Bronze, unless `load_id` is already committed."""
    if bronze.has_load(load_id):
        return {"loaded": 0, "dropped": 0}
    metrics = Observation()
    observed_df = inspected_df.observe(
        metrics, F.expr("count_if(NOT accepted) AS dropped")
    )
    return {
        "loaded": bronze.append(ingest.to_bronze_rows(observed_df), run_ts, load_id),
        **metrics.get,
    }


def load_bronze_and_silver(
    messages: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    limits: StreamLimits = UNLIMITED,
) -> StreamRunResult:
    """Load messages into Bronze and append cleaned new listings to Silver in the same batch.

    A listing is new if its ID was not in Silver when the stream first started. All its versions
    are kept, as in a single batch run, so the result is independent of batch boundaries. The
    checkpoint is shared with `load_bronze`, so either job can resume from the other.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    folder = warehouse.stream_folder("silver_ids")
    existing_ids = get_or_create_snapshot_lookup(
        folder, ingest.existing_ids(silver.read()), ["id"]
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> dict[str, int]:
        counts = append_bronze(batch_df, bronze, run_ts, load_id)
        appended_df = bronze.read_appended(load_id)
        new_df = existing_ids.narrowed_to(appended_df).attach(appended_df, "left_anti")
        return {
            **counts,
            "cleaned": silver.append(clean_listings(new_df), run_ts, load_id),
        }

    return run_available_batches(
        *_resolve_bronze_checkpoint(messages, warehouse), write_batch, limits
    )


def monitor_ingest(
    messages: DataFrame, warehouse: Warehouse, limits: StreamLimits = UNLIMITED
) -> StreamRunResult:
    """Upsert the topic's hourly ingestion metrics into `INGEST_HOURS`.

    There is no watermark, so late messages are always counted. The state holds one row per hour.
    """
    table = warehouse.table(INGEST_HOURS)
    folder = warehouse.stream_folder(INGEST_HOURS.name)
    return keep_current(ingest.hourly_volume(messages), table, folder, limits=limits)


def _resolve_bronze_checkpoint(
    messages: DataFrame, warehouse: Warehouse, rewind: bool = False
) -> tuple[DataFrame, str]:
    """Return the inspected messages and checkpoint directory of the current pass over the topic."""
    bronze_df = warehouse.bronze.read()
    stream_root = AppendOnlyFolder(warehouse.spark, warehouse.stream_folder("bronze"))
    pass_names = stream_root.names("pass-*")
    if rewind or not pass_names:
        full_replay = rewind or not bronze_df.inputFiles()
        pass_names.append(
            f"pass-{len(pass_names):06d}" + (_FULL_REPLAY_SUFFIX if full_replay else "")
        )
        stream_root.make(pass_names[-1])
    folder = stream_root / pass_names[-1]
    if not folder.endswith(_FULL_REPLAY_SUFFIX):
        offsets = ingest.last_offsets(bronze_df)
        offset_lookup = get_or_create_snapshot_lookup(
            f"{folder}/offsets", offsets, ["kafka_partition"]
        )
        messages = offset_lookup.attach(messages, "left").filter(
            ingest.PENDING_CONDITION
        )
    return ingest.inspect_messages(messages).drop("payload", "sent_at"), folder
