"""Run a streaming query over all available data, with idempotent batch writes."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Event
from traceback import format_exception_only
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from listinglake.scale.joins import Lookup
from listinglake.warehouse.folders import AppendOnlyFolder

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.02
_STOP_WAIT_MILLISECONDS = 10_000

# Takes a micro-batch and a load ID that is stable across retries of that batch.
BatchWriter = Callable[[DataFrame, str], Mapping[str, int]]


@dataclass(frozen=True)
class StreamLimits:
    """Time and batch limits for stopping early. The first batch always runs, to ensure progress."""

    seconds: float | None = None
    batches: int | None = None

    def reached(self, elapsed_seconds: float, batch_count: int) -> bool:
        time_limit_reached = (
            self.seconds is not None and elapsed_seconds >= self.seconds
        )
        batch_limit_reached = self.batches is not None and batch_count >= self.batches
        return time_limit_reached or batch_limit_reached


UNLIMITED = StreamLimits()


@dataclass
class StreamRunResult:
    """Result of `run_available_batches`: batch count, summed metrics and whether it caught up."""

    batches: int = 0
    counts: Counter = field(default_factory=Counter)
    caught_up: bool = False


def run_available_batches(
    stream_df: DataFrame,
    folder: str,
    write_batch: BatchWriter,
    limits: StreamLimits = UNLIMITED,
    state_partitions: int | None = None,
) -> StreamRunResult:
    """Resume from the checkpoint in `folder`, process all available data, then stop.

    Runs a single streaming query. Once a limit is reached it stops before the next batch, so no
    work is discarded and a time limit is exceeded by at most one batch. A streaming aggregation
    passes only updated groups to `write_batch` and uses `state_partitions` state store partitions.
    """
    spark = stream_df.sparkSession
    result = StreamRunResult()
    query_id = Future()
    stop_event = Event()
    start_time = time.monotonic()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if result.batches and limits.reached(
            time.monotonic() - start_time, result.batches
        ):
            stop_event.set()
            _block_until_stopped(spark)
        result.counts.update(write_batch(batch_df, f"{query_id.result()}-{batch_id}"))
        result.batches += 1

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    with _shuffle_partitions(spark, state_partitions):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query_id.set_result(query.id)
        while not stop_event.is_set() and not query.awaitTermination(_POLL_SECONDS):
            pass
    finally:
        query.stop()
    result.caught_up = not stop_event.is_set()
    log.info("stream %s: %s", folder, result)
    return result


def get_or_create_snapshot_lookup(
    folder: str, df: DataFrame, keys: Sequence[str]
) -> Lookup:
    """Return a lookup over a snapshot of `df`, saved in `folder` on the first call.

    A stream that modifies the snapshotted table cannot recompute the original rows after a restart.
    """
    snapshot_dir = AppendOnlyFolder(df.sparkSession, folder)
    if not snapshot_dir.names("start"):
        snapshot_dir.publish("start", df.write.parquet)
    snapshot_df = df.sparkSession.read.schema(df.schema).parquet(snapshot_dir / "start")
    return Lookup(snapshot_df, keys, stored=True)


def _block_until_stopped(spark: SparkSession) -> NoReturn:
    """Block the stream's thread until `stop` interrupts it. Returning would commit the batch."""
    try:
        spark._jvm.java.lang.Thread.sleep(_STOP_WAIT_MILLISECONDS)
    except Py4JJavaError as exc:
        # Spark detects a graceful stop from these two lines. The Java trace would overflow its regex.
        summary_lines = "".join(format_exception_only(exc)).splitlines()[:2]
        raise InterruptedError(" ".join(summary_lines)) from None
    raise TimeoutError("The stream has reached its limit")


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily set shuffle partitions, which fix a stream's state partition count at startup."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    if count:
        spark.conf.set(config_key, count)
    try:
        yield
    finally:
        if count:
            spark.conf.set(config_key, original_value)
