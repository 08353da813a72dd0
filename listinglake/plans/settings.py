"""Pipeline run configuration and step reporting."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from listinglake.ml.forest import ForestSettings
from listinglake.ml.records import MODEL_VERSION
from listinglake.operators.anomalies import Z_THRESHOLD
from listinglake.operators.gold import MIN_QUALITY_SCORE
from listinglake.scale.parallelism import run_concurrently

log = logging.getLogger("listinglake.plans")


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run. The defaults process all pending data.

    run_ts: naive UTC timestamp recorded on every written row.
    max_documents: maximum number of new documents to publish; None publishes all.
    skip_known: skip documents that are already in Bronze.
    drain_seconds: time limit after which no new Bronze batch starts; None runs until caught up.
    rewind: replay the entire topic into Bronze.
    date_key: payload key holding the posted date. If unset, new rows have no posted date.
    min_score: minimum quality score for a row to be included in Gold.
    z_threshold: absolute z-score within a city above which a listing raises an alert.
    model_path: new directory to save the trained model in. If unset, only results are stored.
    """

    run_ts: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    max_documents: int | None = None
    skip_known: bool = True
    drain_seconds: float | None = None
    rewind: bool = False
    date_key: str | None = None
    min_score: float = MIN_QUALITY_SCORE
    z_threshold: float = Z_THRESHOLD
    model_version: str = MODEL_VERSION
    model_path: str | None = None
    forest: ForestSettings = ForestSettings()


@dataclass(frozen=True)
class StepReport:
    """A step's per-table counts of rows appended, inserted or replaced, plus other statistics."""

    step: str
    written: Mapping[str, int]
    figures: Mapping[str, object]


def report(step: str, written: Mapping[str, int], **stats: object) -> StepReport:
    """Log a step's row counts and statistics, and return them as a `StepReport`."""
    log.info("%s wrote %s", step, dict(written))
    for name, value in stats.items():
        log.info("%s %s: %s", step, name, value)
    return StepReport(step, written, stats)


def profile(
    df: DataFrame, **summaries: Callable[[DataFrame], DataFrame]
) -> dict[str, list]:
    """Compute summaries of `df` concurrently. Each is collected to the driver, so must be small."""
    actions = [summarize(df).collect for summarize in summaries.values()]
    return dict(zip(summaries, run_concurrently(df.sparkSession, *actions)))
