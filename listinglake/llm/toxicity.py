"""Toxicity scoring with a subword classifier trained on a size-limited sample."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.llm.execution import (
    apply_batch_udf,
    prepare_workers,
    checkpoint_with_metrics,
    sanitized_text,
)
from listinglake.llm.subwords import (
    Bags,
    SubwordClassifier,
    TrainingSettings,
    fit_classifier,
)

TOXICITY_THRESHOLD = 0.7
SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 6 * 1024 * 1024

# Texts above this fraction of the byte budget are sampled last so they cannot displace the others.
_OVERSIZED_TEXT_FRACTION = 0.05


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    settings: TrainingSettings = TrainingSettings(),
) -> SubwordClassifier:
    """Train a classifier on `training_sample`. With no examples, it predicts all text as non-toxic.

    Training runs in one task, with memory bounded by the sample size. Only the model is collected
    to the driver.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            texts, toxic = pa.concat_batches(batches).columns
            model = fit_classifier(texts, toxic.to_numpy(), settings)
            yield pa.record_batch({"model": [model.to_bytes()]})

    prepare_workers(docs.sparkSession)
    sample = training_sample(docs, labels, sample_rows, sample_bytes, settings.seed)
    if model_rows := sample.mapInArrow(fit_partition, "model binary").collect():
        return SubwordClassifier.from_bytes(model_rows[0].model)
    return fit_classifier(pa.array([], pa.string()), np.zeros(0, int), settings)


def training_sample(
    docs: DataFrame, labels: DataFrame, sample_rows: int, sample_bytes: int, seed: int
) -> DataFrame:
    """Return a stratified sample of (text, toxic) rows in a single partition.

    Whole documents are sampled by ID hash, up to `sample_rows` rows and `sample_bytes` bytes per
    class. The rows and their order are deterministic regardless of input partitioning.

    `labels` has columns (doc_id, toxic). Null IDs and labels other than 0 or 1 are ignored, and
    conflicting labels resolve to toxic. Documents are deduplicated by ID, keeping the text that
    sorts first. The byte budget is applied to sizes alone, so only selected texts are shuffled to
    the final task.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    )
    non_toxic, toxic = (
        valid_labels.filter(F.col("toxic") == label).orderBy("draw").limit(sample_rows)
        for label in (0, 1)
    )
    size_bytes = F.octet_length("text") + 1
    candidates, _ = checkpoint_with_metrics(
        docs.select("doc_id", sanitized_text())
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic", "draw")
        .agg(F.min("text").alias("text"))
        .filter(size_bytes <= sample_bytes)
    )
    is_oversized = F.col("size") > sample_bytes * _OVERSIZED_TEXT_FRACTION
    class_window = Window.partitionBy("toxic").orderBy(is_oversized, "draw", "doc_id")
    selected_ids = (
        candidates.withColumn("size", size_bytes)
        .select("doc_id", F.sum("size").over(class_window).alias("spent"))
        .filter(F.col("spent") <= sample_bytes)
    )
    sample = candidates.join(F.broadcast(selected_ids), "doc_id").repartition(1)
    return sample.sortWithinPartitions("toxic", "spent").select("text", "toxic")


def score_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, otherwise 0) columns.

    The score depends only on the text and requires no shuffle. Null or empty text is scored from
    the model's bias alone.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(Bags.of(texts)), pa.float64())

    scored = docs.withColumn(
        "score",
        apply_batch_udf(docs.sparkSession, score_batch, "double", sanitized_text()),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic_documents(
    docs: DataFrame, model: SubwordClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")
