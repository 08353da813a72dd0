"""Mix sources to target weights in fixed-length blocks. In this module, one token is one word.

Each source's documents are concatenated in pseudorandom order and split into blocks. Every output
shard samples how many of its slots each source fills, a permutation of the source's block indexes
selects the blocks, and blocks are joined to slots by index. These steps shuffle only sizes; the
text is re-read when blocks or documents are requested.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.llm.block_draws import (
    SLOT_SCHEMA,
    BlockSampler,
    allocate_capped_targets,
)
from listinglake.llm.execution import (
    apply_batch_udf,
    group_count,
    checkpoint_with_metrics,
    sanitized_text,
)
from listinglake.llm.words import Words

# Per-source weights and targets are held on the driver. Exceeding this limit raises a ValueError.
MAX_SOURCES = 100_000

_SHARDS_PER_TASK = 64
_WORD_WITH_TRAILING_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_PLACEMENT_COLUMNS = (
    "doc_id",
    "source",
    "row_hash",
    "size",
    "source_size",
    "target",
    "place",
)

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    budget: output size as a multiple of the corpus size.
    max_epochs: maximum number of times a source, and therefore any word in it, may be used.
    block_tokens, shard_blocks: words per block and blocks per output shard.
    """

    budget: float = 1.5
    max_epochs: float = 2
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class Mix:
    """A source mix. `spans` has one row per document span in a slot and one per unsampled span."""

    docs: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and words sampled (`taken`)."""
        usage_df = self.spans.groupBy(*_PLACEMENT_COLUMNS).agg(
            F.sum("words").alias("taken")
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return one block per `shard` and `slot`, with source, epoch, words, doc_ids and text."""
        pieces_df = self._with_pieces().selectExpr(
            "row", "inline(arrays_zip(spans, pieces))"
        )
        sorted_parts = F.expr(
            "sort_array(collect_list(struct(spans.at, row.doc_id, pieces))) AS parts"
        )
        by_slot = pieces_df.groupBy(
            "spans.shard", "spans.slot", "row.source", "spans.epoch"
        )
        packed_df = by_slot.agg(F.sum("spans.words").alias("words"), sorted_parts)
        text = F.array_join("parts.pieces", "\n")
        return packed_df.withColumns(
            {"doc_ids": F.col("parts.doc_id"), "text": text}
        ).drop("parts")

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled words.

        Fully sampled texts and all other columns are unchanged.
        """
        sampled_df = self._with_pieces("epoch")
        text = F.when(F.col("is_whole"), F.col("row.text")).otherwise(
            F.array_join("pieces", "")
        )
        return sampled_df.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _with_pieces(self, *group_cols: str) -> DataFrame:
        """Join each input `row` to its sampled `spans` and extract their text, shuffling rows once.

        Identical rows are deduplicated before the join. Their spans are still grouped by `place`,
        so each span list is bounded by the length of a single text.
        """
        span = F.struct("first_word", "words", "at", "shard", "slot", "epoch")
        join_key = F.struct("doc_id", "row_hash").alias("key")
        grouped_spans = self.spans.filter("words > 0").groupBy(
            join_key, "place", *group_cols
        )
        grouped_spans = grouped_spans.agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.expr("sum(words) = max(size) AS is_whole"),
        )
        hashed_df = self.docs.select("doc_id", _row_hash(), F.struct("*").alias("row"))
        row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        deduped_df = (
            hashed_df.select(join_key, "row")
            .withColumn("copy", row_num)
            .filter("copy = 1")
        )
        joined_df = grouped_spans.join(deduped_df, "key")
        # The outer transform binds the word array so each text is split once, not once per span.
        words = F.regexp_extract_all("row.text", F.lit(_WORD_WITH_TRAILING_SPACE), 0)
        return joined_df.withColumn(
            "pieces", F.transform(F.array(words), _slice_spans)[0]
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Mix rows with `doc_id`, `text` and `source`, independently of row order and partitioning.

    `weights` is either a mapping from source to weight (default 0) or a sequence cycled over the
    sources in code point order. Each source supplies its target rounded to the nearest word, so
    its last block in an epoch and its last block in the mix may be partial.

    A null source is treated as a regular source and sorts last. Null or empty texts have size 0
    and are never sampled. Duplicate rows and rows with a null id count as separate documents.
    """
    spark = docs.sparkSession
    size = apply_batch_udf(spark, _word_counts, "bigint", sanitized_text()).alias(
        "size"
    )
    sizes_df, _ = checkpoint_with_metrics(
        docs.select("doc_id", "source", _row_hash(), size)
    )
    sources = _compute_source_targets(sizes_df, weights, settings)
    sampler = BlockSampler(
        sources["source_size"].to_numpy(),
        np.rint(sources["target"].to_numpy()).astype(np.int64),
        settings.block_tokens,
        settings.shard_blocks,
        settings.seed,
    )

    def generate_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(sampler.slots, batch["id"].to_pylist())

    num_tasks = group_count(spark, sampler.shards, _SHARDS_PER_TASK)
    # Without the hint, Spark estimates the slots' size from the small shard range and broadcasts them.
    slots_df = (
        spark.range(sampler.shards, numPartitions=num_tasks)
        .mapInArrow(generate_slots, SLOT_SCHEMA)
        .hint("merge")
    )
    offsets_df = _assign_source_offsets(
        sizes_df, spark.createDataFrame(sources), settings.seed
    )
    return Mix(docs, _assign_spans(offsets_df, slots_df, settings.block_tokens))


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, settings: MixSettings
) -> pa.Table:
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    sources = totals_df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    if isinstance(weights, Mapping):
        weights = [weights.get(row.source, 0) for row in sources]
    weights, sizes = list(islice(cycle(weights), len(sources))), [
        row.size for row in sources
    ]
    if len(weights) < len(sources) or min(weights, default=0) < 0:
        raise ValueError("Every source needs a weight of 0 or more")
    targets = allocate_capped_targets(
        sizes, weights, settings.budget * sum(sizes), settings.max_epochs
    )
    return pa.table(
        {
            "name": pa.array([row.source for row in sources], pa.string()),
            "source_number": np.arange(len(sources)),
            "source_size": np.array(sizes, np.int64),
            "target": np.array(targets, np.float64),
            "cells": np.array([isqrt(row.rows) for row in sources], np.int64),
        }
    )


def _assign_source_offsets(
    sizes_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Add each row's word offset (`start`) and unique id (`place`) within its source.

    A source of n rows is hashed into sqrt(n) buckets. Running totals are computed within each
    bucket and then across buckets, which limits each window partition to about sqrt(n) rows.
    """
    df = sizes_df.join(F.broadcast(sources_df), F.expr("source <=> name"))
    df = df.withColumn("draw", F.xxhash64("row_hash", F.lit(seed)))
    df = df.withColumn("cell", F.pmod("draw", "cells"))
    buckets_df = df.groupBy("source_number", "cell").agg(F.sum("size").alias("total"))
    running_total = F.sum("total").over(
        Window.partitionBy("source_number").orderBy("cell")
    )
    buckets_df = buckets_df.select(
        "source_number", "cell", (running_total - F.col("total")).alias("before")
    )
    bucket_window = Window.partitionBy("source_number", "cell").orderBy(
        "draw", "doc_id", "size"
    )
    running_size = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(buckets_df, ["source_number", "cell"]).withColumns(
        {
            "start": F.col("before") + running_size - F.col("size"),
            "place": F.row_number().over(bucket_window) * F.col("cells")
            + F.col("cell"),
        }
    )


def _assign_spans(
    offsets_df: DataFrame, slots_df: DataFrame, block_size: int
) -> DataFrame:
    """Split documents into spans, each with a slot, block offset `at`, `first_word` and `words`."""
    last_block = f"(start + greatest(size - 1, 0)) div {block_size}"
    block = F.expr(f"explode(sequence(start div {block_size}, {last_block}))")
    spans_df = offsets_df.withColumn("block", block).join(
        slots_df, ["source_number", "block"], "left"
    )
    span_start = f"greatest(start, block * {block_size})"
    span_end = f"least(start + size, block * {block_size} + nvl(filled, 0))"
    return spans_df.selectExpr(
        *_PLACEMENT_COLUMNS,
        "shard",
        "slot",
        "epoch",
        f"{span_start} - block * {block_size} AS at",
        f"{span_start} - start AS first_word",
        f"greatest({span_end} - {span_start}, 0) AS words",
    )


def _slice_spans(words: Column) -> Column:
    def extract_span_text(span: Column) -> Column:
        span_words = F.slice(
            words, (span.first_word + 1).cast("int"), span.words.cast("int")
        )
        return F.array_join(span_words, "")

    return F.transform("spans", extract_span_text)


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text").alias("row_hash")


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(Words.of(texts).counts)
