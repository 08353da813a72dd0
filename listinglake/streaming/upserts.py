"""Streaming upserts from Silver into keyed tables. Late rows are never dropped.

Each stream reads one `generation` of Silver from the beginning. After Silver is rewritten, callers
pass the new generation's stream and name, and the results are recomputed from scratch.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators import market
from listinglake.operators.gold import apply_quality_gate, tally_best_rows
from listinglake.operators.trends import price_trends
from listinglake.scale.joins import Lookup
from listinglake.streaming.runner import (
    UNLIMITED,
    StreamRunResult,
    StreamLimits,
    get_or_create_snapshot_lookup,
    run_available_batches,
)
from listinglake.warehouse import Warehouse
from listinglake.warehouse.folders import AppendOnlyFolder
from listinglake.warehouse.schemas import MARKET, SILVER, TRENDS, TableSchema
from listinglake.warehouse.table import FIRST_GENERATION, Table

# The Silver columns read by the market and trends streams.
MARKET_INPUTS = (*market.SEGMENT_KEY, "price", "area", "bedrooms", "data_quality_score")
TREND_INPUTS = ("city", "posted_date", "price", "area", "data_quality_score")

BEST_LISTINGS = TableSchema(
    "best_listings", "cleaned", f"{SILVER.ddl}, rows_seen bigint", ("id",)
)

MARKET_HISTOGRAM = TableSchema(
    "market_histogram",
    "streams",
    """part int, city string, district string, property_type string, price double,
    listings bigint, rate_sum double, rate_count bigint, area_sum double, area_count bigint,
    bedroom_sum double, bedroom_count bigint""",
)

# Number of hash buckets for segments. The histogram is stored sorted by bucket (`part`).
HISTOGRAM_PARTS = 4096

# At this interval, a table of partial aggregates is compacted if appended loads make up half of it.
# This caps the rewrite cost at twice what the batches wrote, regardless of table size.
LOADS_BEFORE_COMPACTION = 16


def keep_current(
    aggregate: DataFrame,
    table: Table,
    folder: str,
    run_ts: datetime | None = None,
    limits: StreamLimits = UNLIMITED,
) -> StreamRunResult:
    """Upsert the updated groups of a streaming aggregation after each batch.

    Spark's state store holds the running aggregates, in one partition per core, so a retried batch
    upserts the same values.
    """

    def write_batch(updates_df: DataFrame, load_id: str) -> dict[str, int]:
        return {"upserted": table.upsert(updates_df, run_ts).written}

    num_cores = table.spark.sparkContext.defaultParallelism
    return run_available_batches(
        aggregate, folder, write_batch, limits, state_partitions=num_cores
    )


def keep_trends_current(
    silver: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    limits: StreamLimits = UNLIMITED,
    generation: str = FIRST_GENERATION,
) -> StreamRunResult:
    """Upsert price trends for the posting months of incoming rows, regardless of age."""
    run_stream = partial(
        keep_current, price_trends(silver), run_ts=run_ts, limits=limits
    )
    return _run_gold_upsert_stream(warehouse, TRENDS, generation, run_stream)


def keep_market_current(
    silver: DataFrame,
    warehouse: Warehouse,
    run_ts: datetime,
    limits: StreamLimits = UNLIMITED,
    generation: str = FIRST_GENERATION,
) -> StreamRunResult:
    """Recompute and upsert metrics for the market segments affected by incoming rows.

    An exact median needs all of a segment's prices, too many for one state store entry. Instead,
    each batch appends its price histogram to a table and reads back only the affected buckets.
    """

    def run_stream(target: Table, folder: str) -> StreamRunResult:
        histogram = Table(warehouse.spark, MARKET_HISTOGRAM, f"{folder}/histogram")

        def write_batch(batch_df: DataFrame, load_id: str) -> dict[str, int]:
            histogram.append(
                _cluster_by_part(market.price_histogram(batch_df)), load=load_id
            )
            segments = histogram.read_appended(load_id).select(
                "part", *market.SEGMENT_KEY
            )
            affected = Lookup(segments.distinct(), market.SEGMENT_KEY)
            buckets = affected.rows.agg(F.collect_set("part")).first()[0]
            prices = affected.attach(
                histogram.read().filter(F.col("part").isin(buckets)), "left_semi"
            )
            result = target.upsert(
                market.compute_market_metrics(market.merge_histograms(prices)), run_ts
            )
            _compact_when_due(
                histogram, lambda df: _cluster_by_part(market.merge_histograms(df))
            )
            return {"upserted": result.written}

        return run_available_batches(
            apply_quality_gate(silver).select(*MARKET_INPUTS),
            folder,
            write_batch,
            limits,
        )

    return _run_gold_upsert_stream(warehouse, MARKET, generation, run_stream)


def keep_best_rows_current(
    silver: DataFrame,
    warehouse: Warehouse,
    limits: StreamLimits = UNLIMITED,
    generation: str = FIRST_GENERATION,
) -> StreamRunResult:
    """Upsert each listing's best version into `BEST_LISTINGS`, merged on read by `best_rows`.

    A batch appends only one row per listing it contains, so its cost scales with batch size. The
    table is the stream's only state and is truncated for each new generation.
    """
    table = warehouse.table(BEST_LISTINGS)
    stream_root = AppendOnlyFolder(
        warehouse.spark, warehouse.stream_folder(BEST_LISTINGS.name)
    )
    if not stream_root.names(generation) and table.read().inputFiles():
        table.replace(table.read().limit(0))

    def write_batch(batch_df: DataFrame, load_id: str) -> dict[str, int]:
        upserted_count = table.append(tally_best_rows(batch_df), load=load_id)
        _compact_when_due(table, tally_best_rows)
        return {"upserted": upserted_count}

    stream_df = apply_quality_gate(silver).withColumn("rows_seen", F.lit(1))
    return run_available_batches(
        stream_df, stream_root / generation, write_batch, limits
    )


def best_rows(warehouse: Warehouse) -> DataFrame:
    """Return each listing's best version and `rows_seen`, merged across batches."""
    return tally_best_rows(warehouse.table(BEST_LISTINGS).read())


def _run_gold_upsert_stream(
    warehouse: Warehouse,
    schema: TableSchema,
    generation: str,
    run_stream: Callable[[Table, str], StreamRunResult],
) -> StreamRunResult:
    """Call `run_stream` to upsert into a Gold table, using a per-generation state directory.

    Until a stream first catches up, its aggregates cover only part of Silver. Unless Gold is empty,
    they are written to a staging table until then and swapped in at once. The swap drops groups
    removed by a Silver rewrite, except those already in Gold before the stream first ran.
    """
    gold = warehouse.table(schema)
    keys = list(schema.key)
    stream_root = AppendOnlyFolder(
        warehouse.spark, warehouse.stream_folder(schema.name)
    )
    initial_keys = get_or_create_snapshot_lookup(
        stream_root / "inherited", gold.read().select(keys), keys
    )
    live_marker = f"{generation}/live"
    if not stream_root.names(generation) and gold.read().isEmpty():
        stream_root.make(live_marker)
    if stream_root.names(live_marker):
        return run_stream(gold, stream_root / generation)

    staging = Table(warehouse.spark, schema, stream_root / f"{generation}/figures")
    result = run_stream(staging, stream_root / generation)
    if result.caught_up:
        retained_df = initial_keys.attach(gold.read(), "left_semi").join(
            staging.read(), keys, "left_anti"
        )
        gold.replace(staging.read().unionByName(retained_df))
        stream_root.make(live_marker)
    return result


def _cluster_by_part(histogram: DataFrame) -> DataFrame:
    """Add the hash bucket `part` and sort by it, so Parquet statistics enable data skipping."""
    bucket = F.pmod(F.hash(*market.SEGMENT_KEY), F.lit(HISTOGRAM_PARTS))
    return histogram.withColumn("part", bucket).orderBy("part", "price")


def _compact_when_due(table: Table, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
    if len(table.loads()) % LOADS_BEFORE_COMPACTION == 0 and table.is_mostly_appended():
        table.replace(merge_fn(table.read()))
