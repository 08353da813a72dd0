"""Upsert the three Gold tables from Silver.

Each merge recomputes its source from all of Silver, because a single new price can shift every
price category threshold. Merges never delete: keys missing from the source keep their values.
"""

from functools import partial

from listinglake.operators.gold import (
    category_distribution,
    gold_stats,
    listing_features,
)
from listinglake.operators.market import market_analytics
from listinglake.operators.trends import price_trends
from listinglake.plans.settings import RunSettings, StepReport, log, profile, report
from listinglake.scale.parallelism import run_concurrently
from listinglake.warehouse import Warehouse
from listinglake.warehouse.schemas import (
    FEATURES,
    GOLD_TABLES,
    MARKET,
    SILVER,
    TRENDS,
    TableSchema,
)
from listinglake.warehouse.table import MergeCounts

SOURCES = {
    FEATURES.name: listing_features,
    MARKET.name: market_analytics,
    TRENDS.name: price_trends,
}


def merge_gold_table(
    warehouse: Warehouse, schema: TableSchema, settings: RunSettings
) -> MergeCounts:
    """Upsert one Gold table from Silver."""
    source = SOURCES[schema.name](warehouse.silver.read(), settings.min_score)
    counts = warehouse.table(schema).upsert(source, settings.run_ts)
    log.info("merged %d rows into %s: %s", counts.written, schema.name, counts)
    return counts


def refresh_gold(warehouse: Warehouse, settings: RunSettings) -> StepReport:
    """Run the three Gold merges concurrently; each reads only Silver and its own target table."""
    warehouse.create(SILVER, *GOLD_TABLES)
    merge_tasks = [
        partial(merge_gold_table, warehouse, schema, settings) for schema in GOLD_TABLES
    ]
    results = run_concurrently(warehouse.spark, *merge_tasks)
    counts = {schema.name: result for schema, result in zip(GOLD_TABLES, results)}
    metrics = profile(
        warehouse.features.read(), stats=gold_stats, categories=category_distribution
    )
    rows_written = {name: merge_counts.written for name, merge_counts in counts.items()}
    return report("gold", rows_written, merges=counts, **metrics)
