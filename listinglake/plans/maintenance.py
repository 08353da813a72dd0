"""Maintenance jobs that overwrite a table. Each returns the new rows with change metadata."""

from datetime import datetime

from pyspark.sql import DataFrame

from listinglake.functions.dates import timestamp_literal
from listinglake.functions.parsing import POSTED_DATE_KEY
from listinglake.operators.anomalies import recheck_alerts
from listinglake.operators.bronze import deduplicate_messages
from listinglake.operators.history import get_latest_updates
from listinglake.operators.silver import fill_posted_dates
from listinglake.plans.gold import refresh_gold
from listinglake.plans.settings import RunSettings
from listinglake.scale.checkpoints import materialize
from listinglake.scale.joins import Lookup
from listinglake.warehouse import Warehouse


def compact_bronze(warehouse: Warehouse) -> DataFrame:
    """Deduplicate Bronze, keeping each message's first load. The result adds a `copies` count."""
    deduplicated_df = materialize(deduplicate_messages(warehouse.bronze.read()))
    warehouse.bronze.replace(deduplicated_df)
    return deduplicated_df


def backfill_posted_dates(
    warehouse: Warehouse, date_key: str = POSTED_DATE_KEY
) -> DataFrame:
    """Backfill missing posted dates in Silver from raw payloads. The result adds `was_filled`."""
    silver = warehouse.silver.read()
    bronze = warehouse.bronze.read()
    backfilled_df = materialize(fill_posted_dates(silver, bronze, date_key))
    warehouse.silver.replace(backfilled_df)
    return backfilled_df


def resolve_stale_alerts(warehouse: Warehouse, run_ts: datetime) -> DataFrame:
    """Resolve open alerts whose listing is no longer an outlier. The result adds `current_score`."""
    alerts = warehouse.alerts.read()
    features = warehouse.features.read()
    rechecked_df = materialize(recheck_alerts(alerts, features, run_ts))
    warehouse.alerts.replace(rechecked_df)
    return rechecked_df


def apply_listing_updates(warehouse: Warehouse, settings: RunSettings) -> DataFrame:
    """Replace updated listings in Silver with their latest valid version, then refresh Gold.

    Return only the new rows, each with a `rows_replaced` count.
    """
    silver = warehouse.silver.read()
    latest_df = get_latest_updates(warehouse.bronze.read(), silver, settings.min_score)
    updates = materialize(
        latest_df.withColumn("processed_at", timestamp_literal(settings.run_ts))
    )
    updated_ids = Lookup(updates.select("id"), ["id"], stored=True)
    if updated_ids.count:
        unchanged_df = updated_ids.attach(silver, "left_anti")
        warehouse.silver.replace(
            unchanged_df.unionByName(updates.select(silver.columns))
        )
    refresh_gold(warehouse, settings)
    return updates.select(*silver.columns, "rows_replaced")
