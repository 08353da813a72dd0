"""Streaming jobs, each run over an exported table replayed in several micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.plans import loading, maintenance
from listinglake.plans.modelling import save_full_model
from listinglake.plans.streams import run_stream
from listinglake.queries.common import RUN_TIME, SETTINGS
from listinglake.scale.checkpoints import new_scratch_path
from listinglake.scale.parallelism import run_concurrently
from listinglake.sources.exports import (
    read_table,
    replay_as_stream,
    create_scratch_warehouse,
)
from listinglake.streaming import landing, scoring, upserts
from listinglake.streaming.runner import StreamLimits
from listinglake.warehouse.schemas import ALERTS, BRONZE, FEATURES, SILVER, TOPIC


def stream_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean messages in one stream, and return the rows appended to Silver."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER)
    landing.load_bronze_and_silver(
        replay_as_stream(spark, data_dir, TOPIC), warehouse, RUN_TIME
    )
    return warehouse.silver.read_appended()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return hourly volume with malformed and missing-id message counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    landing.monitor_ingest(replay_as_stream(spark, data_dir, TOPIC), warehouse)
    return warehouse.table(landing.INGEST_HOURS).read()


def stream_best_row_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Silver stream and return each listing's best row and valid row count."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    upserts.keep_best_rows_current(replay_as_stream(spark, data_dir, SILVER), warehouse)
    return upserts.best_rows(warehouse)


def stream_market_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market table incrementally, updating only the groups each micro-batch affects."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stream_df = replay_as_stream(spark, data_dir, SILVER, upserts.MARKET_INPUTS)
    upserts.keep_market_current(stream_df, warehouse, RUN_TIME)
    return warehouse.market.read().drop("updated_at")


def stream_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trends table incrementally, restarting the stream after the first micro-batch."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stream_df = replay_as_stream(spark, data_dir, SILVER, upserts.TREND_INPUTS)
    upserts.keep_trends_current(stream_df, warehouse, RUN_TIME, StreamLimits(batches=1))
    upserts.keep_trends_current(stream_df, warehouse, RUN_TIME)
    return warehouse.trends.read().drop("updated_at")


def keep_gold_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the streamed market and trends tables in sync through a Silver append and backfill.

    Returns the trends table joined with each city's listing count from the market table.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER, BRONZE)
    warehouse.create(SILVER)
    stream_jobs = [
        partial(run_stream, name, warehouse, SETTINGS) for name in ("market", "trends")
    ]
    run_concurrently(spark, *stream_jobs)
    loading.append_silver(warehouse, SETTINGS)
    run_concurrently(spark, *stream_jobs)
    maintenance.backfill_posted_dates(warehouse)
    run_concurrently(spark, *stream_jobs)
    listing_count = F.sum("total_listings").alias("city_listings")
    city_counts_df = warehouse.market.read().groupBy("city").agg(listing_count)
    return warehouse.trends.read().drop("updated_at").join(city_counts_df, "city")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers in the stream and return each new alert with its source message."""
    warehouse = create_scratch_warehouse(spark, data_dir, FEATURES, ALERTS)
    scoring.alert_on_arrival(
        replay_as_stream(spark, data_dir, TOPIC), warehouse, RUN_TIME
    )
    return warehouse.table(scoring.STREAMED_ALERTS).read().drop("description")


def stream_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model trained on all Gold listings, then use it to score each incoming listing."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    if save_full_model(read_table(spark, data_dir, FEATURES), model_path, SETTINGS):
        scoring.estimate_on_arrival(
            replay_as_stream(spark, data_dir, TOPIC), warehouse, model_path
        )
    return warehouse.table(scoring.PRICE_ESTIMATES).read()
