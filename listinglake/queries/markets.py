"""Queries for market metrics and monthly price trends."""

from pyspark.sql import DataFrame, SparkSession

from listinglake.functions.parsing import POSTED_DATE_KEY
from listinglake.operators import market, relistings, trends
from listinglake.operators.silver import clean_listings
from listinglake.plans.gold import merge_gold_table
from listinglake.queries.common import SETTINGS
from listinglake.scale.ranking import with_sort_position
from listinglake.sources.exports import read_table, create_scratch_warehouse
from listinglake.warehouse.schemas import BRONZE, MARKET, SILVER, TRENDS
from listinglake.warehouse.views import v_market_summary, v_price_trends


def market_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median prices per city, district and property type from raw Bronze JSON."""
    return market.market_analytics(clean_listings(read_table(spark, data_dir, BRONZE)))


def market_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current market metrics from Silver without a Gold refresh. Nothing is written."""
    return market.market_analytics(read_table(spark, data_dir, SILVER))


def merge_market_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert market metrics from Silver into Gold and return the market summary view."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER, MARKET)
    merge_gold_table(warehouse, MARKET, SETTINGS)
    warehouse.register(MARKET)
    return warehouse.read_named(v_market_summary)


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market metrics from segment to national level, with exact medians at each level."""
    return market.market_rollup(read_table(spark, data_dir, SILVER))


def market_without_relistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market metrics before and after deduplicating relisted properties."""
    return relistings.market_without_relistings(read_table(spark, data_dir, SILVER))


def approx_market_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate each segment's median and typical price range to within `rank_error` in rank."""
    return market.estimate_price_ranges(read_table(spark, data_dir, SILVER), rank_error)


def trends_from_bronze(
    spark: SparkSession, data_dir: str, date_key: str = POSTED_DATE_KEY
) -> DataFrame:
    """Compute monthly prices per city from raw Bronze JSON, using `date_key` as the date field."""
    return trends.price_trends(
        clean_listings(read_table(spark, data_dir, BRONZE), date_key)
    )


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly prices per city from the current Silver table. Nothing is written."""
    return trends.price_trends(read_table(spark, data_dir, SILVER))


def merge_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Silver's monthly prices and return the trends view, numbered by city and month."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER, TRENDS)
    merge_gold_table(warehouse, TRENDS, SETTINGS)
    warehouse.register(TRENDS)
    return with_sort_position(warehouse.read_named(v_price_trends), TRENDS.key)


def price_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MoM and YoY mean price ratios and a 3-month rolling average for each city."""
    return trends.trend_changes(price_trends(spark, data_dir))


def mix_adjusted_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price index, both raw and adjusted for changes in segment mix."""
    return trends.mix_adjusted_index(read_table(spark, data_dir, SILVER))
