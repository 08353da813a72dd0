"""Queries for parsing, quality scoring, Silver loads and data quality audits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.functions.parsing import POSTED_DATE_KEY, quality_flags, quality_score
from listinglake.functions.payload import listing_id
from listinglake.operators import audits, history, places, silver
from listinglake.operators.gold import MIN_QUALITY_SCORE
from listinglake.operators.ingest import LINEAGE_COLUMNS, decode_messages
from listinglake.plans import loading, maintenance
from listinglake.queries.common import SETTINGS
from listinglake.sources.exports import read_table, create_scratch_warehouse
from listinglake.warehouse.schemas import BRONZE, DOCUMENTS, FEATURES, SILVER, TOPIC


def parse_listing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing's price, area, room counts and coordinates as numeric columns."""
    return _parse_fields(read_table(spark, data_dir, BRONZE), silver.NUMBER_FIELDS)


def parse_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing's property type, address, city, district and title."""
    return _parse_fields(read_table(spark, data_dir, BRONZE), silver.TEXT_FIELDS)


def score_listing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw listing's five completeness flags and its quality score from 0 to 1."""
    document = F.col("document")
    flags = [flag.alias(name) for name, flag in quality_flags(document).items()]
    score = quality_score(document).alias("data_quality_score")
    parsed_df = silver.with_document(read_table(spark, data_dir, BRONZE))
    return _with_lineage(parsed_df, *flags, score)


def clean_listings(
    spark: SparkSession, data_dir: str, date_key: str = POSTED_DATE_KEY
) -> DataFrame:
    """Return all of Bronze as typed listings with scores, dates and lineage, without writing."""
    return silver.clean_listings(
        read_table(spark, data_dir, BRONZE), date_key, LINEAGE_COLUMNS
    )


def pending_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that the next Silver load would process."""
    bronze = read_table(spark, data_dir, BRONZE)
    pending = silver.pending_ids(bronze, read_table(spark, data_dir, SILVER))
    return silver.pending_bronze(bronze, pending)


def append_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append Bronze rows whose ids are not yet in Silver, and return the new rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, BRONZE, SILVER)
    loading.append_silver(warehouse, SETTINGS)
    return warehouse.silver.read_appended()


def backfill_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver's missing posted dates from raw payloads so monthly trends include the rows."""
    df = maintenance.backfill_posted_dates(
        create_scratch_warehouse(spark, data_dir, BRONZE, SILVER)
    )
    return df.select("id", "price", "posted_date", "processed_at", "was_filled")


def silver_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the backlog of unprocessed Bronze rows by load date."""
    bronze = read_table(spark, data_dir, BRONZE)
    return silver.backlog_by_day(bronze, read_table(spark, data_dir, SILVER))


def silver_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise Silver's row count, data quality, city count, and mean price and area."""
    return silver.silver_stats(read_table(spark, data_dir, SILVER))


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows per quality bucket, with a sort position for reporting."""
    buckets = silver.quality_distribution(read_table(spark, data_dir, SILVER))
    return silver.order_quality_buckets(buckets)


def query_quality_listings(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Select Silver rows scoring at least `min_score` with an ad hoc parameterised SQL query."""
    warehouse = create_scratch_warehouse(spark, data_dir, SILVER)
    warehouse.register(SILVER)
    return warehouse.query_tables(
        "SELECT * FROM silver_listings WHERE data_quality_score >= :min_score",
        {"min_score": min_score},
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw payload keys, value types and when they were first seen, to detect schema drift."""
    return audits.profile_payload_keys(read_table(spark, data_dir, BRONZE))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number formats that fail to parse and how often each occurs."""
    return audits.parse_failures(read_table(spark, data_dir, BRONZE))


def rescore_on_parsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored score, based on raw field presence, with one based on valid values."""
    return audits.compare_quality_scores(read_table(spark, data_dir, SILVER))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt city names in Silver to their most likely canonical names."""
    return places.find_spelling_variants(read_table(spark, data_dir, SILVER))


def quality_gate_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's Silver rows excluded from Gold, by reason, and fully excluded listings."""
    return audits.summarize_quality_gate(read_table(spark, data_dir, SILVER))


def missed_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose latest raw price differs from Silver's, as loads skip existing ids."""
    bronze = read_table(spark, data_dir, BRONZE)
    return audits.find_stale_prices(bronze, read_table(spark, data_dir, SILVER))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw price history, showing the frequency and size of price cuts."""
    return history.price_history(read_table(spark, data_dir, BRONZE))


def time_to_first_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the count, timing and size of first price cuts by city and property type."""
    return history.time_to_first_cut(read_table(spark, data_dir, BRONZE))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listing ids across layers to identify pending, filtered and orphaned records."""
    return audits.reconcile_layers(
        {
            "documents": read_table(spark, data_dir, DOCUMENTS).select("doc_id"),
            "topic": decode_messages(read_table(spark, data_dir, TOPIC)).select("id"),
            "bronze": read_table(spark, data_dir, BRONZE).select("id"),
            "silver": read_table(spark, data_dir, SILVER).select("id"),
            "features": read_table(spark, data_dir, FEATURES).select("id"),
        }
    )


def _parse_fields(bronze: DataFrame, fields: dict) -> DataFrame:
    parsed_df = silver.with_partial_document(
        bronze, [key for key, _ in fields.values()]
    )
    return _with_lineage(parsed_df, *silver.field_columns(fields))


def _with_lineage(parsed_df: DataFrame, *columns: Column) -> DataFrame:
    return parsed_df.select(
        listing_id(F.col("id")).alias("id"), *LINEAGE_COLUMNS, *columns
    )
