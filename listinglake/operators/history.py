"""Derive listing updates and price history from successive Bronze versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.parsing import PRICE_KEY, parse_price
from listinglake.functions.payload import UNKNOWN_ID, payload_field
from listinglake.operators.gold import (
    MIN_QUALITY_SCORE,
    fill_unknown,
    apply_quality_gate,
)
from listinglake.operators.ingest import LINEAGE_COLUMNS
from listinglake.operators.silver import clean_listings, with_partial_document
from listinglake.scale.checkpoints import materialize
from listinglake.scale.joins import lookup_join
from listinglake.scale.ranking import quantile, running_total


def get_latest_updates(
    bronze: DataFrame, silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return each existing listing's latest valid update since it was processed, as a Silver row.

    Messages use their earliest ingestion time, so replays do not count as updates. Each row keeps
    the listing's earliest posting date, and `rows_replaced` counts its existing Silver rows.
    Updated listings are detected from ids and timestamps alone, so only their payloads are parsed
    or shuffled.
    """
    existing = _drop_unknown_ids(silver).groupBy("id")
    existing = existing.agg(
        F.expr("max(processed_at) AS last_processed"),
        F.expr("min(posted_date) AS first_posted"),
        F.expr("count(*) AS rows_replaced"),
    )
    latest_loads = bronze.groupBy("id").agg(F.expr("max(ingested_at) AS last_loaded"))
    updated = existing.join(latest_loads, "id").filter("last_loaded > last_processed")
    messages = (
        lookup_join(bronze, updated, ["id"])
        .groupBy(*existing.columns, "raw_data", *LINEAGE_COLUMNS)
        .agg(F.expr("min(ingested_at) AS loaded_at"))
        .filter("loaded_at > last_processed")
    )
    sort_cols = ("loaded_at", "kafka_offset", "kafka_partition", "raw_data")
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(*map(F.desc, sort_cols))
    )
    cleaned = clean_listings(
        messages, keep=(*sort_cols, "first_posted", "rows_replaced")
    )
    latest = (
        apply_quality_gate(cleaned, min_score).withColumn("age", rank).filter("age = 1")
    )
    with_posted_date = latest.withColumn("posted_date", F.col("first_posted"))
    return with_posted_date.drop(*sort_cols, "age", "first_posted")


def price_history(bronze: DataFrame) -> DataFrame:
    """Collapse a listing's consecutive same-price messages and add a running count of price cuts.

    Row positions come from partitioned running totals and previous prices from a self-join. This
    avoids the skew of a window, which would put all of a listing's messages in one task.
    """
    price = F.round(parse_price(payload_field(F.col("document"), PRICE_KEY)))
    messages = (
        with_partial_document(_drop_unknown_ids(bronze), [PRICE_KEY])
        .withColumn("price", price)
        .filter("price > 0")
        .groupBy("id", *LINEAGE_COLUMNS, "price")
        .agg(F.expr("min(ingested_at) AS seen_at"), F.expr("1 AS one"))
    )
    sort_cols = ["seen_at", "kafka_offset", "price", "kafka_partition"]
    indexed = running_total(messages, ["id"], sort_cols, "one")
    indexed = indexed.selectExpr("id", "preceding AS place", "price", "seen_at")
    lagged = indexed.selectExpr("id", "place + 1 AS place", "price AS previous_price")
    changes = indexed.join(lagged, ["id", "place"], "left").withColumn(
        "starts_run", F.expr("int(price IS DISTINCT FROM previous_price)")
    )
    runs = (
        running_total(changes, ["id"], ["place"], "starts_run")
        .groupBy("id", F.expr("preceding + starts_run AS step_number"), "price")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("min(seen_at) AS first_seen"),
            F.expr("max(seen_at) AS last_seen"),
            F.expr("min_by(previous_price, place) AS previous_price"),
        )
    )
    flagged_runs = runs.withColumn("is_cut", F.expr("if(price < previous_price, 1, 0)"))
    return running_total(flagged_runs, ["id"], ["step_number"], "is_cut").selectExpr(
        *runs.columns,
        "price / previous_price AS price_ratio",
        "preceding + is_cut AS cuts_so_far",
    )


def time_to_first_cut(bronze: DataFrame) -> DataFrame:
    """Compute the frequency, timing and size of first price cuts per city and property type.

    Time to cut is the whole hours from a listing's first price to its first reduction. Priced
    listings with no cut count in the `cut_share` denominator but have no duration. City and
    property type come from the listing's earliest ingested row.
    """
    keys = ["city", "property_type"]
    first_cut_filter = "FILTER (WHERE cuts_so_far = 1 AND price < previous_price)"
    hours_to_cut = (
        f"(min(first_seen) {first_cut_filter} - min(first_seen)) div INTERVAL 1 HOUR"
    )
    agg_exprs = [
        f"{hours_to_cut} AS hours",
        f"1 - min(price_ratio) {first_cut_filter} AS depth",
    ]
    first_cuts = price_history(bronze).groupBy("id").agg(*map(F.expr, agg_exprs))
    cleaned = fill_unknown(
        clean_listings(_drop_unknown_ids(bronze), keep=("ingested_at",)), keys
    )
    dimensions = cleaned.groupBy("id").agg(
        F.min(F.struct("ingested_at", *keys)).alias("first")
    )
    histogram = materialize(
        first_cuts.join(dimensions.select("id", "first.*"), "id")
        .groupBy(*keys, "hours")
        .agg(
            *map(
                F.expr,
                ["count(*) AS listings", "count(depth) AS cuts", "sum(depth) AS depth"],
            )
        )
    )
    cumulative = running_total(
        histogram.filter("hours IS NOT NULL"), keys, ["hours"], "cuts"
    )
    medians = cumulative.groupBy(*keys).agg(
        quantile("hours", 0.5).alias("median_hours_to_cut")
    )
    totals = histogram.groupBy(*keys).agg(
        F.expr("sum(listings) AS listing_count"),
        F.expr("sum(cuts) AS cut_count"),
        F.expr("sum(cuts) / sum(listings) AS cut_share"),
        F.expr("try_divide(100 * sum(depth), sum(cuts)) AS avg_cut_pct"),
    )
    return totals.join(medians, keys, "left")


def _drop_unknown_ids(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("id") != UNKNOWN_ID)
