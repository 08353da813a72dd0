"""Detect and deduplicate properties listed under multiple ids, which market metrics overcount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.parsing import normalize_address
from listinglake.functions.payload import UNKNOWN_ID
from listinglake.operators.gold import (
    MIN_QUALITY_SCORE,
    best_row_per_id,
    apply_quality_gate,
)
from listinglake.operators.market import SEGMENT_KEY, market_analytics
from listinglake.scale.checkpoints import materialize
from listinglake.scale.joins import lookup_join
from listinglake.warehouse.schemas import SILVER

PROPERTY_KEY = ("address", "property_type", "area")


def find_relisted_properties(
    listings: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return each id of a property listed under multiple ids, with property-level metrics.

    Listings match on normalized address, property type and area. They are pre-aggregated by id
    and grouped rather than compared pairwise, so cost is linear in a property's number of ids.
    """
    valid_rows = apply_quality_gate(listings, min_score).filter(
        f"area > 0 AND property_type IS NOT NULL AND location IS NOT NULL AND id != '{UNKNOWN_ID}'"
    )
    per_id = materialize(
        valid_rows.withColumn("address", normalize_address(F.col("location")))
        .filter("address != ''")
        .groupBy(*PROPERTY_KEY, "id")
        .agg(
            F.expr("min(location) AS location"),
            F.expr("count(*) AS row_count"),
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
        )
    )
    properties = per_id.groupBy(*PROPERTY_KEY).agg(
        F.expr("min(location) AS location"),
        F.expr("min(id) AS first_id"),
        F.expr("count(*) AS id_count"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("min(min_price) AS min_price"),
        F.expr("max(max_price) AS max_price"),
    )
    relisted = properties.filter("id_count > 1")
    return lookup_join(
        per_id.select(*PROPERTY_KEY, "id"), relisted, PROPERTY_KEY
    ).select(
        *("id", "location", "property_type", "area", "first_id"),
        *("id_count", "row_count", "min_price", "max_price"),
    )


def deduplicate_relistings(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Apply the quality gate, keep the highest-scoring row per id, then the cheapest per property.

    Rows without an id skip deduplication by id. Rows missing an address, property type or area
    are treated as distinct properties. Spark also applies both rank limits before the shuffle,
    so each task emits one row even for a heavily relisted property.
    """
    valid_rows = apply_quality_gate(silver, min_score).select(*SILVER.columns)
    has_id = F.expr(f"nvl(id != '{UNKNOWN_ID}', false)")
    listings = best_row_per_id(valid_rows.filter(has_id)).unionByName(
        valid_rows.filter(~has_id)
    )
    listings = materialize(
        listings.withColumn("address", normalize_address(F.col("location")))
    )
    has_full_key = F.expr(
        "nvl(area > 0 AND property_type IS NOT NULL AND address != '', false)"
    )
    sort_cols = map(F.asc_nulls_last, ["price", *SILVER.columns])
    rank = F.row_number().over(Window.partitionBy(*PROPERTY_KEY).orderBy(*sort_cols))
    cheapest = (
        listings.filter(has_full_key)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )
    return cheapest.union(listings.filter(~has_full_key)).select(*SILVER.columns)


def market_without_relistings(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Compare each segment's volume and prices before and after `deduplicate_relistings`.

    `median_bias` is the original median divided by the deduplicated median. If all of a segment's
    properties are listed for less in another segment, its property count is 0 and its
    deduplicated prices are null.
    """
    deduped = market_analytics(
        deduplicate_relistings(silver, min_score), min_score
    ).selectExpr(
        *SEGMENT_KEY,
        "total_listings AS property_count",
        "avg_price AS avg_property_price",
        "median_price AS median_property_price",
    )
    joined = market_analytics(silver, min_score).join(
        deduped, list(SEGMENT_KEY), "left"
    )
    return joined.selectExpr(
        *SEGMENT_KEY,
        "total_listings",
        "nvl(property_count, 0) AS property_count",
        *("avg_price", "avg_property_price", "median_price", "median_property_price"),
        "median_price / median_property_price AS median_bias",
    )
