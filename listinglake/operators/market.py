"""Market metrics by location and property type, with exact medians for groups of any size.

Listings are pre-aggregated into a price histogram: one row per group and asking price, with sums
for the other metrics. Prices repeat heavily, so the histogram is far smaller than the input.
Histograms are mergeable, so rollups and streams get exact medians without rescanning Silver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.functions.measures import price_per_sqm
from listinglake.operators.gold import (
    MIN_QUALITY_SCORE,
    fill_unknown,
    apply_quality_gate,
    approx_quantiles,
)
from listinglake.scale.joins import Lookup, lookup_join
from listinglake.scale.ranking import quantile, running_total

SEGMENT_KEY = ("city", "district", "property_type")
DISTRICT_KEY = ("city", "district")
ROLLUP_LEVELS = {
    "segment": SEGMENT_KEY,
    "district": DISTRICT_KEY,
    "city": ("city",),
    "type": ("property_type",),
    "all": (),
}

_HISTOGRAM_AGGS = {
    "listings": "count(*)",
    "rate_sum": "sum(rate)",
    "rate_count": "count(rate)",
    "area_sum": "sum(area)",
    "area_count": "count(area)",
    "bedroom_sum": "sum(double(bedrooms))",
    "bedroom_count": "count(bedrooms)",
}


def price_histogram(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Aggregate listings that pass the quality gate by segment and price."""
    return (
        fill_unknown(apply_quality_gate(silver, min_score), SEGMENT_KEY)
        .withColumn("rate", price_per_sqm(F.col("price"), F.col("area")))
        .groupBy(*SEGMENT_KEY, "price")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in _HISTOGRAM_AGGS.items()))
    )


def merge_histograms(
    histograms: DataFrame, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Merge histograms by summing rows with the same `keys` and price."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in _HISTOGRAM_AGGS]
    return histograms.groupBy(*keys, "price").agg(*sums)


def compute_market_metrics(
    histogram: DataFrame, keys: Sequence[str] = SEGMENT_KEY
) -> DataFrame:
    """Compute the eight market metrics for each group in a histogram."""
    return (
        running_total(histogram, keys, ["price"], "listings")
        .groupBy(*keys)
        .agg(
            F.expr("sum(price * listings) / sum(listings) AS avg_price"),
            quantile("price", 0.5).alias("median_price"),
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("try_divide(sum(rate_sum), sum(rate_count)) AS avg_price_per_sqm"),
            F.expr("sum(listings) AS total_listings"),
            F.expr("try_divide(sum(area_sum), sum(area_count)) AS avg_area"),
            F.expr("try_divide(sum(bedroom_sum), sum(bedroom_count)) AS avg_bedrooms"),
        )
    )


def market_analytics(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Compute market metrics per city, district and property type, without deduplicating."""
    return compute_market_metrics(price_histogram(silver, min_score))


def market_rollup(silver: DataFrame, min_score: float = MIN_QUALITY_SCORE) -> DataFrame:
    """Compute market metrics at each level in `ROLLUP_LEVELS`. Rolled-up columns contain '*'."""
    levels = [
        F.struct(
            F.lit(level).alias("rollup_level"),
            *(
                F.expr(name if name in keys else f"'*' AS {name}")
                for name in SEGMENT_KEY
            ),
        )
        for level, keys in ROLLUP_LEVELS.items()
    ]
    exploded = price_histogram(silver, min_score).select(
        F.inline(F.array(*levels)), "price", *_HISTOGRAM_AGGS
    )
    keys = ("rollup_level", *SEGMENT_KEY)
    return compute_market_metrics(merge_histograms(exploded, keys), keys)


def estimate_price_ranges(
    silver: DataFrame, rank_error: float, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Estimate each segment's p10, p50 and p90 prices, to within `rank_error` in rank."""
    estimates = approx_quantiles("price", [0.1, 0.5, 0.9], rank_error)
    return (
        fill_unknown(apply_quality_gate(silver, min_score), SEGMENT_KEY)
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.count("*").alias("total_listings"),
            F.min("price").alias("min_price"),
            estimates[0].alias("p10_price"),
            estimates[1].alias("median_price"),
            estimates[2].alias("p90_price"),
            F.max("price").alias("max_price"),
        )
    )


def compare_to_district(features: DataFrame) -> DataFrame:
    """Compare each listing's price per square meter to its district's median and distribution."""
    priced = features.filter("price_per_sqm > 0").select(
        "id", *DISTRICT_KEY, "price_per_sqm"
    )
    listings = fill_unknown(priced, DISTRICT_KEY)
    histogram = listings.groupBy(*DISTRICT_KEY, "price_per_sqm").count()
    rank_lookup = Lookup(
        running_total(histogram, DISTRICT_KEY, ["price_per_sqm"], "count"),
        [*DISTRICT_KEY, "price_per_sqm"],
    )
    median = quantile("price_per_sqm", 0.5).alias("district_median")
    medians = rank_lookup.rows.groupBy(*DISTRICT_KEY).agg(median)
    return lookup_join(rank_lookup.attach(listings), medians, DISTRICT_KEY).selectExpr(
        *priced.columns,
        "total AS peer_count",
        "district_median",
        "price_per_sqm / district_median AS median_ratio",
        "(preceding + count) / total AS share_at_or_below",
    )
