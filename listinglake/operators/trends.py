"""Monthly price trends based on listing posting dates."""

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.dates import month_number, year_month
from listinglake.functions.measures import price_per_sqm
from listinglake.operators.gold import (
    MIN_QUALITY_SCORE,
    fill_unknown,
    apply_quality_gate,
)
from listinglake.operators.market import SEGMENT_KEY
from listinglake.scale.checkpoints import materialize_with_metrics

MIX_ITERATIONS = 10


def price_trends(silver: DataFrame, min_score: float = MIN_QUALITY_SCORE) -> DataFrame:
    """Compute mean prices and volume per city and month. Omits empty months; supports streaming."""
    return (
        fill_unknown(_dated_listings(silver, min_score), ["city"])
        .groupBy("city", "year_month")
        .agg(
            F.avg("price").alias("avg_price"),
            F.avg(price_per_sqm(F.col("price"), F.col("area"))).alias(
                "avg_price_per_sqm"
            ),
            F.count("*").alias("listing_count"),
        )
    )


def trend_changes(trends: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year price ratios and a three-month rolling mean.

    Range frames use calendar months, so an earlier month never substitutes for a missing one.
    Each city's window partition has one row per month, regardless of listing volume.
    """
    window = Window.partitionBy("city").orderBy("month")
    price = F.col("avg_price")
    count = F.col("listing_count")
    window_3m = window.rangeBetween(-2, 0)
    return trends.withColumn("month", month_number(F.col("year_month"))).select(
        "city",
        "year_month",
        count,
        price,
        (price / F.max(price).over(window.rangeBetween(-1, -1))).alias("month_ratio"),
        (price / F.max(price).over(window.rangeBetween(-12, -12))).alias("year_ratio"),
        (F.sum(price * count).over(window_3m) / F.sum(count).over(window_3m)).alias(
            "avg_price_3m"
        ),
    )


def mix_adjusted_index(
    silver: DataFrame,
    iterations: int = MIX_ITERATIONS,
    min_score: float = MIN_QUALITY_SCORE,
) -> DataFrame:
    """Compute a monthly index of price per square meter, both raw and adjusted for segment mix.

    Log price per square meter is modeled as a segment effect plus a month effect, estimated by
    backfitting. Listings are scanned once and aggregated to one row per segment with an array of
    monthly sums. The number of months bounds both these arrays and the month effects collected to
    the driver, so each iteration scans the segments and shuffles only monthly totals.
    """
    segments, metrics = materialize_with_metrics(
        fill_unknown(_dated_listings(silver, min_score).filter("area > 0"), SEGMENT_KEY)
        .groupBy(*SEGMENT_KEY, "year_month")
        .agg(F.expr("count(*) AS n"), F.expr("sum(ln(price / area)) AS y"))
        .withColumn("month", month_number(F.col("year_month")))
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.expr("collect_list(struct(year_month, month, n, y)) AS cells"),
            F.expr("sum(n) AS segment_n"),
            F.expr("sum(y) AS segment_y"),
        )
        .drop(*SEGMENT_KEY),
        F.expr("sum(segment_y) / sum(segment_n) AS mean"),
    )
    months = _refit_month_effects(segments, {})
    for _ in range(iterations - 1):
        months = _refit_month_effects(
            segments, dict(months.select("month", "effect").collect())
        )
    return months.select(
        "year_month",
        "listing_count",
        (100 * F.exp(F.col("mean_y") - metrics["mean"])).alias("raw_index"),
        (100 * F.exp("effect")).alias("adjusted_index"),
    )


def _refit_month_effects(
    segments: DataFrame, month_effects: dict[int, float]
) -> DataFrame:
    """Fit the segment effects given `month_effects`, then refit the month effects."""
    first_month = min(month_effects, default=0)
    month_range = range(first_month, max(month_effects, default=0) + 1)
    effects = json.dumps([month_effects.get(month, 0.0) for month in month_range])
    effect_sql = f"nvl(get(from_json('{effects}', 'array<double>'), cell.month - {first_month}), 0)"
    effect_sum = (
        f"aggregate(cells, 0D, (so_far, cell) -> so_far + cell.n * {effect_sql})"
    )
    return (
        segments.selectExpr(
            "cells", f"(segment_y - {effect_sum}) / segment_n AS segment_effect"
        )
        .selectExpr("segment_effect", "inline(cells)")
        .groupBy("year_month", "month")
        .agg(
            F.expr("sum(n) AS listing_count"),
            F.expr("sum(y) / sum(n) AS mean_y"),
            F.expr("sum(y - n * segment_effect) / sum(n) AS effect"),
        )
    )


def _dated_listings(silver: DataFrame, min_score: float) -> DataFrame:
    dated = apply_quality_gate(silver, min_score).filter("posted_date IS NOT NULL")
    return dated.withColumn("year_month", year_month(F.col("posted_date")))
