"""Gold-layer quality filtering and per-listing feature transformations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions import measures
from listinglake.scale.ranking import quantile, running_total
from listinglake.warehouse.schemas import SILVER

MIN_QUALITY_SCORE = 0.6
UNKNOWN = "Unknown"

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Default price category thresholds in VND, used when no listings pass the quality gate.
FALLBACK_QUARTILES = {"p25": 1e9, "p50": 3e9, "p75": 7e9}

_TIE_BREAKERS = [
    name for name in SILVER.columns if name not in ("id", "data_quality_score")
]


def apply_quality_gate(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows with a quality score of at least `min_score` and a positive price."""
    return silver.filter(f"data_quality_score >= {float(min_score)}D AND price > 0")


def fill_unknown(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in the given string columns with 'Unknown'. Empty strings are unchanged."""
    return rows.fillna(UNKNOWN, list(columns))


def price_quartiles(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return one row with the count and exact price quartiles of rows passing the quality gate."""
    histogram = apply_quality_gate(silver, min_score).groupBy("price").count()
    return running_total(histogram, [], ["price"], "count").agg(
        F.expr("nvl(sum(count), 0) AS listing_count"),
        *(
            _quartile_or_fallback(quantile("price", q), name)
            for name, q in QUARTILES.items()
        ),
    )


def estimate_price_quartiles(
    silver: DataFrame, rank_error: float, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Approximate `price_quartiles` with a mergeable sketch, to within `rank_error` in rank."""
    estimates = approx_quantiles("price", list(QUARTILES.values()), rank_error)
    return apply_quality_gate(silver, min_score).agg(
        F.count("*").alias("listing_count"),
        *(
            _quartile_or_fallback(estimates[index], name)
            for index, name in enumerate(QUARTILES)
        ),
    )


def approx_quantiles(
    column: str, probabilities: list[float], rank_error: float
) -> Column:
    """Build an approximate quantile aggregate with twice the accuracy `rank_error` requires."""
    return F.percentile_approx(column, probabilities, math.ceil(2 / rank_error))


def best_row_per_id(valid_rows: DataFrame, up_to: str = _TIE_BREAKERS[-1]) -> DataFrame:
    """Deduplicate by id, keeping the row with the highest quality score.

    The other columns break ties deterministically. Columns after `up_to` are pruned, since they
    only break ties between otherwise identical rows. Spark also applies the rank limit before
    the shuffle, so each task emits one row per id regardless of the number of duplicates.
    """
    tie_breakers = _TIE_BREAKERS[: _TIE_BREAKERS.index(up_to) + 1]
    sort_cols = [F.desc("data_quality_score"), *map(F.asc_nulls_last, tie_breakers)]
    rank = F.row_number().over(Window.partitionBy("id").orderBy(*sort_cols))
    ranked = valid_rows.select(
        "id", *tie_breakers, "data_quality_score", rank.alias("_rank")
    )
    return ranked.filter("_rank = 1").drop("_rank")


def tally_best_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate like `best_row_per_id` and sum `rows_seen`. Results can be re-aggregated."""
    sort_sql = ", ".join(f"`{name}` IS NULL, `{name}`" for name in _TIE_BREAKERS)
    best_row = F.expr(
        f"min(struct(-data_quality_score, {sort_sql}, data_quality_score)) AS best"
    )
    aggregated = rows.groupBy("id").agg(best_row, F.expr("sum(rows_seen) AS rows_seen"))
    return aggregated.select(
        "id", *(f"best.{name}" for name in SILVER.columns[1:]), "rows_seen"
    )


def attach_quartiles(rows: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Add the p25, p50 and p75 columns to every row using a scalar subquery."""
    thresholds = quartiles.select(F.struct(*QUARTILES)).scalar()
    return rows.withColumn("_limits", thresholds).select(*rows.columns, "_limits.*")


def listing_features(
    silver: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Build one row per listing with its price per square meter, room total and categories.

    Price thresholds are the quartiles of all rows passing the quality gate, before deduplication.
    """
    deduplicated = best_row_per_id(
        apply_quality_gate(silver, min_score), up_to="longitude"
    )
    price, area = F.col("price"), F.col("area")
    p25, p50, p75 = map(F.col, QUARTILES)
    return attach_quartiles(deduplicated, price_quartiles(silver, min_score)).select(
        "id",
        price,
        measures.price_per_sqm(price, area).alias("price_per_sqm"),
        area,
        "bedrooms",
        "bathrooms",
        measures.rooms_total(F.col("bedrooms"), F.col("bathrooms")).alias(
            "rooms_total"
        ),
        "city",
        "district",
        "latitude",
        "longitude",
        measures.is_high_value(price, p75).alias("is_high_value"),
        measures.price_category(price, p25, p50, p75).alias("price_category"),
        measures.area_category(area).alias("area_category"),
    )


def price_category_transitions(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the listing count and mean price ratio per (old, new) price category pair."""
    before = previous.selectExpr(
        "id", "price AS old_price", "price_category AS old_category"
    )
    after = current.selectExpr(
        "id", "price AS new_price", "price_category AS new_category"
    )
    return (
        before.join(after, "id", "full")
        .fillna({"old_category": "New", "new_category": "Absent"})
        .groupBy("old_category", "new_category")
        .agg(
            F.expr("count(*) AS listing_count"),
            F.expr(
                "avg(if(old_price > 0, new_price / old_price, NULL)) AS avg_price_ratio"
            ),
        )
    )


def gold_stats(features: DataFrame) -> DataFrame:
    """Summarize the features table in one row: total, city and high-value counts, mean prices."""
    return features.selectExpr(
        "count(*) AS total_features",
        "count(DISTINCT city) AS unique_cities",
        "count_if(is_high_value) AS high_value_count",
        "avg(price) AS avg_price",
        "avg(price_per_sqm) AS avg_price_per_sqm",
    )


def category_distribution(features: DataFrame) -> DataFrame:
    """Count listings per stored price category."""
    return features.groupBy("price_category").agg(F.count("*").alias("listing_count"))


def order_price_categories(distribution: DataFrame) -> DataFrame:
    """Add `sort_position` in ascending price order. Unrecognized categories get null."""
    position = F.array_position(
        F.lit(list(measures.PRICE_CATEGORIES)), F.col("price_category")
    )
    return distribution.withColumn("sort_position", F.nullifzero(position).cast("int"))


def city_breakdown(listings: DataFrame) -> DataFrame:
    """Aggregate by city, price category and area category. The window runs on aggregated rows."""
    return (
        fill_unknown(listings, ["city"])
        .groupBy("city", "price_category", "area_category")
        .agg(
            F.expr("count(*) AS listing_count"),
            F.expr("count_if(is_high_value) AS high_value_count"),
            F.expr("count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share"),
            F.expr("avg(price) AS avg_price"),
            F.expr("avg(price_per_sqm) AS avg_price_per_sqm"),
            F.expr("avg(rooms_total) AS avg_rooms"),
        )
    )


def _quartile_or_fallback(quartile: Column, name: str) -> Column:
    return F.coalesce(quartile, F.lit(FALLBACK_QUARTILES[name])).alias(name)
