"""Baseline predictions, model accuracy reports and underpriced listing detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake.ml.evaluation import add_prediction_errors
from listinglake.ml.features import select_training_rows
from listinglake.operators.anomalies import filter_open_alerts
from listinglake.operators.gold import fill_unknown
from listinglake.operators.market import DISTRICT_KEY
from listinglake.scale.joins import Lookup, lookup_join
from listinglake.scale.ranking import quantile, running_total

# Metadata identifying the baseline model in the predictions table.
BASELINE_VERSION = "baseline"
BASELINE_TYPE = "DistrictRate"
BASELINE_FEATURES = ("area", "city", "district")


def district_rate_predictions(features: DataFrame) -> DataFrame:
    """Predict each price as area times the district's leave-one-out price per square metre.

    A district's only listing falls back to all other listings. Leave-one-out sums are derived
    from the group totals and the listing's own values, which avoids a pairwise self-join.
    """
    listings = fill_unknown(select_training_rows(features), DISTRICT_KEY)
    listings = listings.withColumn("scope", F.to_json(F.array(*DISTRICT_KEY)))
    groups = _group_sums(
        listings.withColumn("scope", F.expr("explode(array(scope, 'country'))"))
    )
    sums = F.struct("top_price", "rest_price", "top_area", "rest_area")
    country_sums = groups.rows.filter("scope = 'country' AND members > 1").select(sums)
    peer_sums = F.when(F.col("members") > 1, sums).otherwise(country_sums.scalar())

    def sum_peers(measure: str) -> str:
        top = f"peers.top_{measure}"
        rest = f"peers.rest_{measure}"
        return f"if({measure} = {top}, {rest}, {rest} - {measure} + {top})"

    estimate = (
        f"round(area * {sum_peers('price')} / {sum_peers('area')}) AS predicted_price"
    )
    joined = (
        groups.attach(listings)
        .withColumn("peers", peer_sums)
        .filter("peers IS NOT NULL")
    )
    return add_prediction_errors(
        joined.selectExpr("id", estimate, "price AS actual_price")
    )


def _group_sums(listings: DataFrame) -> Lookup:
    """Return the maximum price and area per `scope`, and the sums of the remaining values.

    The maximum is stored separately because subtracting a very large value from a total that
    includes it would cause catastrophic cancellation.
    """
    measures = ("price", "area")
    maxima = listings.groupBy("scope").agg(
        *(F.max(name).alias(f"top_{name}") for name in measures)
    )
    rest = "sum(if({0} < top_{0}, {0}, 0)) + (count_if({0} = top_{0}) - 1) * top_{0} AS rest_{0}"
    sums = (
        F.expr("count(*) AS members"),
        *(F.expr(rest.format(name)) for name in measures),
    )
    groups = lookup_join(listings, maxima, ["scope"]).groupBy(maxima.columns)
    return Lookup(groups.agg(*sums), ["scope"])


def accuracy_by_city(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, bias and exact median percentage error per model version and city."""
    keys = ["model_version", "city"]
    joined = predictions.filter("actual_price > 0").join(
        features.select("id", "city"), "id", "left"
    )
    histogram = (
        fill_unknown(joined, ["city"])
        .withColumn("miss", F.expr("abs(predicted_price - actual_price)"))
        .groupBy(*keys, F.expr("100 * miss / actual_price AS miss_pct"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(miss) AS misses"),
            F.expr("sum(miss * miss) AS squares"),
            F.expr("sum(predicted_price) AS predicted"),
            F.expr("sum(actual_price) AS actual"),
        )
    )
    return (
        running_total(histogram, keys, ["miss_pct"], "n")
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS prediction_count"),
            F.expr("sum(misses) / sum(n) AS mae"),
            F.expr("sqrt(sum(squares) / sum(n)) AS rmse"),
            F.expr("sum(predicted) / sum(actual) AS bias_ratio"),
            quantile("miss_pct", 0.5).alias("median_abs_pct_error"),
        )
    )


def head_to_head(predictions: DataFrame) -> DataFrame:
    """Compare each pair of model versions on the listings that both predicted.

    A listing has at most one prediction per version. Version pairs are aggregated map-side, so
    only one row per pair and task is shuffled.
    """
    entry = (
        "struct(model_version AS version, abs(predicted_price - actual_price) AS miss)"
    )
    return (
        predictions.groupBy("id")
        .agg(F.expr(f"sort_array(collect_list({entry})) AS entries"))
        .selectExpr("entries", "posexplode(entries) AS (place, b)")
        .selectExpr("explode(slice(entries, 1, place)) AS a", "b")
        .groupBy(F.expr("a.version AS version_a"), F.expr("b.version AS version_b"))
        .agg(
            F.expr("count(*) AS shared_listings"),
            F.expr("avg(a.miss) AS mae_a"),
            F.expr("avg(b.miss) AS mae_b"),
            F.expr("count_if(a.miss < b.miss) AS wins_a"),
            F.expr("count_if(a.miss > b.miss) AS wins_b"),
            F.expr("count_if(a.miss = b.miss) AS ties"),
        )
    )


def find_underpriced_listings(
    predictions: DataFrame,
    features: DataFrame,
    alerts: DataFrame,
    version: str,
    top_n: int,
) -> DataFrame:
    """Return each city's `top_n` most underpriced listings that have no open alert.

    Listings are ranked by the ratio of asking price to predicted price. Spark applies the
    per-city limit within each task before the shuffle.
    """
    estimates = predictions.filter(F.col("model_version") == version).select(
        "id", "predicted_price"
    )
    flagged_ids = filter_open_alerts(alerts).selectExpr("property_id AS id").distinct()
    position = F.row_number().over(
        Window.partitionBy("city").orderBy("price_ratio", "id")
    )
    return (
        features.filter("city IS NOT NULL AND price > 0")
        .join(estimates, "id")
        .filter("predicted_price > price")
        .join(flagged_ids, "id", "left_anti")
        .withColumn("price_ratio", F.expr("price / predicted_price"))
        .withColumn("sort_position", position)
        .filter(F.col("sort_position") <= top_n)
        .select(
            "city",
            "sort_position",
            "id",
            "district",
            "price",
            "predicted_price",
            "price_ratio",
        )
    )
