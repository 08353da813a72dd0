"""Price model evaluation: error metrics, cross-validation and backtesting."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.functions.dates import year_month
from listinglake.ml.features import (
    PlaceCodes,
    hash_bucket,
    assign_train_test_split,
    has_enough_training_rows,
)
from listinglake.ml.forest import ForestSettings, TrainingSet, train_price_model
from listinglake.scale.parallelism import run_concurrently

_ERROR_EXPR = "(predicted_price - actual_price)"

_TUNING_SCHEMA = """max_depth int, scored_rows bigint, cv_mae double, cv_rmse double,
    baseline_mae double, is_best boolean"""
_RESOLUTION_SCHEMA = """max_ranges int, total_samples bigint, city_codes bigint,
    district_codes bigint, most_split_points int, test_mae double, test_rmse double,
    baseline_mae double"""
_BACKTEST_SCHEMA = """year_month string, listing_count bigint, avg_price double,
    baseline_mae double, avg_predicted double, model_mae double"""


def add_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Add the error (predicted minus actual) and percentage error (0 if the actual price is 0)."""
    return predictions.selectExpr(
        "*",
        f"{_ERROR_EXPR} AS prediction_error",
        f"if(actual_price = 0, 0, {_ERROR_EXPR} / actual_price * 100) AS prediction_error_pct",
    )


def error_metrics(prefix: str, condition: str = "true") -> list[Column]:
    """Return sample count, MAE, RMSE and R-squared aggregates for rows matching `condition`."""

    def filtered_agg(function: str, expr: str) -> str:
        return f"{function}({expr}) FILTER (WHERE {condition})"

    mse = filtered_agg("avg", f"{_ERROR_EXPR} * {_ERROR_EXPR}")
    has_variance = (
        f"{filtered_agg('min', 'actual_price')} < {filtered_agg('max', 'actual_price')}"
    )
    r2 = f"1 - {mse} / {filtered_agg('var_pop', 'actual_price')}"
    return [
        F.expr(f"{filtered_agg('count', '*')} AS {prefix}_samples"),
        F.expr(f"{filtered_agg('avg', f'abs{_ERROR_EXPR}')} AS {prefix}_mae"),
        F.expr(f"sqrt({mse}) AS {prefix}_rmse"),
        F.expr(f"if({has_variance}, {r2}, NULL) AS {prefix}_r2"),
    ]


def regression_metrics(predictions: DataFrame, mean_train_price: float) -> DataFrame:
    """Return one row of train and test metrics, plus the test MAE of a mean-price baseline."""
    baseline_error = F.abs(F.col("actual_price") - mean_train_price)
    return predictions.agg(
        *error_metrics("train", "split = 'train'"),
        *error_metrics("test", "split = 'test'"),
        F.avg(F.when(F.col("split") == "test", baseline_error)).alias("baseline_mae"),
    )


def cross_validate_depths(
    df: DataFrame, depths: Sequence[int], settings: ForestSettings, folds: int
) -> DataFrame:
    """Return k-fold cross-validation errors per depth; empty if there are too few rows.

    All depths use the same folds, and the forests are trained concurrently.
    """
    spark = df.sparkSession
    if not has_enough_training_rows(df):
        return spark.createDataFrame([], _TUNING_SCHEMA)
    codes = PlaceCodes.fit(df)
    fold_id = hash_bucket(folds, settings.seed)
    training_sets = run_concurrently(
        spark,
        *(
            partial(TrainingSet.of, df.filter(fold_id != n), codes)
            for n in range(folds)
        ),
    )

    def predict_fold(depth: int, fold: int) -> DataFrame:
        model = train_price_model(
            training_sets[fold], replace(settings, max_depth=depth)
        )
        fold_predictions = model.predict_prices(df.filter(fold_id == fold))
        return fold_predictions.selectExpr(
            f"{depth} AS max_depth", "price AS actual_price", "predicted_price"
        )

    slowest_first = sorted(depths, reverse=True)
    trials = [
        partial(predict_fold, depth, n) for depth in slowest_first for n in range(folds)
    ]
    predictions = run_concurrently(
        spark, *trials, at_once=training_sets[0].fits_at_once()
    )
    mean_price = df.agg(F.avg("price")).first()[0]
    baseline_mae = F.avg(F.abs(F.col("actual_price") - mean_price)).alias(
        "baseline_mae"
    )
    rank = F.row_number().over(Window.orderBy("cv_rmse", "max_depth"))
    return (
        reduce(DataFrame.union, predictions)
        .groupBy("max_depth")
        .agg(*error_metrics("cv"), baseline_mae)
        .withColumnRenamed("cv_samples", "scored_rows")
        .withColumn("is_best", rank == 1)
        .drop("cv_r2")
    )


def compare_resolutions(
    df: DataFrame, resolutions: Sequence[int], settings: ForestSettings
) -> DataFrame:
    """Return the test error and maximum split point count for each bin limit (`max_ranges`).

    All forests use the same split, location codes and seed. Too few rows give an empty result.
    """
    spark = df.sparkSession
    if not has_enough_training_rows(df):
        return spark.createDataFrame([], _RESOLUTION_SCHEMA)
    codes, df, row_count = (
        PlaceCodes.fit(df),
        assign_train_test_split(df, seed=settings.seed),
        df.count(),
    )
    train_set = TrainingSet.of(df.filter("split = 'train'"), codes)

    def evaluate(max_bins: int) -> DataFrame:
        model = train_price_model(train_set, replace(settings, max_ranges=max_bins))
        predictions = model.predict_prices(df.filter("split = 'test'"))
        predictions = predictions.withColumnRenamed("price", "actual_price")
        return regression_metrics(predictions, train_set.mean_price).selectExpr(
            f"{max_bins} AS max_ranges",
            f"{row_count}L AS total_samples",
            *(
                f"{lookup.count}L AS {column}_codes"
                for column, lookup in codes.lookups.items()
            ),
            f"{model.most_split_points(spark)} AS most_split_points",
            *("test_mae", "test_rmse", "baseline_mae"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(evaluate, n) for n in resolutions)),
    )


def backtest(listings: DataFrame, cutoff: date, settings: ForestSettings) -> DataFrame:
    """Train on listings posted before `cutoff` and evaluate on the rest, month by month.

    No test data leaks into training, including location names.
    """
    train_df = listings.filter(F.col("posted_date") < cutoff)
    if not has_enough_training_rows(train_df):
        return listings.sparkSession.createDataFrame([], _BACKTEST_SCHEMA)
    train_set = TrainingSet.of(train_df)
    test_df = listings.filter(F.col("posted_date") >= cutoff)
    return (
        train_price_model(train_set, settings)
        .predict_prices(test_df)
        .groupBy(year_month(F.col("posted_date")).alias("year_month"))
        .agg(
            F.expr("count(*) AS listing_count"),
            F.expr("avg(price) AS avg_price"),
            F.avg(F.abs(F.col("price") - train_set.mean_price)).alias("baseline_mae"),
            F.expr("avg(predicted_price) AS avg_predicted"),
            F.expr("avg(abs(predicted_price - price)) AS model_mae"),
        )
    )
