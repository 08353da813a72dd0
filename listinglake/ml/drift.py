"""Measure data drift between recent listings and the price model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.ml.features import NUMERIC_FEATURES
from listinglake.scale.checkpoints import materialize
from listinglake.scale.ranking import running_total

MONITORED_COLUMNS = (*NUMERIC_FEATURES, "price")
BINS = 10

# Lower bound on each bin's fraction, which keeps the stability index finite for empty bins.
MIN_BIN_FRACTION = 0.0001


def input_drift(training_df: DataFrame, recent_df: DataFrame) -> DataFrame:
    """Compute both datasets' means and the population stability index (PSI) per monitored column.

    Covers the numeric features and the price. Bin upper bounds are the training deciles, and nulls
    are imputed as 0 to match the model. As a rule of thumb, a PSI below 0.1 is stable and a PSI
    above 0.25 calls for retraining.
    """
    input_exprs = [f"nvl(double({name}), 0) AS {name}" for name in MONITORED_COLUMNS]
    histogram = materialize(
        training_df.selectExpr("true AS is_old", *input_exprs)
        .union(recent_df.selectExpr("false", *input_exprs))
        .unpivot("is_old", list(MONITORED_COLUMNS), "input_name", "value")
        .groupBy("input_name", "value")
        .agg(F.expr("count_if(is_old) AS old"), F.expr("count_if(NOT is_old) AS new"))
    )
    edge_exprs = [
        f"max(if(preceding * {BINS} <= {n} * (total - 1), value, NULL))"
        for n in range(1, BINS)
    ]
    deciles = (
        running_total(histogram.filter("old > 0"), ["input_name"], ["value"], "old")
        .groupBy("input_name")
        .agg(F.array(*map(F.expr, edge_exprs)).alias("edges"))
    )
    fraction_exprs = [
        f"greatest(try_divide({count_col}, sum({count_col}) OVER (PARTITION BY input_name)), "
        f"{MIN_BIN_FRACTION}D) AS {count_col}_share"
        for count_col in ("old", "new")
    ]
    psi_expr = "sum((new_share - old_share) * ln(new_share / old_share))"
    # `deciles` is safe to broadcast: it has one row per monitored column.
    return (
        histogram.join(F.broadcast(deciles), "input_name")
        .groupBy(
            "input_name", F.expr("size(filter(edges, edge -> edge < value)) AS bin")
        )
        .agg(
            F.expr("sum(old * value) AS old_sum"),
            F.expr("sum(new * value) AS new_sum"),
            F.expr("sum(old) AS old"),
            F.expr("sum(new) AS new"),
        )
        .selectExpr("*", *fraction_exprs)
        .groupBy("input_name")
        .agg(
            F.expr("sum(old) AS training_rows"),
            F.expr("sum(new) AS recent_rows"),
            F.expr("sum(old_sum) / sum(old) AS training_mean"),
            F.expr("try_divide(sum(new_sum), sum(new)) AS recent_mean"),
            F.expr(f"if(sum(new) > 0, {psi_expr}, NULL) AS stability_index"),
        )
    )
