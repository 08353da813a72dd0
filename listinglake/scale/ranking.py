"""Running totals, row numbers and exact quantiles over groups of any size.

A plain window sends a whole group to one task, and `percentile` holds all its values in memory.
This module range-partitions large groups into evenly sized partitions instead. Each partition is
summed independently, and only the per-partition subtotals are combined across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.scale.checkpoints import materialize, materialize_with_metrics
from listinglake.scale.joins import Lookup

SLICE_ROWS_SETTING = "spark.listinglake.unslicedRows"
DEFAULT_SLICE_ROWS = 200_000

Ordering = Sequence[str | Column]


def running_total(
    df: DataFrame, keys: Sequence[str], order: Ordering, weight: str
) -> DataFrame:
    """Add `preceding`, the exclusive running sum of `weight`, and `total`, its sum, per group.

    `keys` must not be null, and `order` must be unique within a group. Only groups with at most
    `spark.listinglake.unslicedRows` rows use a plain window.
    """
    max_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    df, metrics = materialize_with_metrics(df, F.expr("count(*) AS count"))
    window_cols = _running_total_columns(keys, order, weight)
    if metrics["count"] > max_rows:
        large_groups = Lookup(
            df.groupBy(*keys).count().filter(f"count > {max_rows}"), keys
        )
        if large_groups.count:
            small_df = large_groups.attach(df, "left_anti").withColumns(window_cols)
            large_df = _running_totals_by_slice(
                large_groups.attach(df, "left_semi"), keys, order, weight
            )
            return small_df.unionByName(large_df).drop("_all")
    return df.withColumns(window_cols).drop("_all")


def with_sort_position(df: DataFrame, order: Ordering) -> DataFrame:
    """Add `sort_position`, a consecutive global row number starting at 1."""
    totals_df = running_total(df.withColumn("_one", F.lit(1)), [], order, "_one")
    return totals_df.select(*df.columns, F.expr("preceding + 1 AS sort_position"))


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for an exact, linearly interpolated quantile.

    Apply it to the `running_total` of a histogram: one row per distinct value of `value_col`, in
    ascending order, weighted by frequency.
    """
    rank = f"{float(fraction)}D * (total - 1)"
    lower = f"max(if(preceding <= floor({rank}), {value_col}, NULL))"
    upper = f"max(if(preceding <= ceil({rank}), {value_col}, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")


def _running_totals_by_slice(
    df: DataFrame, keys: Sequence[str], order: Ordering, weight: str
) -> DataFrame:
    # Range bounds are sampled, so materialize the partitions to keep both reads consistent.
    partitioned_df = df.repartitionByRange(*keys, *order)
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*keys, "_slice"]
    subtotals = sliced_df.groupBy(*slice_keys).agg(F.sum(weight).alias(weight))
    offsets = subtotals.withColumns(
        _running_total_columns(keys, ["_slice"], weight)
    ).drop(weight)
    preceding = (
        F.col("preceding")
        + _running_total_columns(slice_keys, order, weight)["preceding"]
    )
    return (
        sliced_df.join(offsets, slice_keys)
        .withColumn("preceding", preceding)
        .drop("_slice")
    )


def _running_total_columns(
    keys: Sequence[str], order: Ordering, weight: str
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "preceding": F.sum(weight).over(running_window) - F.col(weight),
        "total": F.sum(weight).over(full_window),
    }
