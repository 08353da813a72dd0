"""Spark execution helpers: Arrow batch limits, group sizing and checkpointing."""

import math
import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listinglake.scale.checkpoints import materialize
from listinglake.scale.workers import distribute_package

# The numpy kernels need a few dozen bytes of working memory for each byte of a batch.
BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    distribute_package(spark)


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def apply_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
) -> Column:
    """Apply `func` to batches of `column` as an Arrow UDF.

    The UDF is marked nondeterministic so Spark does not copy it into a filter and run it twice.
    """
    prepare_workers(spark)

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the named fields of a struct as columns."""
    temp_column = f"_{uuid.uuid4().hex}"
    fields = {name: F.col(temp_column)[name] for name in field_names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)


def group_count(spark: SparkSession, total: int, per_group: int) -> int:
    """Return a group count that caps groups at about `per_group` items and uses every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(total / per_group))


def checkpoint_with_metrics(
    df: DataFrame, **sum_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint `df` and clean up its upstream shuffle files, which are no longer needed.

    Also returns metrics: the row count under `rows` and the sum of each named SQL expression.
    """
    observation = Observation()
    metric_columns = [
        F.expr(f"nvl(sum({expr}), 0) AS {name}") for name, expr in sum_exprs.items()
    ]
    observed = df.observe(observation, F.expr("count(*) AS rows"), *metric_columns)
    checkpointed = materialize(observed)
    observed.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed, observation.get
