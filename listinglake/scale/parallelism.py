"""Improve executor utilization by running actions concurrently and repartitioning small inputs."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MIN_ROWS_PER_TASK = 2_000
_MAX_REPARTITION_ROWS_PER_CORE = 20_000


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run up to `at_once` actions concurrently (default: all) and return their results in order.

    All actions finish before the first error is raised, so a failed job leaves no write running.
    Worker threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition `df` evenly across cores if `row_count` is small; otherwise return it unchanged.

    A small subset of a table is either concentrated in one file, so one core parses every row,
    or scattered across all files, so each task writes its own small file.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if row_count > num_cores * _MAX_REPARTITION_ROWS_PER_CORE:
        return df
    return df.repartition(
        min(num_cores, math.ceil(row_count / _MIN_ROWS_PER_TASK) or 1)
    )
