"""Python worker setup required to run this package's functions on executors."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def distribute_package(spark: SparkSession) -> None:
    """Add this package's import root to the Python workers' PYTHONPATH."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])
