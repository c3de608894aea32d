"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seawake.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one named table; column pruning and filters reach the Parquet reader."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
