"""Written intermediate tables, running offsets and small shared column helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seawake.session import scratch_path


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps start from files that every executor can read, so a lost executor costs
    no more than its own tasks. The files stay until the scratch folder is cleaned.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_start(totals: DataFrame, order: str, amount: str, block: int = 4096) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over all rows of lower ``order``.

    ``order`` holds distinct whole numbers from 0 on. Blocks of consecutive rows are
    summed apart, so that only one row for each block meets in one task.
    """
    blocked = totals.withColumn("block", F.floor(F.col(order) / block))
    ahead = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocked.groupBy("block").agg(F.sum(amount).alias("block_total"))
              .select("block", F.coalesce(F.sum("block_total").over(ahead), F.lit(0)).alias("block_start")))
    within = Window.partitionBy("block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("in_block", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(starts, "block")
            .withColumn("before", F.col("block_start") + F.col("in_block"))
            .drop("block", "block_start", "in_block"))
