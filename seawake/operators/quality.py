"""Integrity checks on the stored position table.

Each check also exists as a listing of the offending rows or keys, so a failed
check can be inspected. ``verify_tracking`` folds the checks into one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions import DEFAULT_BOX, Box, is_canonical_time
from seawake.schemas import CATEGORIES

CHECKS = ["non_empty", "bounds", "unique_key", "time_format", "categories"]


def out_of_bounds(box: Box = DEFAULT_BOX):
    return ~box.contains(F.col("latitude"), F.col("longitude"))


def check_bounds(tracking: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Stored rows outside the box (edges are inside)."""
    return tracking.filter(out_of_bounds(box)).select("id", "mmsi", "latitude", "longitude")


def check_unique_key(tracking: DataFrame) -> DataFrame:
    """(mmsi, timestamp text) keys held by more than one stored row."""
    return (tracking.groupBy("mmsi", "timestamp").agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt") > 1))


def check_time_format(tracking: DataFrame) -> DataFrame:
    """Stored rows whose time text is not in the canonical shape."""
    return tracking.filter(~is_canonical_time(F.col("timestamp"))).select("id", "timestamp")


def check_categories(tracking: DataFrame) -> DataFrame:
    """Distinct stored categories and whether each is exactly one of the four allowed."""
    return (tracking.select("ship_category").distinct()
            .withColumn("valid", F.coalesce(F.col("ship_category").isin(CATEGORIES), F.lit(False))))


def verify_tracking(tracking: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """One row per check plus ``all``: ``(check, violations, passed)``.

    When the table is empty only ``non_empty`` and ``all`` are reported.
    """
    rows = tracking.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).alias("non_empty"),
        F.count_if(out_of_bounds(box)).alias("bounds"),
        F.count_if(~is_canonical_time(F.col("timestamp"))).alias("time_format"))
    row_checks = rows.unpivot([], ["non_empty", "bounds", "time_format"], "check", "violations")
    unique = check_unique_key(tracking).agg(F.count(F.lit(1)).alias("violations")) \
        .select(F.lit("unique_key").alias("check"), "violations")
    cats = check_categories(tracking).agg(F.count_if(~F.col("valid")).alias("violations")) \
        .select(F.lit("categories").alias("check"), "violations")
    checks = (row_checks.select("check", F.col("violations").cast("bigint"))
              .unionByName(unique.select("check", F.col("violations").cast("bigint")))
              .unionByName(cats.select("check", F.col("violations").cast("bigint"))))
    totals = checks.rollup("check").agg(F.sum("violations").alias("violations")) \
        .select(F.coalesce("check", F.lit("all")).alias("check"), F.col("violations").cast("bigint"))
    empty = F.max(F.when(F.col("check") == "non_empty", F.col("violations"))).over(Window.partitionBy())
    return (totals.withColumn("_empty", empty)
            .filter((F.col("_empty") == 0) | F.col("check").isin("non_empty", "all"))
            .select("check", "violations", (F.col("violations") == 0).alias("passed")))
