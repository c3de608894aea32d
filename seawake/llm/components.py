"""Connected components of a link table, without gathering links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of each ``node`` that has links ``a``-``b``.

    Every node's neighbours are moved to its smallest neighbour, first the greater ones and
    then all smaller ones, until the links are stars around the smallest nodes. The number
    of links never grows, and a node with many neighbours is only ever aggregated.
    """
    def lowest(table: DataFrame) -> DataFrame:
        return table.groupBy("a").agg(F.min("b").alias("low"))

    def stamp(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "links")
    before = stamp(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = lowest(both).select("a", F.least("a", "low").alias("low"))
        outer = (both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        outer = written(outer, "links")
        low = lowest(outer)
        inner = outer.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        current = written(inner.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        after = stamp(current)
        if after == before:
            break
        before = after
    ends = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
