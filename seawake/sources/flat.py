"""Flat CSV export files with a header and the nine report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seawake.schemas import FLAT_REPORT_SCHEMA
from seawake.session import use_utc

# Quoted empty fields ("") are empty text, unquoted empty fields are null. The
# reader marks quoted empties with this placeholder and turns it back into "".
QUOTED_EMPTY = "\u0000"


def read_flat_reports(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read flat report CSV files with the fixed schema; empty fields read as null.

    Returns ``source_file``, ``line`` (1-based data line in its file) and the nine
    columns; quotes inside quoted text are doubled. Large files are split across tasks; each split is numbered from an id
    taken at the scan, offset by the line counts of the earlier splits of the same
    file (a table with one row per split). Set ``multi_line`` when quoted fields
    may hold line breaks; files are then read whole.
    """
    use_utc(spark)
    raw = (spark.read.schema(FLAT_REPORT_SCHEMA).option("header", True)
           .option("mode", "PERMISSIVE").option("multiLine", multi_line)
           .option("quote", '"').option("escape", '"')
           .option("emptyValue", QUOTED_EMPTY).csv(path))
    fields = [
        F.when(F.col(f.name) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in FLAT_REPORT_SCHEMA.fields]
    scanned = raw.select(F.col("_metadata.file_name").alias("source_file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_row"),
                         *fields)
    splits = scanned.groupBy("source_file", "_block").agg(F.min("_row").alias("_first"),
                                                          F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source_file").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (scanned.join(splits, ["source_file", "_block"])
            .select("source_file",
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line"),
                    *FLAT_REPORT_SCHEMA.fieldNames()))
