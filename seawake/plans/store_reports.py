"""Jobs about the stored table's storage and ingest runs, over the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.plans.ingest import plan_message_batches
from seawake.schemas import TRACKING_COLUMNS
from seawake.session import scratch_path
from seawake.sources.store import PARTITION_COLUMN, read_tracking, write_tracking_partitions
from seawake.sources.tables import read_table


def upsert_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per envelope file in ingest order: rows inserted, replaced and removed, and table size after.

    Computed from the ordered run's end state (see ``seawake.plans.ingest``), so
    no file is applied one at a time and nothing is written.
    """
    existing = read_table(spark, tables_dir, "ais_tracking").select(*TRACKING_COLUMNS)
    messages = read_table(spark, tables_dir, "ais_messages")
    return plan_message_batches(existing, messages, "batch_file", number_rows=False).changes


def write_tracking_partitions_job(spark: SparkSession, tables_dir: str,
                                  table_path: str | None = None) -> DataFrame:
    """Write the stored table to a date-partitioned folder twice and read it back.

    The second write replaces exactly the dates it holds, so the content is the
    same; the result has the ten stored columns plus ``report_date``.
    """
    rows = read_table(spark, tables_dir, "ais_tracking").select(*TRACKING_COLUMNS)
    table_path = table_path or scratch_path(spark, "tracking")
    write_tracking_partitions(spark, rows, table_path)
    write_tracking_partitions(spark, rows, table_path)
    return read_tracking(spark, table_path).select(*TRACKING_COLUMNS, F.col(PARTITION_COLUMN))
