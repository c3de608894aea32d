"""Streaming ingest of envelope files into the stored position table.

Files arrive in a folder, and each micro-batch takes one of them. It parses the file
and writes its messages to a folder named by the micro-batch. A micro-batch that runs again
after a stop writes the same folder again, so no file is lost or counted twice.

The current table is the base table with the messages of all files cleaned and merged in on
reading, in file-name order, by the same code as the batch ingest. That is one pass over all
files, shared by many tasks; to clean each small file alone would mostly take planning. So
arrival order, late files and restarts cannot change the table, and a micro-batch costs the same
however large it is. The latest positions, traffic counts and funnel totals come from the same
messages and are current after each micro-batch. The query's progress counts those of each file.

Reading costs grow with the rows that arrived. ``fold_arrivals`` writes the current table to a
new folder, from which a new stream can start.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seawake.functions import ship_category
from seawake.operators.cleaning import (POSITION_REPORT, REPORT_FIELDS, SHIP_STATIC_DATA, arrival_columns, drop_reason, group_totals,
                                        normalize_timestamps, registers_type, report_fields)
from seawake.operators.fleet import latest_positions
from seawake.operators.stats import rows_in_areas, traffic_trend
from seawake.plans.clean import FUNNEL_COUNTS, CleanedBatch, clean_envelopes, kept_reports, outcome_counts
from seawake.plans.ingest import plan_batches, table_scalars
from seawake.schemas import DATA_COLUMNS, PARSED_MESSAGE_SCHEMA, TRACKING_COLUMNS, TRACKING_SCHEMA
from seawake.session import scratch_path, use_utc
from seawake.sources.envelopes import file_rows, parse_envelope_files
from seawake.sources.store import create_tracking_table, path_exists, read_tracking, write_tracking_partitions

#: Ten thousand years. The file source never takes a file that is older than the newest one taken by more than this.
ANY_AGE = "3650000d"
LOG_COLUMNS = [*FUNNEL_COUNTS, "id_less_rows"]
KEPT_SCHEMA = T.StructType([T.StructField("batch_file", T.StringType()), T.StructField("seq", T.LongType()),
                            *[TRACKING_SCHEMA[c] for c in DATA_COLUMNS]])
LOG_SCHEMA = T.StructType([T.StructField("batch_file", T.StringType()), T.StructField("unreadable", T.BooleanType()),
                           T.StructField("rejected", T.BooleanType()), *[T.StructField(c, T.LongType()) for c in LOG_COLUMNS]])
ALERT_SCHEMA = T.StructType([
    T.StructField("mmsi", T.LongType()), T.StructField("area_id", T.IntegerType()), T.StructField("area_name", T.StringType()),
    T.StructField("batch_file", T.StringType()), T.StructField("position", T.LongType()), T.StructField("timestamp", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())])


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream finds its base table and keeps its results and its checkpoint.

    ``day_first`` reads dates such as 03/07/2026 as the 3rd of July.
    """

    table: str
    state: str
    checkpoint: str
    day_first: bool = False


#: A micro-batch is one task. Broadcasts, plans made anew at run time and listings by tasks would each cost it a job or more.
ONE_TASK = {"spark.sql.shuffle.partitions": "1", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"}
#: What stands as drop reason of rows that are no position report.
UNREADABLE, EMPTY, OTHER_MESSAGE = "unreadable", "empty", "other_message"


def file_messages(files: DataFrame, day_first: bool) -> DataFrame:
    """The messages of parsed files as normalised reports with ``drop_reason``, and with ``registered``.

    That is the type code which a static message registers for its vessel. Other messages have
    no fields, and a file without messages has one such row.
    """
    messages = file_rows(files).withColumnRenamed("position", "seq")
    is_report = F.coalesce(F.col("MessageType") == POSITION_REPORT, F.lit(False))
    registers = F.coalesce(F.col("MessageType") == SHIP_STATIC_DATA, F.lit(False)) & registers_type()
    reports = messages.select(
        "batch_file", "seq", F.when(registers, F.col("MetaData.MMSI")).alias("_static_mmsi"),
        F.when(registers, F.col("Message.ShipStaticData.Type")).alias("registered"),
        F.when(F.col("unreadable"), UNREADABLE).when(F.col("seq").isNull(), EMPTY).when(~is_report, OTHER_MESSAGE).alias("_other"),
        F.when(is_report, F.struct(*report_fields())).alias("report"))
    tagged = normalize_timestamps(reports.select("*", "report.*").drop("report"), day_first)
    return tagged.select("batch_file", "seq", "registered", F.coalesce("_static_mmsi", "mmsi").alias("mmsi"), "ship_name", "latitude",
                         "longitude", "sog", "cog", "heading", "timestamp", F.coalesce("_other", drop_reason()).alias("drop_reason"))


def _start(spark: SparkSession, source_dir: str, paths: StreamPaths, read: Callable[[DataFrame], DataFrame],
           apply: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    """``read`` the rows of each parsed file and ``apply`` a step to them, one file per micro-batch.

    A missing checkpoint starts with the oldest file.
    """
    def one_task(rows: DataFrame, batch: int) -> None:
        for name, value in ONE_TASK.items():
            rows.sparkSession.conf.set(name, value)
        apply(rows, batch)

    use_utc(spark)
    files = (spark.readStream.option("maxFilesPerTrigger", 1).option("maxFileAge", ANY_AGE).text(source_dir, wholetext=True))
    writer = read(parse_envelope_files(files)).writeStream.foreachBatch(one_task).option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _is_report() -> Column:
    return F.coalesce(~F.col("drop_reason").isin(UNREADABLE, EMPTY, OTHER_MESSAGE), F.lit(True))


@dataclass(frozen=True)
class FileColumns:
    """The columns of each step of ``clean_file``. To make them once spares each small file more time than its rows take."""

    typed: list[Column | str]
    groups: list[str]
    totals: list[Column]
    ranked: list[Column | str]
    cleaned: list[Column | str]


def file_columns() -> FileColumns:
    file = Window.partitionBy("batch_file")
    code = F.max_by("registered", F.when(F.col("registered").isNotNull(), F.col("seq"))).over(Window.partitionBy("batch_file", "mmsi"))
    return FileColumns(
        ["*", F.when(_is_report(), code).alias("type_code")],
        ["batch_file", *REPORT_FIELDS, "drop_reason"], group_totals(),
        ["*", arrival_columns(["batch_file"])["arrival"].alias("arrival")],
        ["batch_file", "seq", *[ship_category(F.col("type_code")).alias(c) if c == "ship_category" else F.col(c) for c in DATA_COLUMNS],
         (F.col("_passes") & (F.col("arrival") == 1)).alias("is_kept"),
         (outcome_counts()["id_less_rows"].over(file) > 0).alias("rejected")])


def clean_file(messages: DataFrame, columns: FileColumns) -> DataFrame:
    """The kept rows of a file, and whether it is ``rejected``.

    A JSON array is read by one task. Staying in that task spares the small file every shuffle, and
    reading it once spares it a copy in memory.
    """
    groups = messages.coalesce(1).select(*columns.typed).groupBy(*columns.groups).agg(*columns.totals)
    return groups.select(*columns.ranked).select(*columns.cleaned).where("is_kept")


def start_envelope_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingest over ``source_dir``, or resume it from its checkpoint.

    With ``available_now`` the query takes every file present, one per micro-batch, and
    stops; otherwise it keeps listing the folder for new files.
    """
    def read(files: DataFrame) -> DataFrame:
        return file_rows(files).observe("file", F.count("position").alias("messages"),
                                        F.count_if(F.col("MessageType") == POSITION_REPORT).alias("position_reports"))

    def apply(messages: DataFrame, batch: int) -> None:
        messages.write.mode("overwrite").parquet(_batch_folder(paths, "messages", batch))

    create_tracking_table(spark, paths.table)
    return _start(spark, source_dir, paths, read, apply, available_now)


def _batch_folder(paths: StreamPaths, kind: str, batch: int) -> str:
    return os.path.join(paths.state, kind, f"batch={batch}")


def _read(spark: SparkSession, paths: StreamPaths, kind: str, schema: T.StructType) -> DataFrame:
    folder = os.path.join(paths.state, kind)
    schema = T.StructType([*schema, T.StructField("batch", T.LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _cleaned_files(spark: SparkSession, paths: StreamPaths) -> CleanedBatch:
    """Every file so far cleaned as a batch of its own."""
    messages = _read(spark, paths, "messages", PARSED_MESSAGE_SCHEMA).where("position IS NOT NULL").withColumnRenamed("position", "seq")
    return clean_envelopes(messages, paths.day_first, batch_cols=["batch_file"])


def kept_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The kept rows of every file so far, rejected ones included."""
    return kept_reports(_cleaned_files(spark, paths)).select(*KEPT_SCHEMA.names)


def file_log(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every file with its own funnel, whether it was rejected, and whether it was unreadable."""
    files = _read(spark, paths, "messages", PARSED_MESSAGE_SCHEMA).groupBy("batch_file").agg(F.max("unreadable").alias("unreadable"))
    log = files.join(_cleaned_files(spark, paths).funnel, "batch_file", "left")
    return log.fillna(0, LOG_COLUMNS).fillna(False, ["rejected"]).select(*LOG_SCHEMA.names)


def current_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The stored table with the rows of all accepted files."""
    base = read_tracking(spark, paths.table).select(*TRACKING_COLUMNS)
    newest, rows = table_scalars(base)
    # The merge reads the kept rows several times, so they are cleaned once and written.
    written = scratch_path(spark, "kept")
    kept_rows(spark, paths).write.parquet(written)
    kept = spark.read.schema(KEPT_SCHEMA).parquet(written)
    files = kept.groupBy("batch_file").agg(F.count_if(F.col("mmsi").isNull()).alias("id_less_rows")).withColumn("rejected", F.col("id_less_rows") > 0)
    return plan_batches(base, kept, files, "batch_file", newest + 1, rows).table


def latest_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each vessel's latest rows."""
    return latest_positions(current_table(spark, paths)).select(*DATA_COLUMNS)


def trend_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Reports per ten-minute bucket."""
    return traffic_trend(current_table(spark, paths))


def funnel_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Running totals of the cleaning funnel over all files, in one row."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return file_log(spark, paths).agg(F.count("*").alias("files"), F.count_if("rejected").alias("rejected_files"),
                                      *map(total, FUNNEL_COUNTS))


def fold_arrivals(spark: SparkSession, paths: StreamPaths, table_path: str) -> None:
    """Write the current table to a new folder, the base for a new stream."""
    write_tracking_partitions(spark, current_table(spark, paths), table_path)


def raised_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All alerts so far: for each vessel and area, the row of the earliest micro-batch that found one."""
    found = _read(spark, paths, "alerts", ALERT_SCHEMA)
    earliest = F.min("batch").over(Window.partitionBy("mmsi", "area_id"))
    return found.withColumn("_earliest", earliest).where("batch = _earliest").select(*ALERT_SCHEMA.names)


def start_alert_stream(spark: SparkSession, source_dir: str, watchlist: DataFrame, areas: DataFrame, paths: StreamPaths,
                       available_now: bool = True) -> StreamingQuery:
    """Raise an alert when a vessel on the watch list first reports inside a sea area.

    A vessel has one alert for each area, raised by the first kept row there, of ``position`` in
    an accepted file. A micro-batch writes the first row of each vessel in each area to a folder of its own,
    and ``raised_alerts`` takes the earliest. So a restart neither repeats nor loses an alert, and a
    micro-batch costs the same however many alerts there are.
    """
    columns = file_columns()
    watched, areas = watchlist.select("mmsi").coalesce(1).dropna().distinct(), areas.coalesce(1)
    first = F.min(F.struct("batch_file", F.col("seq").alias("position"), "timestamp", "latitude", "longitude")).alias("row")

    def apply(messages: DataFrame, batch: int) -> None:
        rows = clean_file(messages, columns).where("NOT rejected").select(*KEPT_SCHEMA.names).join(watched, "mmsi", "left_semi")
        found = rows_in_areas(rows, areas).groupBy("mmsi", "area_id", "area_name").agg(first)
        found.select("mmsi", "area_id", "area_name", "row.*").write.mode("overwrite").parquet(_batch_folder(paths, "alerts", batch))

    return _start(spark, source_dir, paths, lambda files: file_messages(files, paths.day_first), apply, available_now)
