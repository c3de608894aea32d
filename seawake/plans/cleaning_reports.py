"""Jobs over raw receiver messages (``ais_messages``) and flat exports (``flat_reports``).

Each job takes a SparkSession and the folder holding the tables, and returns a
lazy DataFrame. Whole-table jobs treat all messages as one cleaning batch; the
per-file jobs clean every ``batch_file`` as its own batch in one set-based pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.functions import ship_category
from seawake.operators import cleaning as C
from seawake.operators.areas import area_box
from seawake.operators.ids import assign_ids
from seawake.operators.upsert import RequiredFieldError, upsert
from seawake.plans.clean import FUNNEL_COUNTS, CleanedBatch, clean_envelopes, kept_reports
from seawake.schemas import DATA_COLUMNS
from seawake.session import scratch_path
from seawake.sources.store import write_tracking_partitions
from seawake.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ais_messages")


def _clean_all(spark: SparkSession, tables_dir: str, **kw) -> CleanedBatch:
    return clean_envelopes(_messages(spark, tables_dir), **kw)


def normalize_timestamps(spark: SparkSession, tables_dir: str, day_first: bool = False) -> DataFrame:
    """Every position report's time text read as a UTC time at whole seconds, or null."""
    positions = C.extract_positions(_messages(spark, tables_dir))
    return C.normalize_timestamps(positions, day_first).select("seq", "time_text", "report_time")


def extract_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position envelopes flattened into flat reports, with the header-then-body fallback."""
    return C.extract_positions(_messages(spark, tables_dir))


def drop_bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position reports whose time parses, with the canonical time text."""
    normalized = C.normalize_timestamps(C.extract_positions(_messages(spark, tables_dir)))
    return C.drop_bad_timestamps(normalized).select("seq", "mmsi", "timestamp")


def drop_missing_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with a time and both coordinates (neither null nor NaN)."""
    normalized = C.normalize_timestamps(C.extract_positions(_messages(spark, tables_dir)))
    return C.drop_missing_coords(C.drop_bad_timestamps(normalized)).select("seq", "latitude", "longitude")


def filter_bbox(spark: SparkSession, tables_dir: str, area_id: int = 1) -> DataFrame:
    """Reports with a time and coordinates inside one named sea area, edges inclusive."""
    normalized = C.normalize_timestamps(C.extract_positions(_messages(spark, tables_dir)))
    with_coords = C.drop_missing_coords(C.drop_bad_timestamps(normalized))
    box = area_box(read_table(spark, tables_dir, "sea_areas"), area_id)
    if box is None:
        with_coords = with_coords.filter(F.lit(False))
    else:
        with_coords = C.filter_bbox(with_coords, box)
    return with_coords.select("seq", "latitude", "longitude")


def type_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last reported type code per vessel, in arrival order, over all static messages."""
    return C.type_registry(C.extract_static_types(_messages(spark, tables_dir)))


def extract_static_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Static messages that register a type code, with vessel id and code text."""
    return C.extract_static_types(_messages(spark, tables_dir))


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per type tag and whether cleaning routes that tag."""
    return C.message_type_counts(_messages(spark, tables_dir))


def ship_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every type code text seen in either feed, null included, with its category."""
    static_codes = _messages(spark, tables_dir).select(
        F.col("Message.ShipStaticData.Type").alias("type_code"))
    flat_codes = read_table(spark, tables_dir, "flat_reports").select(
        F.col("ship_type_code").alias("type_code"))
    codes = static_codes.unionByName(flat_codes).distinct()
    return codes.withColumn("ship_category", ship_category(F.col("type_code")))


def attach_ship_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position report with the type code registered for its vessel, or null."""
    messages = _messages(spark, tables_dir)
    registry = C.type_registry(C.extract_static_types(messages))
    positions = C.extract_positions(messages).select("seq", "mmsi")
    return C.attach_ship_type(positions, registry).select("seq", "mmsi", "type_code")


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports after the row rules with exact copies (all nine fields) removed."""
    return _clean_all(spark, tables_dir).exact.select("seq", *C.REPORT_FIELDS)


def drop_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival per vessel and second among exact-deduplicated reports."""
    return _clean_all(spark, tables_dir).kept.select("seq", "mmsi", "timestamp")


def clean_envelopes_job(spark: SparkSession, tables_dir: str, day_first: bool = False) -> DataFrame:
    """All messages cleaned as one batch into keyed, categorised reports; nothing is written."""
    return kept_reports(_clean_all(spark, tables_dir, day_first=day_first))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of messages, position reports, each drop reason and kept rows for one batch."""
    funnel = _clean_all(spark, tables_dir).funnel
    # A sum without a key gives its one row for an empty batch as well.
    return funnel.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in [*FUNNEL_COUNTS, "dropped"]])


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept reports per ship category in the cleaned batch, largest first."""
    kept = _clean_all(spark, tables_dir).kept
    return (kept.groupBy("ship_category").agg(F.count(F.lit(1)).alias("reports"))
            .orderBy(F.desc("reports"), "ship_category"))


def tanker_positions_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each tanker is now: clean all messages in memory, latest kept report per vessel.

    The latest report is taken with ``max(struct(timestamp, ...))`` per vessel, an
    aggregate that combines on the map side, and the Tanker filter applies after it.
    """
    kept = _clean_all(spark, tables_dir).kept.filter(F.col("mmsi").isNotNull())
    rest = [c for c in DATA_COLUMNS if c not in ("mmsi", "timestamp")]
    latest = kept.groupBy("mmsi").agg(F.max(F.struct("timestamp", *rest)).alias("_last"))
    return (latest.select("mmsi", "_last.*").filter(F.col("ship_category") == "Tanker")
            .select(*DATA_COLUMNS))


def cleaning_funnel_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning funnel of every envelope file as its own batch, and whether it is rejected."""
    cleaned = clean_envelopes(_messages(spark, tables_dir), batch_cols=["batch_file"])
    return cleaned.funnel.select("batch_file", *FUNNEL_COUNTS, "rejected")


def late_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per envelope file, how late its kept reports reached the receiver.

    Lateness is ``received_at`` minus the report time, truncated to whole seconds.
    """
    cleaned = clean_envelopes(_messages(spark, tables_dir), batch_cols=["batch_file"],
                              carry=["received_at"])
    kept = cleaned.kept.withColumn("_report_time", F.to_timestamp("timestamp"))
    lateness = ((F.unix_micros("received_at") - F.unix_micros("_report_time")) / F.lit(1_000_000)) \
        .cast("bigint")
    return (
        kept.withColumn("lateness", lateness)
        .groupBy("batch_file")
        .agg(F.count(F.lit(1)).alias("kept"),
             F.count_if(F.col("lateness") > 3600).alias("late_1h"),
             F.count_if(F.col("lateness") > 86400).alias("late_1d"),
             F.max("lateness").alias("max_lateness"))
    )


def key_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessel-and-second keys reported more than once with differing content."""
    exact = _clean_all(spark, tables_dir).exact
    return (
        exact.groupBy(*C.REPORT_KEY)
        .agg(F.count(F.lit(1)).alias("reports"), F.min("seq").alias("kept_seq"),
             F.count_distinct("latitude", "longitude").alias("positions"))
        .filter(F.col("reports") > 1)
    )


def type_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels whose static messages report more than one type code, and the code that wins."""
    static = C.extract_static_types(_messages(spark, tables_dir))
    registry = C.type_registry(static).withColumnRenamed("type_code", "final_code")
    codes = (
        static.select("mmsi", "type_code").distinct()
        .groupBy("mmsi").agg(F.sort_array(F.collect_list("type_code")).alias("codes"))
        .filter(F.size("codes") > 1)
    )
    categories = F.array_sort(F.array_distinct(F.transform("codes", ship_category)))
    return (codes.withColumn("categories", categories)
            .join(registry, "mmsi", "left")
            .select("mmsi", "codes", "categories", "final_code"))


def vessel_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels that report under more than one exact name text in position messages."""
    names = (C.extract_positions(_messages(spark, tables_dir))
             .filter(F.col("mmsi").isNotNull() & F.col("ship_name").isNotNull())
             .select("mmsi", "ship_name").distinct())
    return (
        names.groupBy("mmsi")
        .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("ship_name")).alias("names"))
        .filter(F.col("variants") > 1)
    )


def enforce_required_fields(spark: SparkSession, tables_dir: str, on_null: str = "fail",
                            table_path: str | None = None) -> DataFrame:
    """Write the cleaned batch to a table and count the nulls of its required columns.

    With ``on_null`` "fail" a null keeps the batch from being written; "drop" leaves such rows out.
    """
    batch = assign_ids(kept_reports(_clean_all(spark, tables_dir)), 1)
    try:
        nulls = write_tracking_partitions(spark, batch, table_path or scratch_path(spark, "tracking"), on_null)
    except RequiredFieldError as refused:
        nulls = refused.nulls
    return spark.createDataFrame(list(nulls.items()), "column_name string, nulls bigint")


def _batch_for_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_reports(_clean_all(spark, tables_dir)).filter(F.col("mmsi").isNotNull())


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New row ids for the cleaned batch, consecutive in arrival order after the greatest stored id."""
    tracking = read_table(spark, tables_dir, "ais_tracking")
    start = (tracking.agg(F.max("id")).first()[0] or 0) + 1
    return assign_ids(_batch_for_store(spark, tables_dir).select("seq"), start).select("seq", "id")


def upsert_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table merged with the cleaned batch: a batch row replaces all rows of its key."""
    existing = read_table(spark, tables_dir, "ais_tracking").select(*DATA_COLUMNS)
    return upsert(existing, _batch_for_store(spark, tables_dir).select(*DATA_COLUMNS))
