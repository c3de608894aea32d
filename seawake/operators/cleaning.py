"""Cleaning operators over receiver messages.

Every operator takes ``batch_cols``: the columns that identify one cleaning batch.
An empty tuple treats the whole input as one batch; ``("batch_file",)`` cleans every
envelope file as its own batch in the same set-based pass, which is how a long run
of files is processed without looping over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions import DEFAULT_BOX, Box, first_truthy, format_report_time, parse_report_time

# Message type tags that the cleaning routes; matching is exact and case-sensitive.
POSITION_REPORT = "PositionReport"
SHIP_STATIC_DATA = "ShipStaticData"

# Fields that make two position reports identical (after time normalisation).
REPORT_FIELDS = ["mmsi", "ship_name", "type_code", "latitude", "longitude",
                 "sog", "cog", "heading", "timestamp"]
REPORT_KEY = ["mmsi", "timestamp"]

# Drop reasons, in the order the rules apply.
BAD_TIME = "bad_time"
MISSING_COORDINATE = "missing_coordinate"
OUT_OF_BOUNDS = "out_of_bounds"


def route_messages(messages: DataFrame, message_type: str) -> DataFrame:
    """Messages whose ``MessageType`` is exactly ``message_type``."""
    return messages.filter(F.col("MessageType") == F.lit(message_type))


def message_type_counts(messages: DataFrame) -> DataFrame:
    """Messages per type tag, null included, and whether cleaning routes that tag."""
    return (
        messages.groupBy(F.col("MessageType").alias("message_type"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("routed", F.coalesce(
            F.col("message_type").isin(POSITION_REPORT, SHIP_STATIC_DATA), F.lit(False)))
    )


def report_fields() -> list[Column]:
    """The fields of a position envelope as columns of a flat report.

    Id and coordinates come from the header unless null or zero, each on its own;
    the body then supplies them. Speed, course and heading come from the body as sent.
    """
    meta = F.col("MetaData")
    body = F.col("Message.PositionReport")
    return [
        first_truthy(meta["MMSI"], body["Mmsi"]).alias("mmsi"),
        meta["ShipName"].alias("ship_name"),
        first_truthy(meta["latitude"], body["Latitude"]).alias("latitude"),
        first_truthy(meta["longitude"], body["Longitude"]).alias("longitude"),
        body["Sog"].alias("sog"),
        body["Cog"].alias("cog"),
        body["TrueHeading"].alias("heading"),
        meta["time_utc"].alias("time_text"),
    ]


def extract_positions(messages: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Flatten position envelopes into flat reports."""
    return route_messages(messages, POSITION_REPORT).select(*keep, *report_fields())


def registers_type() -> Column:
    """Whether a static message registers a type code: header id non-zero, type text present."""
    return F.coalesce((F.col("MetaData.MMSI") != 0) & F.col("Message.ShipStaticData.Type").isNotNull(), F.lit(False))


def extract_static_types(messages: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Static messages that register a type code."""
    return (
        route_messages(messages, SHIP_STATIC_DATA)
        .filter(registers_type())
        .select(*keep, F.col("MetaData.MMSI").alias("mmsi"), F.col("Message.ShipStaticData.Type").alias("type_code"))
    )


def type_registry(static_types: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Last registered type code per vessel (greatest ``seq``) within each batch.

    ``max_by`` aggregates partially on the map side, so a vessel that sends a large
    share of all static messages does not concentrate in one task.
    """
    return static_types.groupBy(*batch_cols, "mmsi").agg(
        F.max_by("type_code", "seq").alias("type_code"))


def attach_ship_type(positions: DataFrame, registry: DataFrame,
                     batch_cols: Sequence[str] = ()) -> DataFrame:
    """Left lookup of each report's registered type code by vessel id, ignoring time.

    The registry has one row per vessel and batch; adaptive execution broadcasts it
    when its measured size is small and otherwise uses a skew-aware shuffle join.
    """
    return positions.join(registry, [*batch_cols, "mmsi"], "left")


def normalize_timestamps(positions: DataFrame, day_first: bool = False) -> DataFrame:
    """Add ``report_time`` (UTC, whole seconds) and its canonical text ``timestamp``."""
    with_time = positions.withColumn("report_time", parse_report_time(F.col("time_text"), day_first))
    return with_time.withColumn("timestamp", format_report_time(F.col("report_time")))


def has_coordinates(lat: Column | None = None, lon: Column | None = None) -> Column:
    """Both coordinates present: neither null nor NaN."""
    lat = F.col("latitude") if lat is None else lat
    lon = F.col("longitude") if lon is None else lon
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def drop_reason(box: Box = DEFAULT_BOX) -> Column:
    """The first row-level rule a normalised report fails, or null when it passes them all."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(F.col("report_time").isNull(), F.lit(BAD_TIME))
        .when(~has_coordinates(lat, lon), F.lit(MISSING_COORDINATE))
        .when(~box.contains(lat, lon), F.lit(OUT_OF_BOUNDS))
    )


def drop_bad_timestamps(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("report_time").isNotNull())


def drop_missing_coords(df: DataFrame) -> DataFrame:
    return df.filter(has_coordinates())


def filter_bbox(df: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    return df.filter(box.contains(F.col("latitude"), F.col("longitude")))


def report_groups(tagged: DataFrame, batch_cols: Sequence[str] = (),
                  carry: Sequence[str] = ()) -> DataFrame:
    """Normalised reports grouped by batch and all report fields (nulls equal).

    A type code that is the same for all of a vessel's reports may be absent and attached later.

    One row per distinct report with ``drop_reason`` (a function of the nine
    fields), ``copies``, its first ``seq`` (and ``carry`` columns) and ``_passes``.
    The grouping spreads any vessel over all partitions, and the map side combines
    copies before the shuffle. Both the drop-reason counts and the deduplication
    read this one aggregate, so the time parse runs once per row.
    """
    fields = [c for c in REPORT_FIELDS if c in tagged.columns]
    groups = tagged.groupBy(*batch_cols, *fields, "drop_reason").agg(*group_totals(carry))
    return groups.select("*", "_first.*").drop("_first") if carry else groups


def group_totals(carry: Sequence[str] = ()) -> list[Column]:
    """What ``report_groups`` computes for each distinct report. With ``carry``, its first ``seq`` is a field of ``_first``."""
    first = F.min(F.struct("seq", *carry)).alias("_first") if carry else F.min("seq").alias("seq")
    return [F.count(F.lit(1)).alias("copies"), F.min(F.col("drop_reason").isNull()).alias("_passes"), first]


def rank_report_groups(groups: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Rank passing report groups by arrival within their vessel-and-second key.

    Adds ``arrival`` (1 for the first arrival of a key), ``variants`` (distinct
    passing reports of the key) and ``reports`` (their rows). Failing groups get a
    window partition of their own (keyed by their first ``seq``), so rows without
    a time never gather under one vessel. The result carries everything the
    funnel and the kept rows need, so both read one pipeline.
    """
    return groups.withColumns(arrival_columns(batch_cols))


def arrival_columns(batch_cols: Sequence[str] = ()) -> dict[str, Column]:
    """The columns that ``rank_report_groups`` adds."""
    passes = F.col("_passes")
    window_key = F.when(passes, F.col("timestamp")).otherwise(F.concat(F.lit("#"), F.col("seq").cast("string")))
    by_arrival = Window.partitionBy(*batch_cols, "mmsi", window_key).orderBy("seq")
    whole_key = by_arrival.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {
        "variants": F.count(F.lit(1)).over(whole_key),
        "reports": F.sum("copies").over(whole_key),
        "arrival": F.row_number().over(by_arrival),
    }


def exact_reports(ranked: DataFrame) -> DataFrame:
    """Reports after exact deduplication: one row per distinct passing report."""
    return ranked.filter(F.col("_passes")).drop("_passes", "drop_reason", "variants", "reports", "arrival")


def first_arrivals(ranked: DataFrame) -> DataFrame:
    """The kept row of each vessel-and-second key, with ``reports`` and ``variants``.

    The filter is on window and aggregate outputs, which the optimizer cannot push
    below the window or the aggregation.
    """
    return (ranked.filter(F.col("_passes") & (F.col("arrival") == 1))
            .drop("_passes", "drop_reason", "arrival", "copies"))
