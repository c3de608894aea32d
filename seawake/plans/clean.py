"""Cleaning a batch of position reports end to end.

The stages follow the order the rules must apply in: parse the time, drop
reports without a time, without both coordinates, or outside the box, then drop
exact copies and finally later arrivals of an already kept vessel-and-second key.
Each report counts under the first rule it fails, which gives the cleaning funnel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.functions import DEFAULT_BOX, Box, ship_category
from seawake.operators.cleaning import (BAD_TIME, MISSING_COORDINATE, OUT_OF_BOUNDS, POSITION_REPORT,
                                        attach_ship_type, drop_reason, exact_reports, first_arrivals,
                                        rank_report_groups, report_groups,
                                        extract_positions, extract_static_types, normalize_timestamps,
                                        type_registry)

FUNNEL_COUNTS = ["messages", "position_reports", BAD_TIME, MISSING_COORDINATE, OUT_OF_BOUNDS,
                 "exact_duplicate", "key_duplicate", "kept"]
KEPT_COLUMNS = ["seq", "mmsi", "ship_name", "ship_category", "latitude", "longitude",
                "sog", "cog", "heading", "timestamp"]
_ONE_BATCH = "_one_batch"


@dataclass
class CleanedBatch:
    """Lazy results of cleaning one or many batches.

    ``tagged``: every position report, normalised, with ``drop_reason`` for the row
    rules; ``exact``: reports after exact deduplication; ``kept``: one row per kept
    report with ``ship_category``; ``funnel``: one row of counts per batch.
    """

    tagged: DataFrame
    exact: DataFrame
    kept: DataFrame
    funnel: DataFrame
    batch_cols: tuple[str, ...]
    persisted: list[DataFrame] = field(default_factory=list)


def _batch_cols(df: DataFrame, batch_cols: Sequence[str]) -> tuple[DataFrame, tuple[str, ...]]:
    if batch_cols:
        return df, tuple(batch_cols)
    return df.withColumn(_ONE_BATCH, F.lit(0)), (_ONE_BATCH,)


def _finish(df: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    return df.drop(_ONE_BATCH) if _ONE_BATCH in batch_cols else df


def outcome_counts() -> dict[str, Column]:
    """Totals over ranked report groups: reports per drop reason, duplicates, kept rows and those without an id."""
    passes, copies, arrival = F.col("_passes"), F.col("copies"), F.col("arrival")
    total = lambda where, n=F.lit(1): F.sum(F.when(where, n).otherwise(F.lit(0)))
    first = passes & (arrival == 1)
    return {
        **{r: total(F.col("drop_reason") == r, copies) for r in (BAD_TIME, MISSING_COORDINATE, OUT_OF_BOUNDS)},
        "exact_duplicate": total(passes, copies - 1),
        "key_duplicate": total(passes & (arrival > 1)),
        "kept": total(first),
        "id_less_rows": total(first & F.col("mmsi").isNull()),
    }


def _clean_reports(message_counts: DataFrame, positions: DataFrame, batch_cols: tuple[str, ...],
                   day_first: bool, box: Box, carry: Sequence[str], persist: bool = False,
                   registry: DataFrame | None = None) -> CleanedBatch:
    """Clean flat reports. Type codes of a ``registry`` join the few rows that are left, not the raw reports."""
    typed = lambda rows: rows if registry is None else attach_ship_type(rows, registry, batch_cols)
    tagged = normalize_timestamps(positions, day_first).withColumn("drop_reason", drop_reason(box))
    ranked = rank_report_groups(report_groups(tagged, batch_cols, carry), batch_cols)
    persisted = []
    if persist:
        # Kept rows and the funnel both read the ranked groups; keep them once.
        ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(ranked)
    exact = typed(exact_reports(ranked))
    kept = typed(first_arrivals(ranked)).withColumn("ship_category", ship_category(F.col("type_code")))

    counts = ranked.groupBy(*batch_cols).agg(*[total.alias(name) for name, total in outcome_counts().items()])
    funnel = (
        message_counts.join(counts, list(batch_cols), "left")
        .fillna(0, subset=[BAD_TIME, MISSING_COORDINATE, OUT_OF_BOUNDS,
                           "exact_duplicate", "key_duplicate", "kept", "id_less_rows"])
        .withColumn("dropped", F.col("position_reports") - F.col("kept"))
        .withColumn("rejected", F.col("id_less_rows") > 0)
        .select(*batch_cols, *[F.col(c).cast("bigint") for c in FUNNEL_COUNTS],
                F.col("dropped").cast("bigint"), "rejected",
                F.col("id_less_rows").cast("bigint"))
    )
    return CleanedBatch(_finish(tagged, batch_cols), _finish(exact, batch_cols),
                        _finish(kept, batch_cols), _finish(funnel, batch_cols), tuple(batch_cols),
                        persisted)


def clean_envelopes(messages: DataFrame, day_first: bool = False, box: Box = DEFAULT_BOX,
                    batch_cols: Sequence[str] = (), carry: Sequence[str] = (),
                    persist: bool = False) -> CleanedBatch:
    """Clean receiver messages into keyed, categorised position reports.

    ``messages`` needs ``seq`` (arrival order within a batch), ``MessageType``,
    ``MetaData`` and ``Message``. Each batch builds its own type registry from its
    static messages, complete before lookup, so a static message arriving after a
    position still types it. ``carry`` names extra message columns (for example
    ``received_at``) to keep on the kept rows.
    """
    messages, batch_cols = _batch_cols(messages, batch_cols)
    keep = ["seq", *batch_cols, *carry]
    registry = type_registry(extract_static_types(messages, keep), batch_cols)
    positions = extract_positions(messages, keep)
    message_counts = messages.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("MessageType") == POSITION_REPORT).alias("position_reports"))
    return _clean_reports(message_counts, positions, batch_cols, day_first, box, carry, persist, registry)


def clean_flat_reports(lines: DataFrame, day_first: bool = False, box: Box = DEFAULT_BOX,
                       batch_cols: Sequence[str] = (), carry: Sequence[str] = (),
                       persist: bool = False) -> CleanedBatch:
    """Clean flat export lines; each line carries its own type code, so no registry is used.

    ``lines`` needs ``seq`` (line order within a batch) and the nine flat columns.
    """
    lines, batch_cols = _batch_cols(lines, batch_cols)
    positions = lines.select(
        "seq", *batch_cols, *carry, "mmsi", "ship_name",
        F.col("ship_type_code").alias("type_code"), "latitude", "longitude",
        "sog", "cog", "heading", F.col("timestamp").alias("time_text"))
    line_counts = lines.groupBy(*batch_cols).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.lit(1)).alias("position_reports"))
    return _clean_reports(line_counts, positions, batch_cols, day_first, box, carry, persist)


def kept_reports(cleaned: CleanedBatch) -> DataFrame:
    """Kept rows in the stored layout plus ``seq`` (and any batch columns)."""
    batch = [c for c in cleaned.batch_cols if c != _ONE_BATCH]
    return cleaned.kept.select(*batch, *KEPT_COLUMNS)
