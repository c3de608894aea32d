"""Report-time parsing and rendering as native Column expressions.

Receivers write the report time in many layouts. Each accepted layout is matched
by shape first and then built from its fixed-position fields, so a text never
falls through to a lenient parser. Fractions of a second are cut off, never
rounded; an impossible calendar date or clock time gives null.

Accepted layouts:

* digits only: epoch seconds; values above 9223372036 (the nanosecond range of
  the original feed tools) give null;
* ``YYYY-MM-DD`` optionally followed by ``T`` or a space and ``HH:MM[:SS[.f]]``,
  then optionally ``Z``, ``+HH:MM``, ``-HH:MM`` or `` +0000 UTC``; no zone is UTC;
* ``YYYY/MM/DD HH:MM:SS``;
* ``AA/BB/YYYY HH:MM:SS``: month ``AA`` and day ``BB`` when that is a valid date,
  else day ``AA`` and month ``BB``; ``day_first`` tries the day-first reading first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH_SECONDS = 9223372036
CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss"

EPOCH_SHAPE = r"^[0-9]+\z"
ISO_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
             r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
             r"(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9]| \+0000 UTC)?\z")
YMD_SLASH_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AB_SLASH_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CANONICAL_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _int(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def _make_ts(year: Column, month: Column, day: Column, hour: Column, minute: Column,
             second: Column, zone: Column | str = "UTC") -> Column:
    """A UTC instant from calendar fields, or null when any field is out of range.

    Spark turns second 60 into the next minute, so it is rejected here.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    made = F.try_make_timestamp(year, month, day, hour, minute, second, zone_col)
    return F.when(second < 60, made)


def _digit(text: Column, pos: int) -> Column:
    return F.substring(text, pos, 1).between("0", "9")


def parse_report_time(text: Column, day_first: bool = False) -> Column:
    """Read mixed-layout report time text as a UTC timestamp at whole seconds.

    Every layout is rewritten by position into ``yyyy-MM-dd HH:mm:ss`` plus a zone
    offset and parsed once with a strict pattern, which rejects impossible dates
    and clock times. Keeping a single parse keeps the generated code small, so
    the expression stays fast wherever the optimizer copies it.
    """
    is_epoch = text.rlike(EPOCH_SHAPE)
    is_iso = text.rlike(ISO_SHAPE)
    is_ymd = text.rlike(YMD_SLASH_SHAPE)
    is_ab = text.rlike(AB_SLASH_SHAPE)

    iso_time = F.when(F.substring(text, 11, 1).isin("T", " ") & _digit(text, 12), F.concat(
        F.substring(text, 12, 5), F.lit(":"),
        F.when(F.substring(text, 17, 1) == ":", F.substring(text, 18, 2)).otherwise(F.lit("00")))) \
        .otherwise(F.lit("00:00:00"))
    a, b, year = F.substring(text, 1, 2), F.substring(text, 4, 2), F.substring(text, 7, 4)
    first, second = (b, a) if day_first else (a, b)
    preferred = F.concat(year, F.lit("-"), first, F.lit("-"), second)
    other = F.concat(year, F.lit("-"), second, F.lit("-"), first)
    ab_date = F.when(F.try_to_date(preferred, "yyyy-MM-dd").isNotNull(), preferred).otherwise(other)
    local = (
        F.when(is_iso, F.concat(F.substring(text, 1, 10), F.lit(" "), iso_time))
        .when(is_ymd, F.concat(F.translate(F.substring(text, 1, 10), "/", "-"), F.substring(text, 11, 9)))
        .when(is_ab, F.concat(ab_date, F.substring(text, 11, 9)))
    )
    tail = F.substring(text, -6, 6)
    has_offset = is_iso & (F.length(text) > 10) & F.substring(tail, 1, 1).isin("+", "-") \
        & (F.substring(tail, 4, 1) == ":")
    offset_seconds = F.when(has_offset, (F.substring(tail, 2, 2).cast("int") * 3600
                                        + F.substring(tail, 5, 2).cast("int") * 60)
                            * F.when(F.substring(tail, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))) \
        .otherwise(F.lit(0))
    local_seconds = F.unix_seconds(F.try_to_timestamp(local, F.lit(CANONICAL_FORMAT)))
    epoch_seconds = F.when(is_epoch, text.try_cast("bigint"))
    seconds = F.when(is_epoch, F.when(epoch_seconds <= MAX_EPOCH_SECONDS, epoch_seconds)) \
        .otherwise(local_seconds - offset_seconds)
    return F.timestamp_seconds(seconds)


def format_report_time(ts: Column) -> Column:
    """Canonical stored text ``YYYY-MM-DD HH:MM:SS`` (session time zone must be UTC)."""
    return F.date_format(ts, CANONICAL_FORMAT)


def is_canonical_time(text: Column) -> Column:
    """True when the whole text has the canonical shape; calendar validity is not checked."""
    return F.coalesce(text.rlike(CANONICAL_SHAPE), F.lit(False))


def parse_canonical_time(text: Column) -> Column:
    """The time of a canonical-shaped text that is also a valid date-time, else null."""
    return F.when(
        text.rlike(CANONICAL_SHAPE),
        _make_ts(_int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
                 _int(text, 12, 2), _int(text, 15, 2), _int(text, 18, 2)),
    )


def report_date(text: Column) -> Column:
    """Partition date: the first ten characters when they form a valid ``YYYY-MM-DD`` date."""
    head = F.substring(text, 1, 10)
    made = F.try_make_timestamp(_int(head, 1, 4), _int(head, 6, 2), _int(head, 9, 2),
                                F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.to_date(made))


TREND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def bucket_label(text: Column, minutes: int = 10) -> Column:
    """Dashboard label of the time bucket holding a stored time text.

    ``YYYY-MM-DD HH:`` then the minute floored to a multiple of ``minutes`` without
    zero padding, then ``:00``; e.g. ``2026-06-03 10:0:00``. Texts that are not a
    date, a space or ``T``, and ``HH:MM[:SS]`` get a null label.
    """
    has_seconds = F.length(text) == 19
    second = F.when(has_seconds, _int(text, 18, 2)).otherwise(F.lit(0))
    valid = _make_ts(_int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
                     _int(text, 12, 2), _int(text, 15, 2), second)
    floored = (F.floor(_int(text, 15, 2) / minutes) * minutes).cast("string")
    label = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 2),
                     F.lit(":"), floored, F.lit(":00"))
    return F.when(text.rlike(TREND_SHAPE) & valid.isNotNull(), label)
