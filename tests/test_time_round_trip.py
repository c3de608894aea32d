"""Round trip: instants written in every accepted layout parse back to the same UTC second."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seawake.functions import format_report_time, parse_report_time

INSTANTS = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))
OFFSETS = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: m - m % 15)


def _layouts(t: dt.datetime, offset_minutes: int, fraction: int) -> list[str]:
    local = t + dt.timedelta(minutes=offset_minutes)
    sign = "+" if offset_minutes >= 0 else "-"
    hh, mm = divmod(abs(offset_minutes), 60)
    texts = [
        t.strftime("%Y-%m-%dT%H:%M:%SZ"),
        t.strftime("%Y-%m-%dT%H:%M:%S") + f".{fraction:03d}Z",
        t.strftime("%Y-%m-%d %H:%M:%S") + f".{fraction:09d} +0000 UTC",
        local.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{hh:02d}:{mm:02d}",
        t.strftime("%Y-%m-%d %H:%M:%S"),
        t.strftime("%Y/%m/%d %H:%M:%S"),
        str(int(t.replace(tzinfo=dt.timezone.utc).timestamp())),
    ]
    if t.day > 12 or t.day == t.month:
        texts.append(t.strftime("%d/%m/%Y %H:%M:%S"))
    texts.append(t.strftime("%m/%d/%Y %H:%M:%S"))
    return texts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(INSTANTS, OFFSETS, st.integers(0, 999)), min_size=20, max_size=40))
def test_every_layout_round_trips(spark, cases):
    rows = []
    for t, offset, fraction in cases:
        t = t.replace(microsecond=0)
        expected = t.strftime("%Y-%m-%d %H:%M:%S")
        rows.extend((text, expected) for text in _layouts(t, offset, fraction))
    df = spark.createDataFrame(rows, "text string, expected string")
    got = df.select("text", "expected", format_report_time(parse_report_time(F.col("text"))).alias("got"))
    wrong = got.filter(~F.col("got").eqNullSafe(F.col("expected"))).collect()
    assert wrong == []
