"""Column functions: time layouts, canonical text, type codes, grid cells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seawake.functions import (bucket_label, format_report_time, is_canonical_time, parse_report_time,
                               report_date, ship_category, truncated_cell)

TIME_CASES = [
    ("2026-07-02T12:00:00Z", "2026-07-02 12:00:00"),
    ("2026-07-02T12:00:00.900Z", "2026-07-02 12:00:00"),
    ("2026-07-02 12:00:00", "2026-07-02 12:00:00"),
    ("1782993600", "2026-07-02 12:00:00"),
    ("2026-07-02 12:00:00.123456789 +0000 UTC", "2026-07-02 12:00:00"),
    ("2026-07-02T16:05:00+04:00", "2026-07-02 12:05:00"),
    ("2026-07-02T08:05:00-04:00", "2026-07-02 12:05:00"),
    ("2026-07-02", "2026-07-02 00:00:00"),
    ("2026-07-02 12:00", "2026-07-02 12:00:00"),
    ("2026/07/02 12:10:00", "2026-07-02 12:10:00"),
    ("02/07/2026 12:00:00", "2026-02-07 12:00:00"),
    ("13/07/2026 12:59:59", "2026-07-13 12:59:59"),
    ("20260702", "1970-08-23 11:58:22"),
    ("9223372036", "2262-04-11 23:47:16"),
    ("9223372037", None),
    ("1782993600000", None),
    ("1782993600.5", None),
    ("31/02/2026 00:00:00", None),
    ("12:00:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("2026-07-02T12:00:60Z", None),
    ("2026-07-02T24:00:00Z", None),
    ("2026-02-30 00:00:00", None),
    ("2026-07-02 12:00:00\n", None),
]


def test_time_layouts(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = df.select(format_report_time(parse_report_time(F.col("t"))).alias("x")).collect()
    assert [r.x for r in got] == [e for _, e in TIME_CASES]


def test_day_first_reading(spark):
    df = spark.createDataFrame([("02/07/2026 12:00:00",), ("13/07/2026 12:59:59",), ("07/13/2026 01:00:00",)],
                               "t string")
    got = [r.x for r in df.select(format_report_time(parse_report_time(F.col("t"), True)).alias("x")).collect()]
    assert got == ["2026-07-02 12:00:00", "2026-07-13 12:59:59", "2026-07-13 01:00:00"]


def test_report_time_is_whole_seconds_utc(spark):
    df = spark.createDataFrame([("2026-07-02T16:05:00.999+04:00",)], "t string")
    assert df.select(parse_report_time(F.col("t")).alias("x")).first().x == dt.datetime(2026, 7, 2, 12, 5, 0)


CODE_CASES = [(" 81", "Tanker"), ("81", "Tanker"), ("70.0", "Other"), ("", "Other"), ("unknown", "Other"),
              (None, "Other"), ("30", "Fishing"), ("+30", "Fishing"), ("-30", "Other"), ("0070", "Cargo"),
              ("79", "Cargo"), ("89 ", "Tanker"), ("90", "Other"), ("0", "Other"), ("7_0", "Other"),
              ("000000000000000000000000000075", "Cargo"), ("99999999999999999999999", "Other")]


def test_ship_categories(spark):
    df = spark.createDataFrame([(c,) for c, _ in CODE_CASES], "c string")
    got = [r.x for r in df.select(ship_category(F.col("c")).alias("x")).collect()]
    assert got == [e for _, e in CODE_CASES]


@pytest.mark.parametrize("text,label", [
    ("2026-06-03 10:05:00", "2026-06-03 10:0:00"),
    ("2026-06-03 10:59:59", "2026-06-03 10:50:00"),
    ("2026-06-03T10:15", "2026-06-03 10:10:00"),
    ("03/06/2026 10:15:00", None),
    ("2026-13-03 10:15:00", None),
])
def test_bucket_labels(spark, text, label):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(bucket_label(F.col("t")).alias("x")).first().x == label


def test_canonical_shape_and_dates(spark):
    df = spark.createDataFrame([("2026-13-45 99:99:99",), ("2026-06-03T10:15:00",), ("2026-06-03 10:15",)],
                               "t string")
    rows = df.select(is_canonical_time(F.col("t")).alias("c"), report_date(F.col("t")).alias("d")).collect()
    assert [r.c for r in rows] == [True, False, False]
    assert [r.d for r in rows] == [None, dt.date(2026, 6, 3), dt.date(2026, 6, 3)]


def test_cells_truncate_toward_zero(spark):
    df = spark.createDataFrame([(27.9,), (28.0,), (-1.5,), (-2.5,)], "x double")
    assert [r.c for r in df.select(truncated_cell(F.col("x")).alias("c")).collect()] == [26, 28, 0, -2]
