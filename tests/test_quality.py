"""Each integrity check fails on a table made to break it, and passes on a clean one."""

import pytest

from seawake.operators import quality
from seawake.schemas import TRACKING_SCHEMA

GOOD = [
    (1, 1001, "ALPHA", "Tanker", 12.0, 50.0, 10.0, 90.0, 511, "2026-07-02 12:00:00"),
    (2, 1002, None, "Cargo", 28.0, 65.0, None, None, None, "2026-07-02 12:05:00"),
]


def _verify(spark, rows):
    df = spark.createDataFrame(rows, TRACKING_SCHEMA)
    return {r.check: (r.violations, r.passed) for r in quality.verify_tracking(df).collect()}


def test_clean_table_passes(spark):
    result = _verify(spark, GOOD)
    assert result == {"non_empty": (0, True), "bounds": (0, True), "unique_key": (0, True),
                      "time_format": (0, True), "categories": (0, True), "all": (0, True)}


def test_empty_table_reports_only_non_empty(spark):
    assert _verify(spark, []) == {"non_empty": (1, False), "all": (1, False)}


@pytest.mark.parametrize("row,check", [
    ((3, 1003, "X", "Other", 28.1, 60.0, 1.0, 1.0, 1, "2026-07-02 12:00:00"), "bounds"),
    ((3, 1001, "X", "Tanker", 20.0, 60.0, 1.0, 1.0, 1, "2026-07-02 12:00:00"), "unique_key"),
    ((3, 1003, "X", "Other", 20.0, 60.0, 1.0, 1.0, 1, "2026/07/02"), "time_format"),
    ((3, 1003, "X", "cargo", 20.0, 60.0, 1.0, 1.0, 1, "2026-07-02 13:00:00"), "categories"),
])
def test_each_check_fails_alone(spark, row, check):
    result = _verify(spark, GOOD + [row])
    assert result[check] == (1, False)
    assert result["all"] == (1, False)
    assert all(v == (0, True) for k, v in result.items() if k not in (check, "all"))


def test_listings_match_counts(spark):
    rows = GOOD + [(3, 1001, "X", "Tanker ", 30.0, 60.0, 1.0, 1.0, 1, "2026-07-02 12:00:00"),
                   (4, 1001, "X", "Tanker", 20.0, 60.0, 1.0, 1.0, 1, "2026-07-02 12:00:00")]
    df = spark.createDataFrame(rows, TRACKING_SCHEMA)
    assert [r.id for r in quality.check_bounds(df).collect()] == [3]
    assert [(r.mmsi, r.cnt) for r in quality.check_unique_key(df).collect()] == [(1001, 3)]
    cats = {r.ship_category: r.valid for r in quality.check_categories(df).collect()}
    assert cats == {"Tanker": True, "Cargo": True, "Tanker ": False}
