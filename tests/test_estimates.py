"""Approximate statistics stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from seawake.functions import bucket_label, truncated_cell
from seawake.plans import fleet_reports
from seawake.sources.tables import read_table


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def _within(estimates, exact, rel=0.05):
    assert set(estimates) == set(exact)
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= rel * value, key


def test_vessels_by_type(spark, folder):
    t = read_table(spark, folder, "ais_tracking")
    exact = {r[0]: r[1] for r in t.groupBy("ship_category").agg(F.count_distinct("mmsi")).collect()}
    est = {r[0]: r[1] for r in fleet_reports.approx_vessels_by_type(spark, folder).collect()}
    _within(est, exact)


def test_vessels_per_cell_and_bucket(spark, folder):
    t = read_table(spark, folder, "ais_tracking")
    cells = t.groupBy(truncated_cell(F.col("latitude")), truncated_cell(F.col("longitude"))) \
        .agg(F.count_distinct("mmsi")).collect()
    est = {(r[0], r[1]): r[2] for r in fleet_reports.approx_vessels_per_cell(spark, folder).collect()}
    _within(est, {(r[0], r[1]): r[2] for r in cells})
    buckets = t.groupBy(bucket_label(F.col("timestamp"))).agg(F.count_distinct("mmsi")).collect()
    est = {r[0]: r[1] for r in fleet_reports.approx_vessels_per_bucket(spark, folder).collect()}
    _within(est, {r[0]: r[1] for r in buckets})


def test_speed_quantiles_rank_error(spark, folder):
    t = read_table(spark, folder, "ais_tracking").filter(F.col("sog").isNotNull())
    speeds = {}
    for r in t.select("ship_category", "sog").collect():
        speeds.setdefault(r[0], []).append(r[1])
    for r in fleet_reports.approx_speed_quantiles_by_type(spark, folder).collect():
        values = sorted(speeds[r.ship_category])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1
