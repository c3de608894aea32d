"""The one-pass ingest plan equals applying the files one at a time, in order."""

from pyspark.sql import functions as F

from conftest import tables_dir
from seawake.operators import stats
from seawake.plans import cleaning_reports, fleet_reports
from seawake.plans.clean import clean_envelopes
from seawake.schemas import TRACKING_COLUMNS
from seawake.sources.tables import read_table

FILES = 14


def _inputs(spark):
    folder = tables_dir("sf0.001")
    messages = read_table(spark, folder, "ais_messages")
    names = sorted(r[0] for r in messages.select("batch_file").distinct().collect())[:FILES]
    messages = messages.filter(F.col("batch_file").isin(names))
    return read_table(spark, folder, "ais_tracking").select(*TRACKING_COLUMNS), messages, names


def test_dashboard_record_equals_its_parts(spark):
    folder = tables_dir("sf0.01")
    t = read_table(spark, folder, "ais_tracking")
    record = fleet_reports.dashboard_stats(spark, folder).first()
    overall = stats.overall_stats(t).first()
    assert (record.total_active_ships, record.average_speed_overall) == tuple(overall)
    assert record.vessel_count_by_type == {r[0]: r[1] for r in stats.vessel_count_by_type(t).collect()}
    assert record.avg_speed_by_type == {r[0]: r[1] for r in stats.avg_speed_by_type(t).collect()}
    assert sorted(tuple(g) for g in record.density_grid) == sorted(tuple(r) for r in stats.density_grid(t).collect())
    assert sorted((tuple(x) for x in record.traffic_trend), key=repr) == \
        sorted((tuple(r) for r in stats.traffic_trend(t).collect()), key=repr)


def test_type_code_conflicts_brute_force(spark):
    folder = tables_dir("sf0.01")
    got = {r.mmsi: (r.codes, r.categories, r.final_code)
           for r in cleaning_reports.type_code_conflicts(spark, folder).collect()}
    static = read_table(spark, folder, "ais_messages").filter(
        (F.col("MessageType") == "ShipStaticData") & F.col("MetaData.MMSI").isNotNull()
        & (F.col("MetaData.MMSI") != 0) & F.col("Message.ShipStaticData.Type").isNotNull()) \
        .select("seq", F.col("MetaData.MMSI").alias("mmsi"), F.col("Message.ShipStaticData.Type").alias("code"))
    by_vessel = {}
    for r in static.collect():
        by_vessel.setdefault(r.mmsi, []).append((r.seq, r.code))

    def category(code):
        text = code.strip()
        digits = text[1:] if text[:1] in "+-" else text
        if not digits.isascii() or not digits.isdigit():
            return "Other"
        value = int(text)
        return "Fishing" if value == 30 else "Cargo" if 70 <= value <= 79 else \
            "Tanker" if 80 <= value <= 89 else "Other"

    expected = {}
    for mmsi, items in by_vessel.items():
        codes = sorted({c for _, c in items})
        if len(codes) > 1:
            expected[mmsi] = (codes, sorted({category(c) for c in codes}), max(items)[1])
    assert got == expected
