"""Micro-batches that run again after a stop, and alerts. All vessels and places are made up for the test."""

import glob
import os

from batches import BATCH_ONE, BATCH_TWO, ID_LESS, position, write_batch
from seawake.streaming.envelope_stream import (StreamPaths, current_table, file_log, raised_alerts, start_alert_stream,
                                               start_envelope_stream)

NOON = "2026-07-02T12:00:00Z"


def paths_in(workdir):
    return StreamPaths(*[os.path.join(workdir, name) for name in ("table", "state", "checkpoint")])


def forget_last_commit(paths):
    """Leave the checkpoint as a stop between a micro-batch's results and its commit does."""
    commits = [f for f in glob.glob(os.path.join(paths.checkpoint, "commits", "*")) if os.path.basename(f).isdigit()]
    last = max(commits, key=lambda f: int(os.path.basename(f)))
    os.remove(last)
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_file_cleaned_again_counts_once(spark, workdir):
    source, paths = os.path.join(workdir, "in"), paths_in(workdir)
    seen = []
    for i, messages in enumerate((BATCH_ONE, ID_LESS, BATCH_TWO)):
        write_batch(source, f"f{i}.json", messages)
        start_envelope_stream(spark, source, paths).awaitTermination()
        before = rows(current_table(spark, paths)), rows(file_log(spark, paths))
        forget_last_commit(paths)
        start_envelope_stream(spark, source, paths).awaitTermination()
        assert (rows(current_table(spark, paths)), rows(file_log(spark, paths))) == before
        seen.append((len(before[0]), len(before[1])))
    assert seen == [(5, 1), (5, 2), (5, 3)]


def test_one_alert_for_each_vessel_and_area(spark, workdir):
    source, paths = os.path.join(workdir, "in"), paths_in(workdir)
    watchlist = spark.createDataFrame([(7,), (7,), (8,), (None,)], "mmsi long")
    areas = spark.createDataFrame([(1, "all", 12.0, 28.0, 50.0, 65.0), (2, "port", 20.0, 21.0, 55.0, 56.0)],
                                  "area_id int, area_name string, lat_min double, lat_max double, lon_min double, lon_max double")
    files = [
        [position(9, "X", NOON, 20.5, 55.5, 1.0), position(7, "A", "soon", 20.5, 55.5, 1.0), position(7, "A", NOON, 15.0, 60.0, 1.0)],
        [position(None, "X", NOON, 20.5, 55.5, 1.0), position(8, "B", NOON, 20.5, 55.5, 1.0)],                # rejected
        [position(7, "A", "2026-07-02T13:00:00Z", 21.0, 56.0, 1.0), position(7, "A", "2026-07-01T13:00:00Z", 20.0, 55.0, 1.0)],
        [position(7, "A", "2026-07-01T09:00:00Z", 20.5, 55.5, 1.0), position(8, "B", "2026-06-01T09:00:00Z", 20.5, 55.5, 1.0)],
    ]
    wanted = {(7, 1): ("f0.json", 2), (7, 2): ("f2.json", 0), (8, 1): ("f3.json", 1), (8, 2): ("f3.json", 1)}
    for i, messages in enumerate(files):
        write_batch(source, f"f{i}.json", messages)
        start_alert_stream(spark, source, watchlist, areas, paths).awaitTermination()
        forget_last_commit(paths)
        start_alert_stream(spark, source, watchlist, areas, paths).awaitTermination()
        alerts = raised_alerts(spark, paths).collect()
        assert {(a.mmsi, a.area_id): (a.batch_file, a.position) for a in alerts} == {
            key: raised for key, raised in wanted.items() if raised[0] <= f"f{i}.json"}
        assert len(alerts) == len({(a.mmsi, a.area_id) for a in alerts})


def test_each_file_takes_one_job_to_find_its_alerts(spark, workdir):
    source, paths = os.path.join(workdir, "in"), paths_in(workdir)
    watchlist, area = os.path.join(workdir, "watchlist"), os.path.join(workdir, "areas")
    spark.createDataFrame([(7,)], "mmsi long").write.parquet(watchlist)
    spark.sql("SELECT 1 AS area_id, 'all' AS area_name, 12D AS lat_min, 28D AS lat_max, 50D AS lon_min, 65D AS lon_max").write.parquet(area)
    for i in range(3):
        write_batch(source, f"f{i}.json", [position(7, "A", f"2026-07-0{i + 1}T12:00:00Z", 20.5, 55.5, 1.0)])
    query = start_alert_stream(spark, source, spark.read.parquet(watchlist), spark.read.parquet(area), paths)
    query.awaitTermination()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 3
    assert [a.batch_file for a in raised_alerts(spark, paths).collect()] == ["f0.json"]
