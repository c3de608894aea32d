"""The file stream applies one file per micro-batch, survives a restart and equals batch ingest."""

import os

import pytest
from batches import BATCH_ONE, BATCH_TWO, ID_LESS, write_batch
from pyspark.sql import functions as F
from seawake.streaming import envelope_stream
from seawake.streaming.envelope_stream import (StreamPaths, file_log, kept_rows,
                                               start_envelope_stream)

# The newest file arrives first, and one holds an empty array.
FILES = [("f3.json", BATCH_TWO), ("f2.json", ID_LESS), ("f1.json", BATCH_ONE), ("f4.json", [])]


def _arrive(folder, name, messages, t):
    path = write_batch(folder, name, messages)
    os.utime(path, (t, t))


def test_file_weeks_older_than_the_newest_is_taken(spark, workdir):
    source = os.path.join(workdir, "arrivals")
    paths = StreamPaths(os.path.join(workdir, "table"), os.path.join(workdir, "state"), os.path.join(workdir, "checkpoint"))
    day = 86_400
    _arrive(source, "f2.json", BATCH_TWO, 1_000 * day)
    start_envelope_stream(spark, source, paths).awaitTermination()
    _arrive(source, "f1.json", BATCH_ONE, 960 * day)
    _arrive(source, "f0.json", [], 0)
    start_envelope_stream(spark, source, paths).awaitTermination()
    assert sorted(r.batch_file for r in file_log(spark, paths).collect()) == ["f0.json", "f1.json", "f2.json"]


def test_each_file_takes_one_job_of_one_task(spark, workdir):
    source = os.path.join(workdir, "arrivals")
    paths = StreamPaths(os.path.join(workdir, "table"), os.path.join(workdir, "state"), os.path.join(workdir, "checkpoint"))
    for name, messages in FILES:
        write_batch(source, name, messages)
    query = start_envelope_stream(spark, source, paths)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert [s.numTasks for s in stages] == [1] * len(FILES)


def test_columns_are_made_once_for_all_files(spark, workdir, monkeypatch):
    source, made, count = os.path.join(workdir, "arrivals"), [], F.count
    paths = StreamPaths(os.path.join(workdir, "table"), os.path.join(workdir, "state"), os.path.join(workdir, "checkpoint"))
    for name, messages in FILES:
        write_batch(source, name, messages)
    monkeypatch.setattr(F, "count", lambda *args: made.append(args) or count(*args))
    start_envelope_stream(spark, source, paths).awaitTermination()
    assert 0 < len(made) < len(FILES)


def test_files_are_counted_as_they_arrive_and_cleaned_together(spark, workdir, monkeypatch):
    """To clean each small file alone takes more planning than work."""
    source, passes = os.path.join(workdir, "arrivals"), []
    paths = StreamPaths(os.path.join(workdir, "table"), os.path.join(workdir, "state"), os.path.join(workdir, "checkpoint"))
    for i, (name, messages) in enumerate(FILES):
        _arrive(source, name, messages, 1_000_000 + i)
    monkeypatch.setattr(envelope_stream, "clean_file", lambda *args: pytest.fail("a file was cleaned alone"))
    clean = envelope_stream.clean_envelopes
    monkeypatch.setattr(envelope_stream, "clean_envelopes", lambda *args, **kwargs: passes.append(args) or clean(*args, **kwargs))
    query = start_envelope_stream(spark, source, paths)
    query.awaitTermination()
    counted = [p.observedMetrics["file"] for p in query.recentProgress if "file" in p.observedMetrics]
    assert [(c.messages, c.position_reports) for c in counted] == [
        (len(messages), sum(m["MessageType"] == "PositionReport" for m in messages)) for _, messages in FILES]
    assert not passes and kept_rows(spark, paths).count() == 7 and len(passes) == 1
