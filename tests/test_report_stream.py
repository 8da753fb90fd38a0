"""The report stream on a made-up log: whole results, and a failure inside a micro-batch."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickwise.operators.activity import signed_in_clicks, window_counts
from clickwise.sources.click_log import parse_clicks
from clickwise.streaming import jobs

MINUTE, START = 60_000, 1_775_520_000_000
OUTPUTS = ("all", "more", "less", "counts", "quarantine", "checkpoint")


@pytest.fixture(scope="module")
def landing(spark):
    """Four files of clicks that come at most two minutes late, so that none of them may be lost."""
    from clickwise.workspace import new_run_dir

    folder, rng = new_run_dir(spark, "report-log"), random.Random(3)
    for n in range(4):
        rows = []
        for i in range(150):
            received = START + n * 5 * MINUTE + i * 2000
            fields = {"user.accountId": rng.choice([-1, 1, 2, 3]), "host.timestamp": received - rng.randrange(2 * MINUTE)}
            rows.append((n * 1000 + i, "f", received, json.dumps(fields) if i % 50 else "junk"))
        frame = spark.createDataFrame(rows, "line_id long, file_name string, ms long, line string")
        path = os.path.join(folder, str(n))
        frame.select("line_id", "file_name", F.timestamp_millis("ms").alias("received_at"), "line").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + n, 1_000_000 + n))
    return os.path.join(folder, "*")


def run(spark, landing, root):
    queries = jobs.start_activity_reports(spark, landing, *(os.path.join(root, name) for name in OUTPUTS))
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_failure_inside_a_micro_batch_changes_nothing(spark, landing, scratch, monkeypatch):
    whole, broken = os.path.join(scratch, "whole"), os.path.join(scratch, "broken")
    run(spark, landing, whole)
    clicks = parse_clicks(spark.read.parquet(landing))
    reached = clicks.filter("is_valid").agg(F.max("event_ms")).first()[0] - 2 * MINUTE
    closed = window_counts(signed_in_clicks(clicks)).filter(F.unix_millis("window_end") <= reached)
    counts = rows_of(jobs.read_stream_counts(spark, os.path.join(whole, "counts")))
    assert counts == rows_of(closed) and len(counts) > 30

    write, calls = jobs.write_reports, []

    def write_then_fail(*args, **kwargs):
        write(*args, **kwargs)
        calls.append(1)
        if len(calls) in (2, 4):
            raise OSError("made-up failure")

    monkeypatch.setattr(jobs, "write_reports", write_then_fail)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            run(spark, landing, broken)
    run(spark, landing, broken)
    assert rows_of(jobs.read_stream_counts(spark, os.path.join(broken, "counts"))) == counts
    for report in ("all", "more", "less"):
        one, other = (spark.read.text(os.path.join(root, report)).select("bucket", "value") for root in (whole, broken))
        assert rows_of(one) == rows_of(other) != []
    assert spark.read.parquet(os.path.join(broken, "quarantine")).count() == 12


def test_state_is_kept_on_disk_unless_the_session_chooses(spark):
    assert spark.conf.get(jobs.STATE_STORE, None) is None
    with jobs.state_on_disk(spark):
        assert spark.conf.get(jobs.STATE_STORE) == jobs.ROCKSDB
    assert spark.conf.get(jobs.STATE_STORE, None) is None


def test_micro_batches_store_changes_of_the_state_not_copies(spark, landing, scratch):
    run(spark, landing, scratch)
    state = os.path.join(scratch, "checkpoint", "counts", "state", "0", "0")
    assert any(name.endswith(".changelog") for name in os.listdir(state))
    assert spark.conf.get(jobs.CHANGELOG, None) is None
