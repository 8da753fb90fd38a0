"""Streams that follow the slowest host, on scripted logs of made-up clicks."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from clickwise.sources.click_log import parse_clicks
from clickwise.streaming import host_time, jobs

MINUTE = 60_000
START = 1_775_520_000_000
EVERY = 5


def write_batches(spark, batches, folder):
    """One file for each list of (host, account, event time in ms after START), older files first."""
    line_id, sequences = 0, {}
    for n, clicks in enumerate(batches):
        rows = []
        for host, account, at, *tick in clicks:
            # Every fifth sequence number moves the host's time; only clicks marked as ticks get one.
            sequence = sequences.get(host, 0)
            sequence += (EVERY - 1 - sequence) % EVERY if tick else sequence % EVERY == EVERY - 1
            sequences[host] = sequence + 1
            fields = {"user.ip": "10.0.0.1", "user.accountId": account, "page": "/", "host.timestamp": START + at, "host": host, "host.sequence": sequence}
            rows.append((line_id, "f", START + at + MINUTE, json.dumps(fields)))
            line_id += 1
        frame = spark.createDataFrame(rows, "line_id long, file_name string, ms long, line string")
        path = os.path.join(folder, f"{n:03d}")
        frame.select("line_id", "file_name", F.timestamp_millis("ms").alias("received_at"), "line").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + n, 1_000_000 + n))
    return os.path.join(folder, "*")


@pytest.fixture(scope="module")
def log(spark):
    """Two hosts, one of them far behind, and late clicks among those on time."""
    from clickwise.workspace import new_run_dir

    rng, batches = random.Random(6), []
    for n in range(6):
        now = n * 4 * MINUTE
        clicks = [
            (host, rng.randrange(1, 4), max(0, now - lag - rng.choice([0, 0, 1, 2, 5, 11]) * MINUTE + rng.randrange(MINUTE)))
            for host, lag in (("a", 0), ("b", 3 * MINUTE)) for _ in range(20)
        ]
        batches.append(clicks + [("a", -1, now + MINUTE, "tick"), ("b", -1, now - 2 * MINUTE, "tick")])
    return write_batches(spark, batches, new_run_dir(spark, "scripted-log"))


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_micro_batch_that_breaks_half_way_changes_nothing(spark, log, scratch, monkeypatch):
    options = {"revise": False, "hosts": ["a", "b"], "watermark_every": EVERY}
    whole, broken = os.path.join(scratch, "whole"), os.path.join(scratch, "broken")
    host_time.start_host_time_counts(spark, log, whole, **options).awaitTermination()
    write, calls = host_time.write_reports, []

    def write_then_fail(*args, **kwargs):
        calls.append(1)
        write(*args, **kwargs)
        if len(calls) in (3, 5):
            raise OSError("made-up failure")

    monkeypatch.setattr(host_time, "write_reports", write_then_fail)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            host_time.start_host_time_counts(spark, log, broken, **options).awaitTermination()
    host_time.start_host_time_counts(spark, log, broken, **options).awaitTermination()
    assert len(calls) == 8
    for read in (host_time.read_emissions, host_time.read_settled, host_time.read_progress):
        assert rows_of(read(spark, whole)) == rows_of(read(spark, broken)) != []
    for report in ("all", "more", "less"):
        one, other = (spark.read.text(os.path.join(root, report)) for root in (whole, broken))
        assert rows_of(one) == rows_of(other)
    with pytest.raises(RuntimeError):
        guard = host_time.folders(whole)
        jobs.guard_fresh_start(spark, os.path.join(scratch, "new"), [guard.counts])


def test_a_lagging_host_loses_nothing_and_a_silent_one_holds_windows_open(spark, scratch):
    lagging = [[("a", 1, n * 5 * MINUTE), ("b", 2, max(0, n - 2) * 5 * MINUTE)] for n in range(5)]
    landing, root = write_batches(spark, lagging, os.path.join(scratch, "log")), os.path.join(scratch, "lagging")
    host_time.start_host_time_counts(spark, landing, root, revise=False).awaitTermination()
    settled = host_time.read_settled(spark, root)
    assert settled.agg(F.sum("dropped")).first()[0] == 0 and settled.filter("account_id = 2").count() > 0
    silent = os.path.join(scratch, "silent")
    host_time.start_host_time_counts(spark, landing, silent, revise=False, hosts=["a", "b", "c"], files_per_batch=None).awaitTermination()
    assert host_time.read_settled(spark, silent).isEmpty()


def test_a_small_micro_batch_writes_few_files(spark, log, scratch):
    host_time.start_host_time_counts(spark, log, scratch, revise=True, files_per_batch=None).awaitTermination()
    for folder in (host_time.folders(scratch).state, host_time.folders(scratch).counts):
        files = [name for name in os.listdir(os.path.join(folder, "batch_id=0")) if name.endswith(".parquet")]
        assert 0 < len(files) <= spark.sparkContext.defaultParallelism
