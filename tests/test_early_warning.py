"""The stream that reports busy accounts at once, on a made-up log, against a plain loop."""

import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickwise.streaming import early_warning

MINUTE, DAY = 60_000, 86_400_000
START = 1_775_520_000_000


@pytest.fixture(scope="module")
def lines():
    """Clicks over two days, some far behind or ahead of their receipt, many received at the same time."""
    rng, rows = random.Random(4), []
    for line_id in range(900):
        received = line_id // 3 * 10 * MINUTE + START
        delay = rng.choice([0, 0, 0, MINUTE, 20 * MINUTE, DAY - 5 * MINUTE, DAY + 5 * MINUTE, -4 * MINUTE, -6 * MINUTE])
        # Three hot moments collect clicks from lines far apart.
        at = rng.choice([received - delay, START + rng.randrange(3) * 12 * 60 * MINUTE + rng.randrange(4 * MINUTE)])
        account = rng.choice([1, 1, 2, " 2 ", -1])
        line = json.dumps({"user.accountId": account, "host.timestamp": at}) if rng.random() < 0.95 else "{"
        rows.append((line_id, received, str(account).strip(), at, line))
    return rows


def expected(lines):
    seen, found = defaultdict(int), []
    for line_id, received, account, at, line in lines:
        if line == "{" or account == "-1" or at - received > 5 * MINUTE:
            continue
        for k in range(10):
            start = (at // MINUTE - k) * MINUTE
            if start + 10 * MINUTE >= received - DAY:
                seen[account, start] += 1
                if seen[account, start] == 10:
                    found.append((account, start, line_id, received))
    return sorted(found)


def land(spark, lines, folder, cuts):
    for n, (first, end) in enumerate(zip([0, *cuts], [*cuts, len(lines)], strict=True)):
        frame = spark.createDataFrame([(i, "f", ms, line) for i, ms, _, _, line in lines[first:end]], "line_id long, file_name string, ms long, line string")
        path = os.path.join(folder, f"{n:03d}")
        frame.select("line_id", "file_name", F.timestamp_millis("ms").alias("received_at"), "line").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + n, 1_000_000 + n))
    return os.path.join(folder, "*")


def warnings(spark, root):
    rows = early_warning.read_warnings(spark, root).select("account_id", F.unix_millis("window_start"), "line_id", F.unix_millis("received_at"))
    return sorted(map(tuple, rows.collect()))


def test_the_tenth_click_is_reported_whatever_the_micro_batches(spark, lines, scratch, monkeypatch):
    want = expected(lines)
    assert len(want) > 20
    whole = os.path.join(scratch, "whole")
    early_warning.start_early_warnings(spark, land(spark, lines, os.path.join(scratch, "one"), []), whole).awaitTermination()
    assert warnings(spark, whole) == want

    landing, root = land(spark, lines, os.path.join(scratch, "four"), [7, 300, 650]), os.path.join(scratch, "parts")
    write, calls = early_warning.write_lines, []

    def write_then_fail(*args):
        write(*args)
        calls.append(1)
        if len(calls) == 2:
            raise OSError("made-up failure")

    monkeypatch.setattr(early_warning, "write_lines", write_then_fail)
    with pytest.raises(StreamingQueryException):
        early_warning.start_early_warnings(spark, landing, root).awaitTermination()
    early_warning.start_early_warnings(spark, landing, root).awaitTermination()
    assert warnings(spark, root) == want
    reported = spark.read.text(os.path.join(root, "more")).groupBy("value").count()
    assert {r.value: r["count"] for r in reported.collect()} == {a: sum(w[0] == a for w in want) for a in ("1", "2")}
    # The last line came two days after the first: windows of the first day are forgotten.
    last = early_warning.read_batch(spark, os.path.join(root, "state"), 3, "account_id string, start_ms long, seen long")
    assert last.agg(F.min("start_ms")).first()[0] >= lines[-1][1] - DAY - 10 * MINUTE
