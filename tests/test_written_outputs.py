"""What the report and validation queries leave in their run folders, and reports of logs without clicks."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from clickwise import queries as q

LOG = "line_id long, file_name string, received_at timestamp, line string"
CLICK = '{"user.ip":"10.0.0.1","user.accountId":%s,"page":"/blog/1","host.timestamp":%d,"host":"h1","host.sequence":%d}'


@pytest.fixture()
def small_log(spark, scratch):
    """Made-up clicks: ten of account 7 and one of account 8 within a minute, and one line that is no click."""
    start = 1_775_520_000_000
    lines = [CLICK % (7, start + n, n) for n in range(10)] + [CLICK % (8, start, 10), "junk"]
    rows = spark.createDataFrame([(n, "h1/f", None, line) for n, line in enumerate(lines)], LOG)
    rows.write.parquet(os.path.join(scratch, "log_lines.parquet"))
    return scratch


def written(spark, label):
    root = spark.conf.get("spark.checkpoint.dir")
    return max(glob.glob(os.path.join(root, f"{label}-*")), key=os.path.getmtime)


def same(one, other):
    return sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))


def test_invalid_events_are_stored(spark, scratch):
    columns = "host string, host_sequence long, event_ms long, account_id string, user_ip string, page string, received_at timestamp"
    rows = [("h", 1, 5, " 7 ", None, None, None), ("h", 2, 5, " ", None, None, None), ("h", 3, None, "7", None, None, None)]
    spark.createDataFrame(rows, columns).write.parquet(os.path.join(scratch, "click_events.parquet"))
    assert q.validate_click_events(spark, scratch).count() == 3
    stored = spark.read.parquet(os.path.join(written(spark, "invalid-events"), "quarantine"))
    assert {(r.host_sequence, r.problem) for r in stored.collect()} == {(2, "empty_account"), (3, "missing_time")}


def test_invalid_lines_are_stored(spark, small_log):
    q.quarantine_invalid_lines(spark, small_log)
    stored = spark.read.parquet(os.path.join(written(spark, "invalid-lines"), "quarantine"))
    assert [(r.line, r.reason) for r in stored.collect()] == [("junk", "not_json_object")]
