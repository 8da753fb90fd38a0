"""Sliding-window counts, the activity flag and the high/low split."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwise import queries as q
from clickwise.operators import activity
from clickwise.settings import DEFAULTS


@pytest.mark.parametrize("count, active", [(1, False), (9, False), (10, True), (11, True)])
def test_flag_threshold(spark, count, active):
    df = spark.createDataFrame([("12345", count)], "account_id string, event_count int")
    assert activity.flag_activity(df).first().is_active is active


def test_high_low_and_ids(spark):
    df = spark.createDataFrame([("123456", True), ("123456", False)], "account_id string, is_active boolean")
    assert [r.account_id for r in activity.high_activity(df).collect()] == ["123456"]
    assert [r.account_id for r in activity.low_activity(df).collect()] == ["123456"]
    ints = spark.createDataFrame([(123456, True), (123456, False)], "account_id int, is_active boolean")
    assert [r.account_id for r in activity.account_ids(ints).collect()] == [123456, 123456]


def _brute_force(events):
    counts = Counter()
    for account, ms in events:
        last = ms - ms % 60000
        for k in range(10):
            counts[(account, last - k * 60000)] += 1
    return counts


def test_window_counts_match_brute_force(spark):
    # made-up clicks: boundaries, repeats, 1970 and far-future times, look-alike ids
    events = [("a", 0), ("a", 59_999), ("a", 60_000), ("a", 60_000), ("b", 599_999), ("b", 600_000),
              ("007", 1_000), ("7", 1_000), ("x", 2_082_758_400_000), ("x", 5)]
    df = spark.createDataFrame(events, "account_id string, t long").select(
        "account_id", F.timestamp_millis("t").alias("event_time"), F.lit(1).cast("bigint").alias("weight")
    )
    got = {(r.account_id, int(r.window_start.timestamp() * 1000)): r.event_count for r in activity.window_counts(df).collect()}
    assert got == dict(_brute_force(events))


def test_counts_laws_on_odd_table(spark, data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    base = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")
    clicks = q.signed_in_clicks(spark, base)
    counts = activity.window_counts(clicks)
    n = clicks.count()
    assert counts.agg(F.sum("event_count")).first()[0] == DEFAULTS.windows_per_event * n
    high = activity.high_activity(counts).count()
    low = activity.low_activity(counts).count()
    assert high + low == counts.count()
    assert counts.filter(F.col("event_count") < 1).count() == 0


def test_minute_counts_sum_to_windows(spark, small_dir):
    clicks = q.signed_in_clicks(spark, small_dir)
    direct = activity.window_counts(clicks)
    summed = activity.windows_from_minutes(activity.minute_counts(clicks))
    assert direct.exceptAll(summed).count() == 0 and summed.exceptAll(direct).count() == 0


def test_typed_counts_trim_and_drop(spark):
    rows = [("h", 1, 1000, " 42\t", None, None), ("h", 2, 1000, "42", None, None), ("h", 3, 1000, "-1", None, None),
            ("h", 4, None, "42", None, None), ("h", 5, 1000, None, None, None), ("h", 6, 1000, " ", None, None),
            ("h", 7, 1000, "-2", None, None)]
    df = spark.createDataFrame(rows, "host string, host_sequence long, event_ms long, account_id string, user_ip string, page string")
    counts = activity.window_counts(activity.typed_signed_in_clicks(df))
    got = sorted({(r.account_id, r.event_count) for r in counts.collect()})
    assert got == [("-2", 1), ("42", 2)]
