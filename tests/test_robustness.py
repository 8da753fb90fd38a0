"""Lines that only look like clicks, times that no timestamp can hold, late batches and flat data."""

import os

from clickwise.operators import activity, sketches
from clickwise.sources import click_log

# Made up for these tests, as are the malformed lines built from it.
CLICK = '{"user.ip":"192.0.2.7","user.accountId":7,"page":"/","host.timestamp":1775433600000,"host":"h1","host.sequence":1}'


def parsed(spark, lines):
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    return click_log.parse_clicks(spark.createDataFrame(rows, "line_id long, file_name string, line string"))


def test_only_a_single_object_is_a_click(spark):
    lines = [CLICK, f" {CLICK} ", CLICK + ',{}],"x":[0', f"{CLICK}],[{CLICK}", CLICK + CLICK, f"{CLICK},{CLICK}"]
    valid = {r.line_id: r.is_valid for r in parsed(spark, lines).collect()}
    assert [valid[i] for i in range(len(lines))] == [True, True, False, False, False, False]


def test_numbers_end_where_the_text_ends(spark):
    line = CLICK.replace("1775433600000", '"1775433600000\\n"')
    assert parsed(spark, [line]).first().event_ms is None


def test_time_out_of_range_is_null_and_not_counted(spark):
    clicks = parsed(spark, [CLICK, CLICK.replace("1775433600000", "1775433600000000000")])
    assert [r.event_time is None for r in clicks.orderBy("line_id").collect()] == [False, True]
    assert activity.signed_in_clicks(clicks).count() == 1


def test_equally_busy_accounts_still_give_heavy_hitters(spark):
    clicks = spark.range(15_000).selectExpr("cast(id % 3000 as string) as account_id")
    assert sketches.heavy_hitters(clicks).count() == 20
