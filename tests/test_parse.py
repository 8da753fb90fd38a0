"""Parsing raw click lines: well-formed, malformed and odd ones.

All lines below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from clickwise.operators.activity import signed_in_clicks
from clickwise.sources.click_log import parse_clicks, quarantine_invalid_lines

BASE = '{"user.ip":"192.0.2.15","user.accountId":%s,"page":"/blog/123","host.timestamp":1775433601234,"host":"lb-7.example.com","host.sequence":41}'


def _lines(spark, lines):
    rows = [(i, f"f{i % 2}/2026-04-06/clicks-0000.jsonl", None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, received_at timestamp, line string")


def _parse(spark, lines):
    return {r.line_id: r for r in parse_clicks(_lines(spark, lines)).collect()}


def test_anonymous_dropped_and_account_kept(spark):
    parsed = parse_clicks(_lines(spark, [BASE % "-1", BASE % "12345"]))
    rows = signed_in_clicks(parsed).collect()
    assert [(r.account_id, r.weight) for r in rows] == [("12345", 1)]


@pytest.mark.parametrize(
    "value, expected",
    [('"7"', "7"), ('" -1 "', "-1"), ("-2", "-2"), ('"007"', "007"), ('"\\t42\\n"', "42"), ("12345678901234567890", "12345678901234567890")],
)
def test_account_text(spark, value, expected):
    r = _parse(spark, [BASE % value])[0]
    assert r.account_id == expected and r.is_valid


def test_all_fields(spark):
    r = _parse(spark, [BASE % "12345"])[0]
    assert (r.user_ip, r.page, r.event_ms, r.host, r.host_sequence) == (
        "192.0.2.15", "/blog/123", 1775433601234, "lb-7.example.com", 41
    )
    assert r.event_time.year == 2026


def test_keys_case_insensitive_and_last_wins(spark):
    upper = BASE.replace("user.accountId", "USER.ACCOUNTID") % "5"
    twice = BASE.replace('"user.accountId":%s', '"user.accountId":1,"user.accountId":%s') % "2"
    reordered = '{"page":"/x","user.accountId":9,"user.ip":"1.2.3.4","host.timestamp":"1000","host":"h","host.sequence":3}'
    spaced = '  { "user.ip": "1.2.3.4", "user.accountId": 8, "host.timestamp": 1000 }  '
    rows = _parse(spark, [upper, twice, reordered, spaced])
    assert rows[0].account_id == "5"
    assert rows[1].account_id == "2"
    assert rows[2].account_id == "9" and rows[2].event_ms == 1000 and rows[2].page == "/x"
    assert rows[3].account_id == "8" and rows[3].is_valid


def test_usual_keys_with_a_later_spelling_or_in_another_order(spark):
    again = (BASE % "5").replace("}", ',"PAGE":"/later"}')
    swapped = (BASE % "5").replace('"page":"/blog/123"', '"host":"/blog/123"').replace('"host":"lb-7.example.com"', '"page":"lb-7.example.com"')
    unknown = (BASE % "5").replace('"user.ip"', '"user.port"')
    rows = _parse(spark, [again, swapped, unknown])
    assert rows[0].page == "/later" and rows[0].host == "lb-7.example.com"
    assert (rows[1].page, rows[1].host) == ("lb-7.example.com", "/blog/123")
    assert rows[2].user_ip is None and rows[2].account_id == "5" and rows[2].host_sequence == 41


def test_escaped_and_raw_utf8_decode_alike(spark):
    a = BASE.replace("/blog/123", "/search?q=gr\\u00f6\\u00dfe") % "1"
    b = BASE.replace("/blog/123", "/search?q=größe") % "1"
    rows = _parse(spark, [a, b])
    assert rows[0].page == rows[1].page == "/search?q=größe"


@pytest.mark.parametrize(
    "line, reason",
    [
        ("", "not_json_object"),
        ("-", "not_json_object"),
        ("null", "not_json_object"),
        ("[1,2,3]", "not_json_object"),
        ("<html>503</html>", "not_json_object"),
        ("\x00\x00", "not_json_object"),
        ('{"user.accountId":1,"host.timestamp":5}{"a":1}', "not_json_object"),
        ('{"user.accountId":1,"host.timestamp":5} tail', "not_json_object"),
        ('{"user.accountId":1,"host.timestamp":5},{}', "not_json_object"),
        ('{"user.accountId":1,"host.timestamp":5}]', "not_json_object"),
        ('{"user.ip":"1.2.3.4","user.accountId":12', "not_json_object"),
        ("{user.accountId:1}", "not_json_object"),
        ("{}", "missing_account"),
        ('{"user.accountId":null,"host.timestamp":5}', "missing_account"),
        ('{"user.accountId":"","host.timestamp":5}', "empty_account"),
        ('{"user.accountId":"  ","host.timestamp":5}', "empty_account"),
        ('{"user.accountId":3}', "bad_timestamp"),
        ('{"user.accountId":3,"host.timestamp":"12a"}', "bad_timestamp"),
        ('{"user.accountId":3,"host.timestamp":1.5}', "bad_timestamp"),
    ],
)
def test_quarantine_reasons(spark, line, reason):
    q = quarantine_invalid_lines(_lines(spark, [line])).collect()
    assert [(r.reason, r.line) for r in q] == [(reason, line)]


def test_quarantine_and_valid_partition_the_log(spark, data_root):
    import os

    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "log_lines.parquet"))
    parsed = parse_clicks(lines)
    valid = parsed.filter("is_valid").count()
    bad = quarantine_invalid_lines(lines)
    assert valid + bad.count() == lines.count()
    assert bad.join(parsed.filter("is_valid"), "line_id").count() == 0
    assert parsed.filter(F.col("is_valid") & F.col("event_time").isNull()).count() == 0
