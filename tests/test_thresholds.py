"""Review lists and threshold quality on small made-up counts and verdicts."""

from datetime import datetime

from clickwise.operators import thresholds


def _tables(spark):
    hour = lambda h: datetime(2026, 4, 6, h)
    counts = [
        ("bot", hour(1), 30, True),
        ("bot", hour(2), 12, True),
        ("person", hour(1), 11, True),
        ("quiet", hour(1), 3, False),
        ("new", hour(1), 10, True),
        ("new", hour(3), 15, True),
        ("new", hour(4), 9, False),
        ("open", hour(2), 10, True),
    ]
    labels = [("bot", "automated"), ("person", "human"), ("quiet", "automated"), ("open", "unsure"), ("gone", "human")]
    return (
        spark.createDataFrame(counts, "account_id string, window_end timestamp, event_count long, is_active boolean"),
        spark.createDataFrame(labels, "account_id string, verdict string"),
    )


def test_accounts_to_review(spark):
    rows = sorted(tuple(r) for r in thresholds.accounts_to_review(*_tables(spark)).collect())
    assert rows == [("new", 2, 15, datetime(2026, 4, 6, 3), None), ("open", 1, 10, datetime(2026, 4, 6, 2), "unsure")]


def test_threshold_quality(spark):
    rows = sorted(tuple(r) for r in thresholds.activity_threshold_quality(*_tables(spark)).collect())
    assert rows == [(3, 2, 1, 2 / 3, 1.0), (10, 1, 1, 0.5, 0.5), (11, 1, 1, 0.5, 0.5), (30, 1, 0, 1.0, 0.5)]


def test_threshold_quality_without_labels(spark):
    counts, labels = _tables(spark)
    rows = thresholds.activity_threshold_quality(counts, labels.limit(0)).collect()
    assert [tuple(r) for r in rows] == [(10, 0, 0, None, None)]
