"""Costs of waiting times against a loop over small made-up clicks."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickwise.operators import delay_costs

START = 1_775_000_000_000


def _expected(rows, delays):
    kept = sorted((r for r in rows if r[2] - r[3] <= 300_000), key=lambda r: (r[3], r[0]))
    newest, total, lost = None, Counter(), {d: Counter() for d in delays}
    for _, account, event, _ in kept:
        if account != "-1":
            for k in range(10):
                start = (event // 60_000 - k) * 60_000
                total[account, start] += 1
                for d in delays:
                    if newest is not None and newest >= start + 600_000 - 1 + d * 60_000:
                        lost[d][account, start] += 1
        newest = event if newest is None else max(newest, event)
    return [
        (
            d,
            sum(lost[d].values()),
            len(lost[d]),
            sum(total[w] == n for w, n in lost[d].items()),
            sum(total[w] >= 10 > total[w] - n for w, n in lost[d].items()),
        )
        for d in delays
    ]


def _clicks(spark, rows):
    frame = spark.createDataFrame(rows, "line_id long, account_id string, event_ms long, received_ms long")
    return frame.withColumn("event_time", F.timestamp_millis("event_ms")).withColumn("received_at", F.timestamp_millis("received_ms"))


def test_costs_match_a_loop(spark):
    rng = random.Random(5)
    rows = []
    for line in range(1500):
        received = START + line // 3 * 7_000
        late = rng.choice([0, 20_000, 90_000, 700_000, 2_000_000, -200_000, -400_000])
        rows.append((line, rng.choice(["a", "a", "b", "-1"]), received - late, received))
    found = [tuple(r) for r in delay_costs.stream_delay_costs(_clicks(spark, rows)).orderBy("delay_minutes").collect()]
    assert found == _expected(rows, delay_costs.DELAYS)
    assert found[0][1] > found[-1][1] and found[0][4] > 0


def test_no_clicks_cost_nothing(spark):
    found = delay_costs.stream_delay_costs(_clicks(spark, [])).collect()
    assert [tuple(r) for r in found] == [(d, 0, 0, 0, 0) for d in delay_costs.DELAYS]


def test_a_long_log_is_spread_over_more_tasks(spark):
    ids = F.col("id")
    clicks = spark.range(1_000_000).select(ids.alias("line_id"), ids.alias("event_ms"), F.timestamp_millis(ids * 100).alias("received_at"))
    newest = delay_costs.newest_before(clicks)
    assert newest.rdd.getNumPartitions() >= 10
    assert newest.filter(F.col("newest_ms").eqNullSafe(F.nullif(F.col("line_id") - 1, F.lit(-1)))).count() == 1_000_000
