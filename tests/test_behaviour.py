"""The classifier of automated accounts, on made-up clicks of steady machines and of people."""

import random

import pytest
from pyspark.sql import functions as F

from clickwise.operators import behaviour


@pytest.fixture(scope="module")
def accounts(spark):
    rng = random.Random(2)
    clicks, verdicts = [], []
    for account in range(160):
        machine, at = account % 4 == 0, rng.randrange(10**8)
        for _ in range(rng.randrange(20, 60)):
            at += 6_000 + rng.randrange(900) if machine else int(rng.expovariate(1 / 30_000)) + 500
            page = "/productDetails/1" if machine else rng.choice(["/blog/1", "/search?q=a", "/productDetails/2", "/categories/x"])
            clicks.append((str(account), at, page, f"10.0.0.{account}"))
        verdicts.append((str(account), "unsure" if account % 20 == 3 else "automated" if machine else "human"))
    clicks = spark.createDataFrame(clicks, "account_id string, ms long, page string, user_ip string")
    clicks = clicks.select("account_id", F.timestamp_millis("ms").alias("event_time"), "page", "user_ip")
    return behaviour.account_features(clicks).cache(), spark.createDataFrame(verdicts, "account_id string, verdict string")


def test_held_out_accounts_are_told_apart(accounts):
    features, verdicts = accounts
    rows = behaviour.score_accounts(features, verdicts).collect()
    held_out = [r for r in rows if r.labelled and not r.in_training]
    machines = [r.score for r in held_out if int(r.account_id) % 4 == 0]
    people = [r.score for r in held_out if int(r.account_id) % 4]
    wins = sum((a > b) + (a == b) / 2 for a in machines for b in people)
    assert len(rows) == 160 and machines and wins / (len(machines) * len(people)) >= 0.85
    assert sorted(rows) == sorted(behaviour.score_accounts(features, verdicts).collect())


def test_scores_need_no_user_defined_function(accounts):
    plan = behaviour.score_accounts(*accounts)._jdf.queryExecution().optimizedPlan().toString()
    assert "score" in plan and "UDF(" not in plan
