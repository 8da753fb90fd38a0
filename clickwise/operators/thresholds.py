"""Window counts against the analysts' verdicts: whom to review next, and how well a threshold separates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.settings import DEFAULTS

DECIDED = ("automated", "human")
"""Verdicts that settle an account; any other leaves it open."""


def accounts_to_review(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Highly active accounts without a settled verdict: ``account_id, active_windows, peak_count, last_active, verdict``.

    ``counts`` are flagged window counts, ``labels`` has one current verdict per account.
    """
    active = counts.filter("is_active").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("active_windows"),
        F.max("event_count").alias("peak_count"),
        F.max("window_end").alias("last_active"),
    )
    joined = active.join(labels.select("account_id", "verdict"), "account_id", "left")
    return joined.filter(F.col("verdict").isNull() | ~F.col("verdict").isin(*DECIDED))


def activity_threshold_quality(counts: DataFrame, labels: DataFrame, threshold: int = DEFAULTS.threshold) -> DataFrame:
    """Precision and recall of "peak window count is at least t" as a sign of automation.

    One row for each t among the peaks of labelled accounts, and for ``threshold``. Accounts are
    first counted per peak. The running sums then cover one row per distinct peak, which the
    clicks of one account in ten minutes bound, not the number of accounts.
    """
    peaks = counts.groupBy("account_id").agg(F.max("event_count").alias("threshold"))
    labelled = peaks.join(labels.filter(F.col("verdict").isin(*DECIDED)), "account_id")
    is_automated = (F.col("verdict") == "automated").cast("bigint")
    per_peak = labelled.select("threshold", is_automated.alias("automated"), (1 - is_automated).alias("human"))
    asked = counts.sparkSession.range(1).select(
        F.lit(threshold).cast("bigint").alias("threshold"), F.lit(0).cast("bigint").alias("automated"), F.lit(0).cast("bigint").alias("human")
    )
    per_peak = per_peak.union(asked).groupBy("threshold").agg(F.sum("automated").alias("automated"), F.sum("human").alias("human"))
    at_least = Window.orderBy(F.desc("threshold"))
    everyone = Window.partitionBy()
    flagged = per_peak.select(
        "threshold",
        F.sum("automated").over(at_least).alias("automated_flagged"),
        F.sum("human").over(at_least).alias("human_flagged"),
        F.sum("automated").over(everyone).alias("_all"),
    )
    return flagged.select(
        "threshold",
        "automated_flagged",
        "human_flagged",
        F.try_divide("automated_flagged", F.col("automated_flagged") + F.col("human_flagged")).alias("precision"),
        F.try_divide("automated_flagged", "_all").alias("recall"),
    )
