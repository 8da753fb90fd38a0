"""Analyst review log reduced to current labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_review_labels(reviews: DataFrame) -> DataFrame:
    """One row per account: the verdict of its latest review (``unsure`` when reviews at that
    instant disagree), that instant and the number of reviews."""
    latest = reviews.groupBy("account_id").agg(F.max("reviewed_at").alias("reviewed_at"), F.count(F.lit(1)).alias("reviews"))
    at_latest = reviews.join(latest, ["account_id", "reviewed_at"]).groupBy("account_id", "reviewed_at", "reviews").agg(
        F.min("verdict").alias("lo"), F.max("verdict").alias("hi")
    )
    verdict = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.lit("unsure"))
    return at_latest.select("account_id", verdict.alias("verdict"), "reviewed_at", "reviews")


# Reference SQL (DuckDB): the current verdict per account of ``account_reviews``.
LATEST_REVIEW_LABELS_SQL = """
WITH latest AS (
  SELECT account_id, max(reviewed_at) AS reviewed_at, count(*) AS reviews FROM account_reviews GROUP BY account_id
)
SELECT l.account_id,
       CASE WHEN min(r.verdict) = max(r.verdict) THEN min(r.verdict) ELSE 'unsure' END AS verdict,
       l.reviewed_at, CAST(l.reviews AS BIGINT) AS reviews
FROM latest l JOIN account_reviews r ON r.account_id = l.account_id AND r.reviewed_at = l.reviewed_at
GROUP BY l.account_id, l.reviewed_at, l.reviews
"""
