"""One function per named query: each takes ``(spark, base_dir)``, reads the stored tables
under ``base_dir`` and returns the query's DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in the
operator, plan and streaming modules. Jobs that write reports or stored tables put
them in a fresh run folder under the session's shared checkpoint folder and return
DataFrames that read what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.time import HOUR_MS, floor_to
from clickwise.operators import (
    activity,
    behaviour,
    delay_costs,
    reviews,
    sketches,
    thresholds,
)
from clickwise.sources import click_log, synthetic, tables
from clickwise.workspace import new_run_dir, write_and_reload

# Default backfill range: window ends from 2026-04-07 00:00 to 06:00 UTC, as epoch ms.
BACKFILL_FROM_MS = 1_775_520_000_000
BACKFILL_TO_MS = 1_775_541_600_000


# ---- parsing and clicks -------------------------------------------------------------

def parsed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_log.parse_clicks(tables.log_lines(spark, base_dir))


def parsed_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return click_log.parsed_with_arrival(tables.log_lines(spark, base_dir))


def valid_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_arrivals(spark, base_dir).filter("is_valid")


def parse_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw log line parsed into typed click fields with a validity flag."""
    return parsed_log(spark, base_dir)


def quarantine_invalid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the raw lines that cannot yield a click in a quarantine table, with the first reason."""
    invalid = click_log.quarantine_invalid_lines(tables.log_lines(spark, base_dir))
    return write_and_reload(invalid, os.path.join(new_run_dir(spark, "invalid-lines"), "quarantine"))


def signed_in_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks of signed-in accounts as weighted events."""
    return activity.signed_in_clicks(parsed_log(spark, base_dir))


def window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account sliding-window click counts with the activity flag."""
    return activity.window_counts(signed_in_clicks(spark, base_dir))


def validate_click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed click rows with cleaned account text and the first problem of uncountable rows.

    Rows with a problem are also stored in a quarantine table, with all their columns.
    """
    checked = activity.typed_click_validity(tables.click_events(spark, base_dir))
    quarantine = os.path.join(new_run_dir(spark, "invalid-events"), "quarantine")
    checked.filter("problem is not null").write.parquet(quarantine)
    return checked.select("host", "host_sequence", "received_at", "account_clean", "event_time", "problem")


def typed_signed_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.typed_signed_in_clicks(tables.click_events(spark, base_dir))


# ---- window counts and their profiles -----------------------------------------------

def minute_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per signed-in account and UTC minute."""
    return activity.minute_counts(signed_in_clicks(spark, base_dir))


def high_activity_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with ten or more clicks in a window, once per such window."""
    return activity.account_ids(activity.high_activity(window_counts(spark, base_dir)))


def low_activity_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with one to nine clicks in a window, once per such window."""
    return activity.account_ids(activity.low_activity(window_counts(spark, base_dir)))


# ---- report jobs ----------------------------------------------------------------------

def _report_dirs(spark: SparkSession, label: str) -> tuple[str, str, str, str]:
    run = new_run_dir(spark, label)
    return tuple(os.path.join(run, p) for p in ("all", "more", "less", "checkpoint"))  # type: ignore[return-value]


# ---- traffic -------------------------------------------------------------------------


def _signed_in_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = valid_log(spark, base_dir)
    return valid.filter(F.col("account_id") != F.lit("-1"))


# ---- delivery and intake monitoring -----------------------------------------------


# ---- addresses ---------------------------------------------------------------------

def _signed_in_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return _signed_in_rows(spark, base_dir).select("account_id", "user_ip", "event_time")


# ---- sketches ----------------------------------------------------------------------

def approx_distinct_accounts_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct signed-in accounts per sliding window."""
    return sketches.approx_distinct_per_window(signed_in_clicks(spark, base_dir))


def approx_daily_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct signed-in accounts per day across both click logs."""
    raw = sketches.daily_account_sketches(signed_in_clicks(spark, base_dir), "log_lines")
    typed = sketches.daily_account_sketches(typed_signed_in(spark, base_dir), "click_events")
    return sketches.merge_daily_sketches(raw.unionByName(typed))


def heavy_hitter_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty accounts with most signed-in clicks, approximately counted in one pass."""
    return sketches.heavy_hitters(signed_in_clicks(spark, base_dir))


# ---- lateness ----------------------------------------------------------------------


def stream_delay_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows that a stream would get wrong for each time that it keeps windows open."""
    clicks = valid_log(spark, base_dir).select("line_id", "account_id", "event_ms", "event_time", "received_at")
    return delay_costs.stream_delay_costs(write_and_reload(clicks, os.path.join(new_run_dir(spark, "delay-costs"), "clicks")))


# ---- merges into stored tables -----------------------------------------------------

def _daily_batches(df: DataFrame, received: str = "received_at") -> DataFrame:
    """Split rows into merge batches by UTC day of receipt (batch id = day start in ms)."""
    return df.withColumn("batch_id", floor_to(F.unix_millis(received), 24 * HOUR_MS))


# ---- reviews and models ------------------------------------------------------------

def latest_review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current verdict per reviewed account."""
    return reviews.latest_review_labels(tables.account_reviews(spark, base_dir))


def accounts_to_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highly active accounts on which no analyst has reached a verdict."""
    return thresholds.accounts_to_review(window_counts(spark, base_dir), latest_review_labels(spark, base_dir))


def activity_threshold_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each activity threshold tells automated accounts from human ones."""
    return thresholds.activity_threshold_quality(window_counts(spark, base_dir), latest_review_labels(spark, base_dir))


def _both_logs_signed_in(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _signed_in_rows(spark, base_dir).select("account_id", "event_time", "page", "user_ip")
    checked = activity.typed_click_validity(tables.click_events(spark, base_dir))
    typed = checked.filter(F.col("problem").isNull() & (F.col("account_clean") != F.lit("-1"))).select(
        F.col("account_clean").alias("account_id"), "event_time", "page", "user_ip"
    )
    return raw.unionByName(typed)


def account_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour features of all accounts, stored once because training reads them many times."""
    features = behaviour.account_features(_both_logs_signed_in(spark, base_dir))
    return write_and_reload(features, os.path.join(new_run_dir(spark, "account-features"), "features"))


def bot_account_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Automated-behaviour score of every signed-in account, learnt from analyst verdicts."""
    return behaviour.score_accounts(account_features(spark, base_dir), latest_review_labels(spark, base_dir))


def account_activity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour clusters of signed-in accounts."""
    return behaviour.cluster_accounts(account_features(spark, base_dir))


# ---- synthetic data ----------------------------------------------------------------

def synthetic_click_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded synthetic click log as large as the stored raw log, with the shop's categories."""
    n = tables.read_table(spark, base_dir, tables.LOG_LINES).count()
    ids = spark.range(n)
    return synthetic.synthetic_clicks(ids, tables.page_categories(spark, base_dir))
