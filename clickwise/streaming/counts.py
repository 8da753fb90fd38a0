"""Streaming sliding-window counts under an event-time watermark.

Event time advances with every valid click, anonymous ones included, but not with
clicks dated more than ``future_ms`` after their arrival: those are set aside before
the watermark so one far-future timestamp cannot close every window early. Catalyst
would push a plain anonymous-click filter below the watermark (and stop anonymous
clicks from advancing time), so the filter also tests the event time, which keeps it
above the watermark node.

A window is emitted once, when the watermark (newest event time minus ``delay_ms``)
passes its end: ``delay_ms = disorder`` gives the on-time firing, ``disorder +
lateness`` the settled count. Open windows live in the state store under the
checkpoint folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.settings import DEFAULTS, ActivitySettings

_NEVER = "TIMESTAMP '0001-01-01 00:00:00'"


def not_future(clicks: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Valid clicks whose event time is at most ``future_ms`` after their arrival."""
    return clicks.filter(F.col("event_ms") - F.unix_millis("received_at") <= F.lit(settings.future_ms))


def watermarked_counts(
    clicks: DataFrame,
    delay_ms: int,
    settings: ActivitySettings = DEFAULTS,
) -> DataFrame:
    """Window counts of signed-in clicks from a stream of valid clicks (``account_id, event_time,
    event_ms, received_at``), emitted in append mode once the watermark passes each window end."""
    timed = not_future(clicks, settings).withWatermark("event_time", f"{delay_ms // 1000} seconds")
    signed = timed.filter((F.col("account_id") != F.lit(settings.anonymous_id)) | (F.col("event_time") < F.expr(_NEVER)))
    counted = signed.groupBy(
        F.window("event_time", settings.window_duration, settings.slide_duration).alias("w"), "account_id"
    ).agg(F.count(F.lit(1)).alias("event_count"))
    return counted.select(
        "account_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("event_count").cast("bigint").alias("event_count"),
        (F.col("event_count") >= F.lit(settings.threshold)).alias("is_active"),
    )


def on_time_counts(clicks: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Counts emitted when the disorder bound passes the window end (the on-time firing)."""
    return watermarked_counts(clicks, settings.disorder_ms, settings)


def final_counts(clicks: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Counts emitted once disorder plus allowed lateness has passed the window end (settled)."""
    return watermarked_counts(clicks, settings.disorder_ms + settings.lateness_ms, settings)
