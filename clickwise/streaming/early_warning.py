"""A stream that reports busy accounts at once, without waiting for their windows to close.

An account enters the more report with the click that brings a window to the threshold. Counts
only ever grow, so a reported account is never taken back. The stream reads lines in order of
receipt; a window is forgotten when clicks received from then on can't count in it.

The job keeps its own state, a number up to the threshold for each account and open window. Each
micro-batch reads what its predecessor left and writes its own outputs under its number, so one
that is repeated after a crash replaces what the broken attempt wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.functions.time import DAY_MS
from clickwise.operators.activity import window_starts
from clickwise.plans.reports import id_report_lines, write_lines
from clickwise.settings import DEFAULTS, ActivitySettings
from clickwise.sources import click_log
from clickwise.streaming.counts import not_future
from clickwise.streaming.host_time import read_batch, write_batch
from clickwise.streaming.jobs import RAW_SCHEMA, guard_fresh_start, read_landing

_KEYS = ["account_id", "start_ms"]
_STATE = "account_id string, start_ms long, seen long"
_WARNINGS = "account_id string, window_start timestamp, window_end timestamp, line_id long, received_at timestamp"


def clicks_in_open_windows(lines: DataFrame, open_ms: int = DAY_MS, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Signed-in clicks of raw lines, once for each window that they count in: account_id, start_ms, received_at, line_id.

    Clicks dated more than ``settings.future_ms`` after their receipt count nowhere, and no click
    counts in a window that ended more than ``open_ms`` before the click was received.
    """
    clicks = not_future(click_log.parsed_with_arrival(lines), settings).filter(F.col("is_valid") & (F.col("account_id") != settings.anonymous_id))
    windows = clicks.select("account_id", F.explode(window_starts(F.col("event_time"), settings)).alias("start_ms"), "received_at", "line_id")
    ended = (F.col("start_ms") + F.lit(settings.window_ms + open_ms)) * 1000
    return windows.filter(ended >= F.unix_micros("received_at"))


def count_to_threshold(clicks: DataFrame, state: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Add a micro-batch's clicks to what was seen before: account_id, start_ms, seen, reached.

    ``seen`` stops at the threshold. ``reached`` is the click (received_at, line_id) that brought
    the window there, or null if none of these clicks did. Of each window, only the first clicks
    up to the threshold are shuffled.
    """
    order = Window.partitionBy(*_KEYS).orderBy("received_at", "line_id")
    first = clicks.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= settings.threshold)
    new = first.groupBy(*_KEYS).agg(F.array_sort(F.collect_list(F.struct("received_at", "line_id"))).alias("new"))
    before = F.coalesce("seen", F.lit(0))
    now = before + F.coalesce(F.size("new"), F.lit(0))
    crossed = (before < settings.threshold) & (now >= settings.threshold)
    return new.join(state, _KEYS, "full_outer").select(
        *_KEYS,
        F.least(now, F.lit(settings.threshold)).cast("long").alias("seen"),
        F.when(crossed, F.get("new", (settings.threshold - 1 - before).cast("int"))).alias("reached"),
    )


def start_early_warnings(
    spark: SparkSession,
    landing: str,
    root: str,
    open_ms: int = DAY_MS,
    settings: ActivitySettings = DEFAULTS,
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Start the job on a landing folder of Parquet files of raw lines, which arrive in order of receipt.

    Below ``root`` it keeps ``warnings`` (see read_warnings), ``more`` (the text report), ``state``
    and ``checkpoint``. A run with a new checkpoint refuses a folder that is in use.
    """
    warnings, more, state, checkpoint = (os.path.join(root, name) for name in ("warnings", "more", "state", "checkpoint"))
    guard_fresh_start(spark, checkpoint, [warnings, more])
    lines = read_landing(spark, landing, RAW_SCHEMA, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.coalesce(F.max(F.unix_millis("received_at")), F.lit(0))).first()[0]
        counted = count_to_threshold(
            clicks_in_open_windows(batch, open_ms, settings), read_batch(spark, state, batch_id - 1, _STATE), settings
        ).persist()
        try:
            still_open = F.col("start_ms") + F.lit(settings.window_ms + open_ms) >= newest
            write_batch(counted.filter(still_open).drop("reached"), state, batch_id)
            end = F.timestamp_millis(F.col("start_ms") + settings.window_ms).alias("window_end")
            reached = counted.filter("reached is not null").select(
                "account_id", F.timestamp_millis("start_ms").alias("window_start"), end, "reached.line_id", "reached.received_at"
            )
            write_batch(reached, warnings, batch_id)
            write_lines(id_report_lines(reached.withColumn("is_active", F.lit(True))), more, batch_id)
        finally:
            counted.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_warnings(spark: SparkSession, root: str) -> DataFrame:
    """One row for each account and window that reached the threshold, with the click that did it:
    account_id, window_start, window_end, line_id, received_at."""
    return spark.read.schema(_WARNINGS).parquet(os.path.join(root, "warnings")).drop("batch_id")
