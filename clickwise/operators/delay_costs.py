"""What a streaming job would lose for each time that it keeps windows open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.time import HOUR_MS, floor_to
from clickwise.operators.activity import window_starts
from clickwise.settings import DEFAULTS, ActivitySettings

DELAYS = (1, 2, 5, 10, 30, 60)
"""Waiting times to compare, in minutes."""

_SLOT_MS = 1000
_CLICKS_PER_TASK = 100_000


def newest_before(clicks: DataFrame) -> DataFrame:
    """Add ``newest_ms``: the largest event time of all clicks received earlier (ties by line id), null for the first.

    The log is never ordered as a whole. Clicks are ordered within the second of their receipt.
    What came before that second is carried in from the earlier seconds of its hour and from one
    row per earlier hour. The result has enough partitions that each click can be spread over its
    windows and counted there in bounded memory.
    """
    tasks = max(clicks.sparkSession.sparkContext.defaultParallelism, clicks.count() // _CLICKS_PER_TASK)
    slots = clicks.withColumn("_slot", floor_to(F.unix_millis("received_at"), _SLOT_MS)).repartition(tasks, "_slot")
    earlier = (Window.unboundedPreceding, -1)
    tops = slots.groupBy("_slot").agg(F.max("event_ms").alias("_top")).withColumn("_hour", floor_to(F.col("_slot"), HOUR_MS))
    hours = tops.groupBy("_hour").agg(F.max("_top").alias("_top"))
    hours = hours.select("_hour", F.max("_top").over(Window.orderBy("_hour").rowsBetween(*earlier)).alias("_of_hours"))
    of_hour = F.max("_top").over(Window.partitionBy("_hour").orderBy("_slot").rowsBetween(*earlier))
    carried = tops.withColumn("_of_hour", of_hour).join(hours, "_hour").select("_slot", F.greatest("_of_hour", "_of_hours").alias("_carried"))
    within = Window.partitionBy("_slot").orderBy("received_at", "line_id").rowsBetween(*earlier)
    ranked = slots.withColumn("_newest", F.max("event_ms").over(within)).join(carried, "_slot")
    return ranked.withColumn("newest_ms", F.greatest("_newest", "_carried")).drop("_slot", "_newest", "_carried")


def stream_delay_costs(clicks: DataFrame, delays: tuple[int, ...] = DELAYS, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """For each delay, the clicks and account windows that a stream in order of receipt would get wrong.

    ``clicks`` are valid parsed lines: ``line_id, account_id, event_ms, event_time, received_at``.
    Those from the future are set aside, as the streaming job does. A click is lost to a window
    that closed before it came: the newest event time had passed the window's end by the delay.
    """
    known = clicks.filter(
        F.col("event_time").isNotNull() & (F.col("event_ms") - F.unix_millis("received_at") <= F.lit(settings.future_ms))
    )
    signed_in = newest_before(known).filter(F.col("account_id") != settings.anonymous_id)
    pairs = signed_in.select("account_id", "newest_ms", F.explode(window_starts(F.col("event_time"), settings)).alias("start_ms"))
    overdue = F.col("newest_ms") - (F.col("start_ms") + settings.window_ms - 1)
    windows = pairs.groupBy("account_id", "start_ms").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(overdue >= d * 60_000).alias(f"lost_{d}") for d in delays]
    )

    def costs(delay: int):
        lost = F.col(f"lost_{delay}")
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.coalesce(F.sum(lost), F.lit(0)).cast("bigint").alias("lost"),
            F.count_if(lost > 0).alias("short_windows"),
            F.count_if(lost == F.col("n")).alias("missing_windows"),
            F.count_if((F.col("n") >= settings.threshold) & (F.col("n") - lost < settings.threshold)).alias("misfiled_windows"),
        )

    return windows.agg(F.array(*[costs(d) for d in delays]).alias("rows")).select(F.inline("rows"))
