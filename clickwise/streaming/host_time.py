"""Sliding-window counts in a stream whose time follows the slowest host.

Spark's own watermark follows the newest click of the whole stream, so one fast or wrong clock
makes it drop what slower hosts still send. Here every host has a time of its own, and windows
close by the time that all hosts have reached. A host that falls silent holds all windows open
until it speaks again or is taken out of the list of expected hosts.

Two jobs share this. One reports each window once, when no more clicks can count in it. The other
reports it as soon as it is complete on time, and again with a corrected total whenever a
micro-batch brings late clicks for it.

The job keeps its own state, one row for each account and open window, as a table per
micro-batch. A micro-batch reads the state that its predecessor left and writes its own, and all
its outputs go to partitions that bear its number. So a micro-batch that is repeated after a crash
replaces what the broken attempt wrote, and nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from types import SimpleNamespace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators.activity import window_starts
from clickwise.plans.reports import write_reports
from clickwise.settings import DEFAULTS, ActivitySettings
from clickwise.sources import click_log
from clickwise.streaming.jobs import RAW_SCHEMA, guard_fresh_start, read_landing

_STATE = "account_id string, start_ms long, event_count long, reported long, emission long"
_TIMES = "host string, time_ms long"
_PROGRESS = "stream_time_ms long, lines long, valid long, future long, dropped long, reported long"
_ALWAYS_OPEN = -(1 << 62)
"""Time of the stream before every expected host has one."""
_ROWS_PER_FILE = 250_000


def folders(root: str) -> SimpleNamespace:
    """Where a job keeps what it writes, all below one folder.

    counts: reported counts; dropped: clicks that came too late, per account and window;
    progress: one row per micro-batch with its time and numbers of lines and clicks;
    quarantine: invalid lines and those dated into the future; state and times: for restarts;
    all, more and less: the text reports; checkpoint: what the stream has read.
    """
    names = ("counts", "dropped", "progress", "quarantine", "state", "times", "all", "more", "less", "checkpoint")
    return SimpleNamespace(**{name: os.path.join(root, name) for name in names})


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store what one micro-batch wrote; a repeated micro-batch replaces it."""
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def in_few_files(stored: DataFrame) -> DataFrame:
    """Rows that are persisted, in about as many partitions as they fill files.

    A shuffle leaves as many partitions as the session asks for, and each would become a file of
    every output, however few rows it holds. Small micro-batches would spend their time on those.
    """
    return stored.coalesce(max(stored.sparkSession.sparkContext.defaultParallelism, stored.count() // _ROWS_PER_FILE))


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """What one micro-batch stored; before the first one, nothing."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(folder, f"batch_id={batch_id}"))


def _smallest_time(times: DataFrame, hosts: list[str] | None) -> int:
    """The smallest time of the expected hosts, or of all hosts seen so far."""
    if hosts:
        times = times.filter(F.col("host").isin(hosts))
    least, known = times.agg(F.min("time_ms"), F.count("host")).first()
    return _ALWAYS_OPEN if least is None or hosts and known < len(set(hosts)) else least


def host_times(clicks: DataFrame, settings: ActivitySettings = DEFAULTS, watermark_every: int = 1) -> DataFrame:
    """Each host's time (host, time_ms): its newest event time less the disorder bound, taken from
    every `watermark_every`-th click by sequence number. Anonymous clicks count too."""
    ticks = clicks.filter(F.col("host").isNotNull())
    if watermark_every > 1:
        ticks = ticks.filter(F.pmod(F.col("host_sequence") + 1, F.lit(watermark_every)) == 0)
    return ticks.groupBy("host").agg((F.max("event_ms") - F.lit(settings.disorder_ms)).alias("time_ms"))


def count_micro_batch(
    clicks: DataFrame, state: DataFrame, before: int, now: int, revise: bool, settings: ActivitySettings = DEFAULTS
) -> DataFrame:
    """Add the signed-in clicks of a micro-batch to the open windows.

    `before` and `now` are the stream's time before and after the micro-batch. Returns one row for
    each account and window with its new state and what is to be done with it: `report` (write
    its count), `keep` (leave it open), `dropped` (clicks that came after the window had closed).
    """
    windows = clicks.filter(F.col("account_id") != settings.anonymous_id).select(
        "account_id", F.explode(window_starts(F.col("event_time"), settings)).alias("start_ms")
    )
    on_time_until = F.col("start_ms") + F.lit(settings.window_ms - 1)
    open_until = on_time_until + F.lit(settings.lateness_ms)
    none = F.lit(0).cast("long")
    new = windows.groupBy("account_id", "start_ms").agg(F.count(F.lit(1)).alias("n"))
    closed = F.lit(before) >= open_until
    new = new.select(
        "account_id", "start_ms", F.when(closed, none).otherwise(F.col("n")).alias("event_count"),
        none.alias("reported"), F.lit(-1).cast("long").alias("emission"), F.when(closed, F.col("n")).otherwise(none).alias("dropped"),
    )
    sums = [F.sum(c).alias(c) for c in ("event_count", "reported", "dropped")]
    merged = state.withColumn("dropped", none).unionByName(new).groupBy("account_id", "start_ms").agg(*sums, F.max("emission").alias("emission"))
    due = F.lit(now) >= (on_time_until if revise else open_until)
    report = due & (F.col("event_count") > F.col("reported"))
    # Emissions count from 0, or from 1 if all clicks of the window came late.
    was_due = F.lit(revise and before > _ALWAYS_OPEN) & (F.lit(before) >= on_time_until)
    emission = F.greatest("emission", F.when(was_due, none).otherwise(F.lit(-1))) + 1
    return merged.select(
        "account_id", "start_ms", "event_count", "dropped", report.alias("report"),
        (F.lit(now) < open_until).alias("keep"),
        F.when(report, F.col("event_count")).otherwise(F.col("reported")).alias("reported"),
        F.when(report, emission).otherwise(F.col("emission")).alias("emission"),
    )


def start_host_time_counts(
    spark: SparkSession,
    landing: str,
    root: str,
    revise: bool,
    hosts: list[str] | None = None,
    watermark_every: int = 1,
    settings: ActivitySettings = DEFAULTS,
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Start a job that counts clicks per account and window by the time of the slowest host.

    `landing` receives Parquet files of raw lines. With `revise`, a window is reported once all
    hosts have passed its end, and again after each micro-batch that adds late clicks. Without, it
    is reported once, when the allowed lateness is over as well. `hosts` are those to wait for
    before any window closes; without a list, a host counts from its first click on. Outputs are
    described in folders(). A run with a new checkpoint refuses folders that are in use.
    """
    out = folders(root)
    guard_fresh_start(spark, out.checkpoint, [out.counts, out.all, out.more, out.less])
    lines = read_landing(spark, landing, RAW_SCHEMA, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        seen, late = Observation(), Observation()
        future = F.col("is_valid") & (F.col("event_ms") - F.unix_millis("received_at") > F.lit(settings.future_ms))
        parsed = click_log.parsed_with_arrival(batch).withColumn("is_future", F.coalesce(future, F.lit(False)))
        parsed = parsed.observe(
            seen, F.count(F.lit(1)).alias("lines"), F.count_if("is_valid").alias("valid"), F.count_if("is_future").alias("future")
        ).persist()
        try:
            write_batch(
                parsed.filter(~F.col("is_valid") | F.col("is_future")).select(
                    "line_id", "file_name", "line", F.coalesce("reason", F.lit("future_time")).alias("reason")
                ),
                out.quarantine, batch_id,
            )
            clicks = parsed.filter(F.col("is_valid") & ~F.col("is_future"))
            earlier = read_batch(spark, out.times, batch_id - 1, _TIMES)
            reached = earlier.unionByName(host_times(clicks, settings, watermark_every)).groupBy("host").agg(F.max("time_ms").alias("time_ms"))
            write_batch(reached, out.times, batch_id)
            last = read_batch(spark, out.progress, batch_id - 1, _PROGRESS).first()
            before = last.stream_time_ms if last else _ALWAYS_OPEN
            # A slow host that is new to the stream can't open closed windows again.
            now = max(before, _smallest_time(read_batch(spark, out.times, batch_id, _TIMES), hosts))
            counted = count_micro_batch(clicks, read_batch(spark, out.state, batch_id - 1, _STATE), before, now, revise, settings)
            counted = counted.observe(late, F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped"), F.count_if("report").alias("reported")).persist()
            try:
                rows = in_few_files(counted)
                write_batch(rows.filter("keep").select("account_id", "start_ms", "event_count", "reported", "emission"), out.state, batch_id)
                start = F.timestamp_millis("start_ms").alias("window_start")
                end = F.timestamp_millis(F.col("start_ms") + settings.window_ms).alias("window_end")
                write_batch(rows.filter("dropped > 0").select("account_id", start, end, "dropped"), out.dropped, batch_id)
                reported = rows.filter("report").select(
                    "account_id", start, end, "emission", "event_count", (F.col("event_count") >= settings.threshold).alias("is_active")
                )
                write_batch(reported, out.counts, batch_id)
                write_reports(reported, out.all, out.more, out.less, batch_id)
            finally:
                counted.unpersist()
            write_batch(spark.createDataFrame([(now, *seen.get.values(), *late.get.values())], _PROGRESS), out.progress, batch_id)
        finally:
            parsed.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return lines.writeStream.foreachBatch(publish).option("checkpointLocation", out.checkpoint).trigger(**trigger).start()


def read_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Every reported count: account_id, window_start, window_end, emission, event_count, is_active."""
    columns = "account_id string, window_start timestamp, window_end timestamp, emission long, event_count long, is_active boolean"
    return spark.read.schema(columns).parquet(folders(root).counts).drop("batch_id")


def read_progress(spark: SparkSession, root: str) -> DataFrame:
    """One row for each micro-batch: batch_id, the stream's time after it, and its lines, valid and future-dated
    clicks, dropped clicks (once for each closed window) and reported counts."""
    return spark.read.schema(f"{_PROGRESS}, batch_id long").parquet(folders(root).progress)


def read_settled(spark: SparkSession, root: str, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Counts of all closed windows with the clicks that came too late for them.

    One row for each account and window that had a click: account_id, window_start, window_end,
    event_count (0 if all came too late), is_active, dropped.
    """
    keys, none = ["account_id", "window_start", "window_end"], F.lit(0).cast("long")
    late = "account_id string, window_start timestamp, window_end timestamp, dropped long"
    counted = read_emissions(spark, root).select(*keys, "event_count", none.alias("dropped"))
    dropped = spark.read.schema(late).parquet(folders(root).dropped).select(*keys, none.alias("event_count"), "dropped")
    summed = counted.unionByName(dropped).groupBy(*keys).agg(F.sum("event_count").alias("event_count"), F.sum("dropped").alias("dropped"))
    return summed.select(*keys, "event_count", (F.col("event_count") >= settings.threshold).alias("is_active"), "dropped")
