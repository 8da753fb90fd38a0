"""The activity core: signed-in clicks, sliding-window counts and the high/low activity split.

Counting is one hash aggregation keyed by (account, window start). Each click is
expanded to its ten windows before the shuffle and partially aggregated on the map
side, so a hot account's clicks are combined per task and its windows spread across
reducers instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.text import strip_control
from clickwise.functions.time import MINUTE_MS, floor_to, instant
from clickwise.settings import DEFAULTS, ActivitySettings

WINDOW_COLUMNS = ["account_id", "window_start", "window_end", "event_count", "is_active"]


def signed_in_clicks(parsed: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Valid clicks of signed-in accounts as weighted events: ``line_id, account_id, event_time, weight``.

    ``parsed`` holds parsed log lines (see ``parse_clicks``); the account text is already
    trimmed, so a padded ``-1`` is anonymous too while ``-2`` and other ids are accounts.
    Every repeated line stays, each with weight 1.
    """
    return parsed.filter(F.col("is_valid") & F.col("event_time").isNotNull() & (F.col("account_id") != F.lit(settings.anonymous_id))).select(
        "line_id", "account_id", "event_time", F.lit(1).cast("bigint").alias("weight")
    )


def typed_click_validity(events: DataFrame) -> DataFrame:
    """Add ``account_clean``, ``event_time`` and ``problem`` (first reason a typed click cannot count) to click rows."""
    clean = strip_control(F.col("account_id"))
    problem = (
        F.when(F.col("account_id").isNull(), F.lit("missing_account"))
        .when(clean == "", F.lit("empty_account"))
        .when(F.col("event_ms").isNull(), F.lit("missing_time"))
    )
    return events.withColumn("account_clean", clean).withColumn(
        "event_time", instant(F.col("event_ms"))
    ).withColumn("problem", problem)


def typed_signed_in_clicks(events: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Countable signed-in rows of a typed click table: ``account_id`` (trimmed), ``event_time``, ``weight``."""
    checked = typed_click_validity(events)
    return checked.filter(F.col("problem").isNull() & F.col("event_time").isNotNull() & (F.col("account_clean") != F.lit(settings.anonymous_id))).select(
        F.col("account_clean").alias("account_id"), "event_time", F.lit(1).cast("bigint").alias("weight")
    )


def window_starts(event_time: Column, settings: ActivitySettings = DEFAULTS) -> Column:
    """Array of the epoch-ms starts of every sliding window holding the instant (half-open windows)."""
    ms = F.unix_millis(event_time)
    last_start = floor_to(ms, settings.slide_ms)
    n = settings.windows_per_event
    return F.array(*[last_start - F.lit(k * settings.slide_ms) for k in range(n)])


def window_counts(events: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Sum of ``weight`` per account and sliding window: one row per account and window holding a click.

    Columns ``account_id, window_start, window_end, event_count, is_active``.
    """
    expanded = events.select(
        "account_id", F.explode(window_starts(F.col("event_time"), settings)).alias("start_ms"), "weight"
    )
    counted = expanded.groupBy("account_id", "start_ms").agg(F.sum("weight").alias("event_count"))
    return flag_activity(
        counted.select(
            "account_id",
            F.timestamp_millis(F.col("start_ms")).alias("window_start"),
            F.timestamp_millis(F.col("start_ms") + F.lit(settings.window_ms)).alias("window_end"),
            F.col("event_count").cast("bigint").alias("event_count"),
        ),
        settings.threshold,
    )


def flag_activity(counts: DataFrame, threshold: int = DEFAULTS.threshold, count_col: str = "event_count") -> DataFrame:
    """Add ``is_active``: true when the count is at least the threshold (exactly the threshold is active)."""
    return counts.withColumn("is_active", F.col(count_col) >= F.lit(threshold))


def high_activity(flagged: DataFrame) -> DataFrame:
    """Rows whose activity flag is true."""
    return flagged.filter(F.col("is_active"))


def low_activity(flagged: DataFrame) -> DataFrame:
    """Rows whose activity flag is false."""
    return flagged.filter(~F.col("is_active"))


def account_ids(flagged: DataFrame, keep: tuple[str, ...] = ("window_end",)) -> DataFrame:
    """Project the account key, keeping its type and duplicates (one row per input row)."""
    return flagged.select("account_id", *[c for c in keep if c in flagged.columns])


def minute_counts(events: DataFrame) -> DataFrame:
    """Clicks per account and UTC minute: ``account_id, minute_start, clicks``."""
    start = floor_to(F.unix_millis(F.col("event_time")), MINUTE_MS)
    return (
        events.groupBy("account_id", start.alias("start_ms"))
        .agg(F.sum("weight").cast("bigint").alias("clicks"))
        .select("account_id", F.timestamp_millis(F.col("start_ms")).alias("minute_start"), "clicks")
    )


def windows_from_minutes(minutes: DataFrame, settings: ActivitySettings = DEFAULTS) -> DataFrame:
    """Sliding-window counts summed from per-minute counts (batch only: a stream would lose late minutes)."""
    as_events = minutes.select("account_id", F.col("minute_start").alias("event_time"), F.col("clicks").alias("weight"))
    return window_counts(as_events, settings)


# Reference SQL (DuckDB) for the sliding-window counts of a typed click table ``click_events``:
# trimmed accounts, anonymous and invalid rows dropped, each row in its ten one-minute-aligned windows.
TYPED_WINDOW_COUNTS_SQL = r"""
WITH clean AS (
  SELECT regexp_replace(account_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS account_id, event_ms
  FROM click_events
  WHERE account_id IS NOT NULL AND event_ms IS NOT NULL
), kept AS (
  SELECT * FROM clean WHERE account_id <> '' AND account_id <> '-1'
), expanded AS (
  SELECT account_id, (CAST(floor(event_ms / 60000.0) AS BIGINT) - k) * 60000 AS start_ms
  FROM kept, range(10) t(k)
)
SELECT account_id,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 600000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS event_count,
       count(*) >= 10 AS is_active
FROM expanded GROUP BY account_id, start_ms
"""
