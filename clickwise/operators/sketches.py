"""Approximate answers with small, mergeable state: distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.time import floor_to, utc_day
from clickwise.settings import DEFAULTS, ActivitySettings


def approx_distinct_per_window(signed_in: DataFrame, settings: ActivitySettings = DEFAULTS, lg_k: int = 12) -> DataFrame:
    """Estimated distinct accounts per sliding window, from mergeable HLL sketches.

    One sketch per slide (minute) is built map-side; each window is the union of its ten
    minute sketches, so the shuffle carries at most ten small sketches per minute instead
    of ten copies of every click. Memory per window is bounded by 2^lg_k registers.
    """
    minute = floor_to(F.unix_millis("event_time"), settings.slide_ms)
    per_slide = signed_in.groupBy(minute.alias("slide_ms")).agg(F.hll_sketch_agg("account_id", lg_k).alias("sk"))
    n = settings.windows_per_event
    offsets = F.array(*[F.lit(k * settings.slide_ms) for k in range(n)])
    spread = per_slide.select(F.explode(F.transform(offsets, lambda o: F.col("slide_ms") - o)).alias("start_ms"), "sk")
    return spread.groupBy("start_ms").agg(F.hll_union_agg("sk").alias("sk")).select(
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + F.lit(settings.window_ms)).alias("window_end"),
        F.hll_sketch_estimate("sk").cast("bigint").alias("distinct_accounts"),
    )


def daily_account_sketches(accounts_by_time: DataFrame, part: str, lg_k: int = 14) -> DataFrame:
    """One HLL sketch of account ids per UTC day for one source part: ``day, part, sketch``.

    Stored sketches from several parts or runs can be unioned later without the raw clicks.
    """
    return accounts_by_time.groupBy(utc_day(F.unix_millis("event_time")).alias("day")).agg(
        F.hll_sketch_agg("account_id", lg_k).alias("sketch")
    ).withColumn("part", F.lit(part))


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Union per-part day sketches into ``day, accounts`` estimates."""
    return sketches.groupBy("day").agg(F.hll_union_agg("sketch", True).alias("sk")).select(
        "day", F.hll_sketch_estimate("sk").cast("bigint").alias("accounts")
    )


def _misra_gries(capacity: int):
    """Per-partition frequent-item summary: exact counts of the partition trimmed to
    ``capacity`` counters by subtracting the (capacity+1)-th largest (a Misra-Gries merge)."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for batch in batches:
            c = batch["account_id"].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = _trim(counts, capacity)
        if counts is not None and len(counts):
            counts = _trim(counts, capacity)
            yield pd.DataFrame({"account_id": counts.index.astype(str), "n": counts.values.astype("int64")})

    return summarise


def _trim(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    return counts.nlargest(capacity) - cut


def heavy_hitters(signed_in: DataFrame, top: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``top`` accounts by clicks from mergeable Misra-Gries summaries, in one pass.

    Each task keeps at most ``capacity`` counters; summaries are merged by adding counters
    per account and subtracting the (capacity+1)-th largest sum. Every estimate is below the
    true count by at most N/(capacity+1), N being all clicks. Output ``rank, account_id, est_clicks``.
    """
    partial = signed_in.select("account_id").mapInPandas(_misra_gries(capacity), "account_id string, n long")
    merged = partial.groupBy("account_id").agg(F.sum("n").alias("n")).cache()
    cut_row = merged.orderBy(F.col("n").desc()).offset(capacity).limit(1).collect()
    cut = cut_row[0]["n"] if cut_row else 0
    best = merged.select("account_id", F.greatest(F.col("n") - F.lit(cut), F.lit(0)).alias("est"))
    ranked = best.orderBy(F.col("est").desc(), F.col("account_id")).limit(top)
    w = Window.orderBy(F.col("est").desc(), F.col("account_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", F.col("est").cast("bigint").alias("est_clicks"))
