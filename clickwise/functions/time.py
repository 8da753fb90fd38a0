"""Time bucketing on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP column."""
    return F.unix_millis(ts)


def floor_to(ms: Column, unit_ms: int) -> Column:
    """Start (in ms) of the unit-sized bucket holding ms; correct for negative times too."""
    return ms - F.pmod(ms, F.lit(unit_ms).cast("bigint"))


def bucket_start(ms: Column, unit_ms: int) -> Column:
    """Start of the UTC bucket holding ms, as a TIMESTAMP."""
    return F.timestamp_millis(floor_to(ms, unit_ms))


def utc_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-ms instant, as a DATE."""
    return F.date_from_unix_date((floor_to(ms, DAY_MS) / F.lit(DAY_MS)).cast("int"))


def minute_label(ms: Column) -> Column:
    """The yyyy-MM-dd--HHmm label of the UTC minute holding ms (report bucket folder name)."""
    day_ms = floor_to(ms, DAY_MS)
    minute_of_day = ((floor_to(ms, MINUTE_MS) - day_ms) / F.lit(MINUTE_MS)).cast("int")
    return F.concat(
        utc_day(ms).cast("string"),
        F.lit("--"),
        F.lpad(F.floor(minute_of_day / 60).cast("string"), 2, "0"),
        F.lpad((minute_of_day % 60).cast("string"), 2, "0"),
    )


def instant(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; null outside the years 1 to 9999, as for nanoseconds read as milliseconds."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))
