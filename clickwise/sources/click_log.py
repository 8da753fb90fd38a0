"""Raw click logs: reading log files and parsing lines into typed clicks.

A raw line is meant to be one flat JSON object with the keys ``user.ip``,
``user.accountId``, ``page``, ``host.timestamp``, ``host`` and ``host.sequence`` (the
dots belong to the key names). Lines that cannot yield a click are not errors: they
get ``is_valid = false`` and can be set aside with the first reason that applies.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.json_fields import click_fields, integer_value, only_object, parse_items
from clickwise.functions.text import strip_control
from clickwise.functions.time import instant

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

PARSED_COLUMNS = [
    "line_id",
    "user_ip",
    "account_id",
    "page",
    "event_ms",
    "event_time",
    "host",
    "host_sequence",
    "is_valid",
]

_FIELD_NAMES = {
    "user.ip": "user_ip",
    "user.accountId": "_account",
    "page": "page",
    "host.timestamp": "_timestamp",
    "host": "host",
    "host.sequence": "_sequence",
}

_SCHEME = "^[A-Za-z0-9]+:/+"

REASON_NOT_OBJECT = "not_json_object"
REASON_MISSING_ACCOUNT = "missing_account"
REASON_EMPTY_ACCOUNT = "empty_account"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def read_click_log(spark: SparkSession, folder: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed clicks of a folder of JSON-lines log files, in batch or as a stream of the files that arrive.

    One row per line, whatever it holds: ``file_name`` (the path below ``folder``) and the parsed
    columns without ``line_id``. Only a line feed ends a line. Folders below ``folder`` are read too.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    # Both paths are URL-encoded, except that a plus sign stands for itself.
    path = F.regexp_replace("_metadata.file_path", _SCHEME, "/")
    below = F.substring(path, F.lit(len(re.sub(_SCHEME, "/", root.toUri().toString())) + 2), F.lit(1 << 20))
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = lines.select(F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("file_name"), F.col("value").alias("line"))
    return with_parsed_fields(lines).select("file_name", *PARSED_COLUMNS[1:])


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add the typed click fields (and ``obj``, the parsed map) to a DataFrame holding a ``line`` column.

    Two generator steps materialise the parsed map and then its raw field texts, so
    filters placed above (on validity or account) reuse them instead of re-evaluating
    the JSON parse or the key lookups.
    """
    parsed = lines.select("*", F.inline(F.array(F.struct(parse_items(F.col("line")).alias("_items")))))
    parsed = parsed.withColumn("obj", only_object(F.col("_items"), F.col("line")))
    fields = parsed.select("*", F.inline(F.array(click_fields(F.col("obj"), _FIELD_NAMES))))
    event_ms = integer_value(F.col("_timestamp"))
    return fields.select(
        *[c for c in lines.columns],
        "obj",
        "user_ip",
        strip_control(F.col("_account")).alias("account_id"),
        "page",
        event_ms.alias("event_ms"),
        instant(event_ms).alias("event_time"),
        "host",
        integer_value(F.col("_sequence")).alias("host_sequence"),
    ).withColumn(
        "is_valid",
        F.coalesce(F.col("account_id").isNotNull() & (F.col("account_id") != "") & F.col("event_ms").isNotNull(), F.lit(False)),
    )


def invalid_reason() -> Column:
    """First reason a parsed line cannot yield a click; null for valid lines."""
    obj = F.col("obj")
    return (
        F.when(obj.isNull(), F.lit(REASON_NOT_OBJECT))
        .when(F.col("account_id").isNull(), F.lit(REASON_MISSING_ACCOUNT))
        .when(F.col("account_id") == "", F.lit(REASON_EMPTY_ACCOUNT))
        .when(F.col("event_ms").isNull(), F.lit(REASON_BAD_TIMESTAMP))
    )


def parse_clicks(lines: DataFrame) -> DataFrame:
    """Parse each log line into ``line_id, user_ip, account_id, page, event_ms, event_time, host,
    host_sequence, is_valid`` (one row per input row).

    A line is valid when its account text is present and non-empty after trimming and
    ``host.timestamp`` is an integer; anonymous ``-1`` lines are valid.
    """
    return with_parsed_fields(lines).select(*PARSED_COLUMNS)


def parsed_with_arrival(lines: DataFrame) -> DataFrame:
    """Parsed fields plus the line's ``file_name``, ``received_at`` and validity reason (one parse)."""
    return with_parsed_fields(lines).withColumn("reason", invalid_reason()).drop("obj")


def quarantine_invalid_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot yield a click: ``line_id, file_name, line, reason`` (line text unchanged)."""
    return (
        with_parsed_fields(lines)
        .withColumn("reason", invalid_reason())
        .filter(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line", "reason")
    )


def valid_clicks(lines: DataFrame) -> DataFrame:
    """Parsed valid lines (anonymous ones included) with every parsed column."""
    return parse_clicks(lines).filter("is_valid")
