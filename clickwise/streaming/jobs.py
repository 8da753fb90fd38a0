"""Long-running streaming jobs with checkpointed, exactly-once outputs.

Each job reads a landing folder of Parquet files as they arrive, keeps its progress
and state in a checkpoint folder and writes outputs that a replayed micro-batch
replaces rather than duplicates: file sinks commit through their own log, and
``foreachBatch`` writes go to ``batch_id=<n>`` partitions with dynamic overwrite.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators.delivery import TYPED_COLUMNS, host_minute_volume
from clickwise.plans.reports import write_reports
from clickwise.plans.upserts import upsert_click_batch_generic
from clickwise.settings import DEFAULTS, ActivitySettings
from clickwise.sources import click_log
from clickwise.streaming import counts as stream_counts

RAW_SCHEMA = "line_id bigint, file_name string, received_at timestamp, line string"
TYPED_SCHEMA = (
    "host string, host_sequence bigint, event_ms bigint, account_id string, user_ip string, page string, received_at timestamp"
)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB on the executors' disks instead of in memory.

    Micro-batches store what they changed in the state, not a copy of its files: with many
    partitions, most of the time of a small micro-batch would go into those copies. A state store
    or changelog setting that the session names itself is left as it is, and a query that is
    restarted keeps the store that it began with.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    chosen = {STATE_STORE: ROCKSDB}
    if spark.conf.get(CHANGELOG, None) is None:
        chosen[CHANGELOG] = "true"
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in chosen:
            spark.conf.unset(name)


def read_landing(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing`` (a folder or a glob), oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _has_progress(spark: SparkSession, checkpoint: str) -> bool:
    return _exists(spark, os.path.join(checkpoint, "offsets")) and bool(_list(spark, os.path.join(checkpoint, "offsets")))


def _has_rows(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, folder) and any(not os.path.basename(p).startswith(("_", ".")) for p in _list(spark, folder))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def _list(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _fs(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(hpath)]


def guard_fresh_start(spark: SparkSession, checkpoint: str, outputs: list[str]) -> None:
    """Refuse to start a new run (no progress in the checkpoint) over outputs holding another run's rows."""
    if _has_progress(spark, checkpoint):
        return
    used = [o for o in outputs if _has_rows(spark, o)]
    if used:
        raise RuntimeError(f"checkpoint {checkpoint} is new but output folders already hold rows: {used}")


def start_activity_reports(
    spark: SparkSession,
    landing: str,
    all_dir: str,
    more_dir: str,
    less_dir: str,
    counts_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    settings: ActivitySettings = DEFAULTS,
    available_now: bool = True,
    files_per_batch: int | None = 1,
) -> list[StreamingQuery]:
    """Start the streaming report job: settled window counts (disorder plus lateness) written per
    micro-batch to the counts table and the three reports, and invalid or future-dated lines
    set aside in the quarantine table. Returns the two running queries."""
    guard_fresh_start(spark, os.path.join(checkpoint, "counts"), [all_dir, more_dir, less_dir, counts_dir])
    lines = read_landing(spark, landing, RAW_SCHEMA, files_per_batch)
    parsed = click_log.parsed_with_arrival(lines)
    valid = parsed.filter("is_valid")
    settled = stream_counts.final_counts(valid, settings)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(counts_dir)
            write_reports(rows, all_dir, more_dir, less_dir, batch_id)
        finally:
            rows.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    with state_on_disk(spark):
        counts_query = (
            settled.writeStream.outputMode("append")
            .foreachBatch(publish)
            .option("checkpointLocation", os.path.join(checkpoint, "counts"))
            .trigger(**trigger)
            .start()
        )
    future = F.col("event_ms") - F.unix_millis("received_at") > F.lit(settings.future_ms)
    set_aside = parsed.filter(~F.col("is_valid") | future).select(
        "line_id", "file_name", "line", F.coalesce(F.col("reason"), F.lit("future_time")).alias("reason")
    )
    quarantine_query = (
        set_aside.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
        .trigger(**trigger)
        .start()
    )
    return [counts_query, quarantine_query]


def read_stream_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    return spark.read.parquet(counts_dir).select("account_id", "window_start", "window_end", "event_count", "is_active")


def start_window_counts(
    spark: SparkSession,
    clicks: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay_ms: int,
    settings: ActivitySettings = DEFAULTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Write watermarked window counts of a valid-click stream to a Parquet file sink (exactly once)."""
    counted = stream_counts.watermarked_counts(clicks, delay_ms, settings)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    with state_on_disk(spark):
        return (
            counted.writeStream.format("parquet").outputMode("append")
            .option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start()
        )


def start_log_intake(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = 1
) -> StreamingQuery:
    """Append arriving raw lines, byte for byte, to a stored line table (file sink: exactly once)."""
    lines = read_landing(spark, landing, RAW_SCHEMA, files_per_batch)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return (
        lines.select("line_id", "file_name", "received_at", "line")
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_parsed_intake(
    spark: SparkSession, landing: str, click_table: str, quarantine_table: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Parse arriving raw lines into a click table and a quarantine table, exactly once per line.

    Both writes of a micro-batch go to its ``batch_id`` partition with dynamic overwrite, so
    a replayed batch replaces its own rows.
    """
    lines = read_landing(spark, landing, RAW_SCHEMA, files_per_batch)
    parsed = click_log.parsed_with_arrival(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            rows.filter("is_valid").select(*click_log.PARSED_COLUMNS[:-1], "batch_id").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("batch_id").parquet(click_table)
            rows.filter(~F.col("is_valid")).select("line_id", "file_name", "line", "reason", "batch_id").write.mode(
                "overwrite"
            ).option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_table)
        finally:
            rows.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return parsed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_stream_dedupe(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = 1
) -> StreamingQuery:
    """Pass each typed click on the first time its (host, host_sequence) is seen.

    The output table doubles as the memory of seen clicks: each micro-batch keeps its
    earliest-received row per click and appends those the table lacks (an anti-join on
    the hash partitions the batch touches). A replayed batch finds its clicks present and
    appends nothing.
    """
    events = read_landing(spark, landing, TYPED_SCHEMA, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_click_batch_generic(batch, table, ["host", "host_sequence"], ["received_at"], TYPED_COLUMNS)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return events.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_click_file_intake(
    spark: SparkSession, folder: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Parse JSON-lines log files as they arrive in a folder into a stored click table, each file once."""
    clicks = click_log.read_click_log(spark, folder, stream=True, max_files_per_trigger=files_per_batch)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return (
        clicks.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def start_host_minute_volume(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep lines, valid lines and bytes per collector host and minute of receipt as raw lines arrive.

    Each micro-batch stores its own sums in its ``batch_id`` partition, which a replay replaces.
    No line is too late, and the job holds no state. ``read_host_minute_volume`` adds the sums up.
    """
    lines = read_landing(spark, landing, RAW_SCHEMA, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = host_minute_volume(click_log.parsed_with_arrival(batch)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    return lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_host_minute_volume(spark: SparkSession, table: str) -> DataFrame:
    """The complete sums per host and minute over all micro-batches stored so far."""
    sums = [F.sum(c).alias(c) for c in ("lines", "valid_lines", "bytes")]
    return spark.read.parquet(table).groupBy("host", "minute_start").agg(*sums)
