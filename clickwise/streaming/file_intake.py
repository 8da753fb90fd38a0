"""Take in rotated, compressed log files: store their lines once, archive them, set damaged ones aside.

Files arrive as `<landing>/<delivery>/<file name>`, gzip-compressed. A file is checked as a whole
before any of its lines is used, so a truncated or damaged one stores nothing and stops nothing. It can
be delivered again, in another delivery folder. A file that has been archived isn't taken twice.
Files have to be moved into the landing folder complete; those without a single byte are ignored.

A micro-batch stores lines, then what became of each file, and moves the files last. If it is
repeated after a stop, it goes on from the last of these steps that was finished.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.sources import click_log

ARCHIVED, SET_ASIDE, REPEATED = "archived", "set_aside", "repeated"
GZIP = 31
READ_BYTES = 1 << 20
_FILES = "file_name string, delivery string, status string, lines long, valid_lines long"


def unpacked(content: memoryview) -> Iterator[bytes]:
    """The contents of a gzip file in parts; zlib.error or EOFError if it is damaged or incomplete."""
    member = zlib.decompressobj(GZIP)
    for at in range(0, len(content), READ_BYTES):
        data = content[at : at + READ_BYTES]
        while data:
            if member.eof:
                member = zlib.decompressobj(GZIP)
            yield member.decompress(data)
            data = member.unused_data
    if not member.eof:
        raise EOFError("the file ends too early")


def lines_of(parts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The lines of a file, some at a time. Only a line feed ends a line."""
    rest = b""
    for part in parts:
        *whole, rest = (rest + part).split(b"\n") if b"\n" in part else [rest + part]
        if whole:
            yield whole
    if rest:
        yield [rest]


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least READ_BYTES: many small files would cost more to hand over than to read."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= READ_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _read_files(files: DataFrame) -> DataFrame:
    """The lines of files (file_name, delivery, content), and for each file a row without a line that says whether it is whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, delivery, content in zip(*batch.columns, strict=True):
                data = memoryview(content.as_buffer())
                try:
                    for _ in unpacked(data):
                        pass
                    whole = True
                except (zlib.error, EOFError):
                    whole = False
                yield rows(name, delivery, [None], whole)
                for lines in lines_of(unpacked(data)) if whole else ():
                    yield rows(name, delivery, lines, whole)

    def rows(name: pa.Scalar, delivery: pa.Scalar, lines: list, whole: bool) -> pa.RecordBatch:
        columns = [pa.repeat(name, len(lines)), pa.repeat(delivery, len(lines)), pa.array(lines, pa.binary()), pa.repeat(whole, len(lines))]
        return pa.RecordBatch.from_arrays(columns, ["file_name", "delivery", "line", "whole"])

    return files.mapInArrow(lambda batches: joined(run(batches)), "file_name string, delivery string, line binary, whole boolean")


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _move(spark: SparkSession, source: str, target: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path(source)):
        fs.mkdirs(path(target).getParent())
        fs.rename(path(source), path(target))


def start_compressed_intake(
    spark: SparkSession, landing: str, root: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Store the lines of compressed log files as they arrive in `landing`.

    Below `root` the job keeps `lines` (the parsed lines), `files` (what became of each file),
    `archive` and `set_aside` (the files themselves) and `checkpoint`. Each compressed file has to
    fit into a task's memory.
    """
    lines_dir, files_dir = os.path.join(root, "lines"), os.path.join(root, "files")
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    arriving = reader.option("recursiveFileLookup", "true").load(os.path.join(landing, "*"))
    parts, depth = F.split("path", "/"), len([p for p in landing.split("://")[-1].split("/") if p])
    # A path begins with a scheme and, on some file systems, a host.
    place = F.size(parts) - F.size(F.split(F.regexp_replace("path", "^[A-Za-z0-9]+:(//[^/]*)?/*", ""), "/")) + depth
    named = arriving.select(
        F.array_join(F.slice(parts, place + 2, F.size(parts)), "/").alias("file_name"), F.element_at(parts, place + 1).alias("delivery"), "content"
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        done = os.path.join(files_dir, f"batch_id={batch_id}")
        if not _exists(spark, os.path.join(done, "_SUCCESS")):
            store(batch, batch_id, done)
        for row in spark.read.schema(_FILES).parquet(done).collect():
            name = os.path.join(row.delivery, row.file_name)
            _move(spark, os.path.join(landing, name), os.path.join(root, SET_ASIDE if row.status == SET_ASIDE else "archive", name))

    def store(batch: DataFrame, batch_id: int, done: str) -> None:
        names = batch.select("file_name", "delivery")
        # Of several deliveries within a micro-batch, all are checked, but only one whole one is used.
        known = read_files(spark, root).filter(F.col("status") == ARCHIVED).select("file_name") if batch_id else names.select("file_name").limit(0)
        new = batch.join(known, "file_name", "left_anti")
        target = os.path.join(lines_dir, f"batch_id={batch_id}")
        rows = _read_files(new).withColumn("is_file", F.col("line").isNull())
        rows = click_log.with_parsed_fields(rows.withColumn("line", F.coalesce(F.col("line").cast("string"), F.lit(""))))
        rows.select("file_name", "delivery", "whole", "is_file", "line", *click_log.PARSED_COLUMNS[1:]).write.mode("overwrite").parquet(target)
        stored = spark.read.parquet(target).groupBy("file_name", "delivery").agg(
            F.bool_and("whole").alias("whole"), F.count_if(~F.col("is_file")).alias("lines"), F.count_if(~F.col("is_file") & F.col("is_valid")).alias("valid_lines")
        )
        used = stored.filter("whole").groupBy("file_name").agg(F.min("delivery").alias("used"))
        first = F.col("delivery") == F.col("used")
        status = F.when(~F.col("whole"), SET_ASIDE).when(first, ARCHIVED).otherwise(REPEATED)
        none = F.lit(0).cast("long")
        taken = stored.join(used, "file_name", "left").select(
            "file_name", "delivery", status.alias("status"), *[F.when(first, F.col(c)).otherwise(none).alias(c) for c in ("lines", "valid_lines")]
        )
        again = names.join(known, "file_name", "left_semi").select("file_name", "delivery", F.lit(REPEATED), none, none)
        taken.union(again).write.mode("overwrite").parquet(done)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return named.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(**trigger).start()


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """What became of every delivered file: file_name, delivery, status, lines, valid_lines, batch_id."""
    return spark.read.schema(f"{_FILES}, batch_id int").parquet(os.path.join(root, "files"))


def file_states(spark: SparkSession, root: str) -> DataFrame:
    """One row per file name: its lines if a whole delivery has been stored, else set aside."""
    best = F.max(F.struct((F.col("status") == ARCHIVED).alias("stored"), "status", "lines", "valid_lines")).alias("best")
    found = read_files(spark, root).filter(F.col("status") != REPEATED).groupBy("file_name").agg(best)
    return found.select("file_name", "best.status", "best.lines", "best.valid_lines")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored lines of all archived files, each once, with their parsed fields."""
    stored = spark.read.parquet(os.path.join(root, "lines")).filter("not is_file")
    archived = read_files(spark, root).filter(F.col("status") == ARCHIVED).select("file_name", "delivery", "batch_id")
    return stored.join(archived, ["file_name", "delivery", "batch_id"], "left_semi").drop("delivery", "batch_id", "whole", "is_file")
