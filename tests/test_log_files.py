"""Log files and raw lines read in batch and as streams; the lines are made up for the test."""

import os
from clickwise.sources import click_log
from clickwise.streaming import jobs

LINE = '{"user.ip":"10.0.0.1","user.accountId":%d,"page":"/blog/1","host.timestamp":1775433600000,"host":"lb","host.sequence":%d}'


def _put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_files_in_batch_and_as_a_stream(spark, scratch):
    folder, table, checkpoint = (os.path.join(scratch, n) for n in ("log files", "clicks", "checkpoint"))
    _put(folder, "a/2026-04-06/clicks+0000.jsonl", LINE % (7, 0) + "\n\n" + LINE % (7, 0) + "\r\n")
    jobs.start_click_file_intake(spark, folder, table, checkpoint).awaitTermination()
    _put(folder, "b é/clicks.jsonl", "junk\n" + LINE % (8, 1) + "\n")
    for _ in range(2):
        jobs.start_click_file_intake(spark, folder, table, checkpoint).awaitTermination()
    batch = click_log.read_click_log(spark, folder)
    rows = sorted((r.file_name, r.account_id or "", r.is_valid) for r in batch.collect())
    first, second = "a/2026-04-06/clicks+0000.jsonl", "b é/clicks.jsonl"
    assert rows == [(first, "", False), (first, "7", True), (first, "7", True), (second, "", False), (second, "8", True)]
    stored = spark.read.parquet(table)
    assert stored.columns == batch.columns
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0
