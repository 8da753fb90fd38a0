"""Intake of compressed log files; the files and the damage to them are made up."""

import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from clickwise.streaming import file_intake

CLICK = b'{"user.ip":"10.0.0.1","user.accountId":7,"page":"/","host.timestamp":1775520000000,"host":"h","host.sequence":1}'


def put(folder, delivery, name, data):
    path = os.path.join(folder, delivery, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def test_files_are_taken_once_and_damaged_ones_set_aside(spark, scratch, monkeypatch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "intake")
    two_members = gzip.compress(CLICK + b"\njunk\r\n\n") + gzip.compress(CLICK)
    whole = gzip.compress(b"\n".join([CLICK] * 500) + b"\n")
    put(landing, "d1", "h/2026 a+b%/one.jsonl", two_members)
    put(landing, "d1", "h/cut.jsonl", whole[: len(whole) // 2])
    put(landing, "d1", "h/empty.jsonl", gzip.compress(b""))
    put(landing, "d1", "h/not-gzip.jsonl", CLICK)
    intake = lambda: file_intake.start_compressed_intake(spark, landing, root).awaitTermination()

    move, calls = file_intake._move, []

    def stop_at_third(*args):
        calls.append(1)
        if len(calls) == 3:
            raise OSError("made-up failure")
        move(*args)

    monkeypatch.setattr(file_intake, "_move", stop_at_third)
    with pytest.raises(StreamingQueryException):
        intake()
    intake()
    states = lambda: {r.file_name: (r.status, r.lines, r.valid_lines) for r in file_intake.file_states(spark, root).collect()}
    aside = ("set_aside", 0, 0)
    expected = {"h/2026 a+b%/one.jsonl": ("archived", 4, 2), "h/cut.jsonl": aside, "h/empty.jsonl": ("archived", 0, 0)}
    expected |= {"h/not-gzip.jsonl": aside}
    assert states() == expected
    assert sorted(r.line for r in file_intake.read_lines(spark, root).collect()) == sorted(["", "junk\r", *[CLICK.decode()] * 2])
    assert not any(files for _, _, files in os.walk(landing))
    assert os.path.exists(os.path.join(root, "set_aside", "d1", "h/cut.jsonl"))

    put(landing, "d2", "h/cut.jsonl", whole)
    put(landing, "d2", "h/2026 a+b%/one.jsonl", two_members)
    intake()
    assert states() == expected | {"h/cut.jsonl": ("archived", 500, 500)}
    assert file_intake.read_lines(spark, root).count() == 504
    assert os.path.exists(os.path.join(root, "archive", "d2", "h/2026 a+b%/one.jsonl"))
