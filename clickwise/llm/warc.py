"""Web archives: write pages as WARC files, give each record its own gzip member, and read them back.

A WARC file compressed as one gzip stream can only be read from its start. The normaliser
inflates such a file once and writes every record as a member of its own, with an index of
their offsets beside it, so that single records can be read later.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import time
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.workspace import new_run_dir, write_and_reload

MIN_SHARED_BYTES = 1000
"""Equal payloads are stored once from this size on; a revisit record costs about as much as a smaller one."""

CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PATHS = "path string"


def _open(path: str, write: bool = False):
    from pyarrow import fs

    system, inner = fs.FileSystem.from_uri(path)
    return system.open_output_stream(inner, compression=None) if write else system.open_input_file(inner)


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record for a page; with `refers_to`, a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = urllib.parse.quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else f"urn:page:{page_id}"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The header of the next record, as it stands and as fields with lower-case names; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    head, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the archive ends within a record's header")
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(head) + b"\r\n", fields


def normalise(source: BinaryIO, target: BinaryIO) -> Iterator[dict]:
    """Copy all records of a gzip stream to `target`, each as its own member; yields an index row for each.

    Records are copied in chunks, so their size doesn't matter. An archive that breaks off
    within a record raises EOFError.
    """
    stream, offset = gzip.GzipFile(fileobj=source), 0
    while (head := read_head(stream)) is not None:
        text, fields = head
        member, written = zlib.compressobj(6, zlib.DEFLATED, 31), 0
        written += target.write(member.compress(text)) or 0
        left = int(fields["content-length"])
        while left:
            chunk = stream.read(min(left, CHUNK))
            if not chunk:
                raise EOFError("the archive ends within a record")
            left -= len(chunk)
            written += target.write(member.compress(chunk)) or 0
        written += target.write(member.compress(b"\r\n\r\n")) or 0
        written += target.write(member.flush()) or 0
        yield {"id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "offset": offset, "length": written}
        offset += written


class _Counted:
    """A stream whose write() returns the number of bytes, which some file systems leave out."""

    def __init__(self, stream):
        self.stream = stream

    def write(self, data: bytes) -> int:
        if data:
            self.stream.write(data)
        return len(data)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) to WARC files, each one gzip stream; returns their paths.

    Of pages with equal payloads of MIN_SHARED_BYTES or more, the one with the largest id is a
    response and the others revisit it. A null html is an empty payload. A repeated task writes
    new files, and only those of the task that succeeded are returned.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    shared = rows.filter(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    shared = write_and_reload(shared, os.path.join(folder, "shared-payloads"))
    rows = rows.join(shared, "digest", "left").withColumn("refers_to", F.expr("if(page_id < original, original, null)"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, packed = os.path.join(folder, f"pages-{uuid.uuid4().hex}.warc.gz"), None, None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    out = _open(path, write=True)
                    packed = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0)
                packed.write(record(**row, date=date))
        if out is not None:
            packed.close()
            out.close()
            yield pa.record_batch({"path": [path]})

    rows = rows.select("page_id", "url", "payload", "digest", "refers_to")
    return write_and_reload(rows.mapInArrow(run, PATHS), os.path.join(folder, "archives"))


def _spread(paths: DataFrame) -> DataFrame:
    return paths.repartition(max(1, paths.count()))


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (path) with a gzip member for each record, and an index file (.index.jsonl) beside each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                path = os.path.join(folder, f"records-{uuid.uuid4().hex}.warc.gz")
                with _open(source) as inp, _open(path, write=True) as out, _open(f"{path}.index.jsonl", write=True) as index:
                    for row in normalise(inp, _Counted(out)):
                        index.write(json.dumps(row).encode() + b"\n")
                yield pa.record_batch({"path": [path]})

    return write_and_reload(_spread(paths).mapInArrow(run, PATHS), os.path.join(folder, "normalised"))


def _page_number(uri: str | None) -> int | None:
    return int(uri.strip("<>").rpartition(":")[2]) if uri else None


def read_record(data: bytes) -> dict:
    """The page behind one record: its payload's size and digest, computed anew where the payload is there."""
    import io

    stream = io.BytesIO(zlib.decompress(data, 31))
    _, fields = read_head(stream)
    http, _, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
    if fields["warc-type"] == "response":
        size, found = len(payload), hashlib.sha1(payload).hexdigest()
        if found != digest:
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    return {
        "page_id": _page_number(fields["warc-record-id"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": _page_number(fields.get("warc-refers-to")),
    }


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of normalised archives (path), each read by itself from its place in the index."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _open(f"{path}.index.jsonl") as index:
                    places = [json.loads(line) for line in index.read().splitlines()]
                with _open(path) as archive:
                    rows = [read_record(archive.read_at(p["length"], p["offset"])) for p in places]
                yield pa.RecordBatch.from_pylist(rows, schema=names)

    return _spread(paths).mapInArrow(run, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives, normalise these, and return what they hold."""
    folder = new_run_dir(spark, "warc")
    paths = write_archives(spark.read.parquet(os.path.join(base_dir, "pages.parquet")), folder)
    return read_archives(normalise_archives(paths, folder))
