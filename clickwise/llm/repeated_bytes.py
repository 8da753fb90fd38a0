"""Remove every byte that lies in a string of 400 bytes which occurs more than once, by sorted suffixes.

A string can only repeat if the suffix at its anchor does: the position, chosen by content, at
which the hash of the next bytes is lowest. So only the suffixes at anchors are sorted, about
one in a hundred. Sampled splitters deal them out by range of their leading bytes, each range
is sorted by itself, and neighbours are compared, also across the ranges' boundaries. A text
that occurs very often is spread over several ranges, as its rows differ in document and place.

An anchor's strings overlap. Where all of them repeat together they are settled at once. At the
ends of a shared passage they don't; there the search goes on with closer anchors, and at last
with every single string. Suffixes are ordered by hashes of their leading bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import Piece, mix, pieces, powers
from clickwise.workspace import new_run_dir, write_and_reload

LENGTH = 400
ORDER = ["key", "whole", "doc_id", "version", "start"]
_RUNS = "doc_id long, version int, key long, whole long, start long, n int"
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def anchor_runs(piece: Piece, lead: int, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """All strings of `length` bytes within the rows, grouped by their anchors.

    Returns for each run of neighbouring strings with one anchor: its row, first start, number
    of strings, hash of the `lead` bytes at the anchor, and hash of all bytes of the strings.
    """
    data, size = piece.data, len(piece.data)
    starts = np.maximum(np.diff(piece.offsets) - length + 1, 0)
    total = int(starts.sum())
    if total == 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    back = np.full(size, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    prefix = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * back, out=prefix[1:])
    scale = powers(size + 1)
    leads = mix((prefix[lead:] - prefix[:-lead]) * scale[: size - lead + 1])
    low = (leads & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(leads), dtype=np.uint64)
    window, width = length - lead + 1, 1
    while width < window:
        step = min(width, window - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    row = np.repeat(np.arange(piece.rows), starts)
    start = np.arange(total) - np.repeat(np.cumsum(starts) - starts, starts) + np.repeat(piece.offsets[:-1], starts)
    anchor = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    count = np.diff(np.append(first, total))
    begin = start[first]
    whole = mix((prefix[begin + count - 1 + length] - prefix[begin]) * scale[begin] + count.astype(np.uint64))
    return row[first], begin - piece.offsets[row[first]], count, leads[anchor[first]], whole


def _runs(texts: DataFrame, lead: int) -> DataFrame:
    """The anchor runs of texts (doc_id, version, begin, text), with starts counted from the document's begin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = batch.column("begin").to_numpy()
            for piece in pieces(batch.column("text")):
                row, start, count, key, whole = anchor_runs(piece, lead)
                at = pa.array(row + piece.first_row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(at),
                        batch.column("version").take(at),
                        pa.array(key.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                        pa.array(start + begin[row + piece.first_row]),
                        pa.array(count.astype(np.int32)),
                    ],
                    ["doc_id", "version", "key", "whole", "start", "n"],
                )

    return texts.select("doc_id", "version", "begin", "text").mapInArrow(run, _RUNS)


def _compare_neighbours(runs: DataFrame, store) -> DataFrame:
    """Sort runs over the cluster and add `repeated` (an equal one exists) and `unsettled` (one with the
    same leading bytes goes on differently). Runs to which neither applies are left out."""
    ranges = runs.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row seen waits for its successor; `before` says how it compares with its predecessor.
        waiting, before, first = None, (False, False), True
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks().to_batches()[0]
            key, whole = rows.column("key").to_numpy(), rows.column("whole").to_numpy()
            equal = (key[1:] == key[:-1]) & (whole[1:] == whole[:-1])
            other = (key[1:] == key[:-1]) & ~equal
            repeated = np.append(before[0], equal)
            unsettled = np.append(before[1], other)
            before = (bool(repeated[-1]), bool(unsettled[-1]))
            repeated[:-1] |= equal
            unsettled[:-1] |= other
            edge = np.zeros(len(key), bool)
            edge[0] = first
            if len(key) > 1:
                yield from chosen(rows.slice(0, len(key) - 1), repeated[:-1], unsettled[:-1], edge[:-1])
                first = False
            waiting = rows.slice(len(key) - 1)
        if waiting is not None:
            yield from chosen(waiting, *(np.array([x]) for x in (*before, True)))

    def chosen(rows, repeated, unsettled, edge) -> Iterator[pa.RecordBatch]:
        keep = pa.array(np.flatnonzero(repeated | unsettled | edge))
        flags = [pa.array(x).take(keep) for x in (repeated, unsettled, edge)]
        yield pa.RecordBatch.from_arrays([*rows.take(keep).columns, *flags], [*rows.schema.names, "repeated", "unsettled", "edge"])

    marked = store(ranges.mapInArrow(run, f"{_RUNS}, repeated boolean, unsettled boolean, edge boolean"))
    # Two rows for each range at most: its first and last one still have to be compared with the next range's.
    beside = W.orderBy(*ORDER)
    equal, other = F.lit(False), F.lit(False)
    for near in (F.lag, F.lead):
        same = F.coalesce(near("key").over(beside) == F.col("key"), F.lit(False))
        both = same & F.coalesce(near("whole").over(beside) == F.col("whole"), F.lit(False))
        equal, other = equal | both, other | (same & ~both)
    edges = marked.filter("edge").withColumns({"repeated": F.col("repeated") | equal, "unsettled": F.col("unsettled") | other})
    return marked.filter("not edge").union(edges).filter("repeated or unsettled")


def _cut_out(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The parts of texts that hold the strings of the given runs; parts that overlap in strings become one."""
    asked = runs.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("runs"))
    joined = texts.join(asked, ["doc_id", "version"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                last = row["begin"] + len(row["text"]) - LENGTH
                parts: list[list[int]] = []
                for r in row["runs"]:
                    start, end = r["start"], r["start"] + r["n"]
                    if start < row["begin"] or end - 1 > last:
                        continue
                    if parts and start <= parts[-1][1]:
                        parts[-1][1] = max(parts[-1][1], end)
                    else:
                        parts.append([start, end])
                for start, end in parts:
                    text = row["text"][start - row["begin"] : end - 1 + LENGTH - row["begin"]]
                    out.append({"doc_id": row["doc_id"], "version": row["version"], "begin": start, "text": text})
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    kinds = pa.schema([("doc_id", pa.int64()), ("version", pa.int32()), ("begin", pa.int64()), ("text", pa.binary())])
    return joined.mapInArrow(run, "doc_id long, version int, begin long, text binary")


def repeated_runs(texts: DataFrame, store) -> DataFrame:
    """All strings of LENGTH bytes that occur more than once, as runs of starts: doc_id, version, start, n."""
    found = None
    for lead in (LENGTH // 2, LENGTH - 16, LENGTH):
        marked = _compare_neighbours(store(_runs(texts, lead)), store)
        repeated = marked.filter("repeated").select("doc_id", "version", "start", "n")
        found = repeated if found is None else found.union(repeated)
        if lead < LENGTH:
            texts = store(_cut_out(texts, marked.filter("unsettled")))
    return found


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Texts (doc_id, text) as UTF-8 bytes without those covered by a repeated string of LENGTH bytes.

    Returns doc_id, kept (the bytes that stay), n_bytes, n_removed and n_spans. A null text is
    empty. Strings don't cross documents. Rows that repeat an id are documents of their own, and
    all of them lose what they share. Rows without an id stay whole and count for no other.
    """
    folder, made = new_run_dir(documents.sparkSession, "repeated-bytes"), iter(range(1000))
    store = lambda frame: write_and_reload(frame, os.path.join(folder, f"{next(made):03d}"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select(F.col("doc_id").cast("long"), F.hash(text).alias("version"), F.lit(0).cast("long").alias("begin"), text.alias("text"))
    runs = repeated_runs(texts.filter("doc_id is not null"), store)
    runs = runs.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("runs"))
    joined = texts.join(runs, ["doc_id", "version"], "left").select("doc_id", "text", "runs.start", "runs.n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for value, starts, sizes in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                data, spans = value.as_py(), 0
                size = len(data)
                if starts.is_valid:
                    begin, n = starts.values.to_numpy(), sizes.values.to_numpy()
                    end = np.maximum.accumulate(begin + n - 1 + LENGTH)
                    first = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
                    last = np.append(first[1:], len(begin)) - 1
                    cuts = [0, *np.column_stack([begin[first], end[last]]).ravel().tolist(), size]
                    data, spans = b"".join(data[cuts[i] : cuts[i + 1]] for i in range(0, len(cuts), 2)), len(first)
                kept.append(data)
                counts.append((size, size - len(data), spans))
            columns = [pa.array([c[i] for c in counts], pa.int64()) for i in range(3)]
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses, and a digest of what it keeps."""
    cleaned = remove_repeated_bytes(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
