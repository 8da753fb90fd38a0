"""Remove lines that repeat across documents, also when a few characters differ.

Lines are compared by their normal form: lower case, digits as 0, punctuation and spacing left
out. Equal forms are one line. Others are candidates when they agree on one of several samples
of their words, and are confirmed by their edit distance in words. Of each group of linked lines
one occurrence stays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.buckets import different_bits, link_members
from clickwise.llm.text_arrays import Piece, Words, find_words, map_batches, mix, pieces, powers
from clickwise.workspace import new_run_dir, write_and_reload

MIN_WORDS = 5
"""Shorter lines are repeated only by lines of equal normal form: one other word makes them less than MIN_SIMILARITY alike."""

MIN_SIMILARITY = 0.8
"""Share of the longer line's words that an edit script must leave alone."""

SAMPLES, SAMPLE_WORDS = 20, 4
"""Each sample draws some words by their smallest hashes (MinHash). Lines that are just MIN_SIMILARITY
alike share two thirds of their different words, and then agree on one sample in at least nine of ten cases."""

MAX_DIFFERENT_BITS = 28
"""Candidates whose SimHashes differ in more bits are not worth an edit distance. Unrelated lines differ
in 32 of 64 bits on average, lines that are just MIN_SIMILARITY alike in 13."""

_SAMPLES = [f"samples{i}" for i in range(SAMPLES // 2)]
_COMPARED = ["simhash", "parity", "words"]
_SKETCH = [*_COMPARED, *_SAMPLES]
_FACTORS = mix(np.arange(1, SAMPLES * SAMPLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = np.array([0, 0, 0, 0, 1, 2], np.uint64)
"""By length in bytes: each step doubles a word's chance to be drawn, as short words say less about a line."""

_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[48:58] = 48
_NORMAL[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32


def split_lines(piece: Piece) -> tuple[Piece, np.ndarray]:
    """The lines of a piece in normal form, as rows of their own, and each row's first line."""
    breaks = np.flatnonzero(piece.data == 10) + 1
    row_of_break = np.searchsorted(piece.offsets, breaks - 1, "right") - 1
    count = np.bincount(row_of_break, minlength=piece.rows) + 1
    first = np.concatenate([[0], np.cumsum(count)])
    starts = np.empty(first[-1] + 1, np.int64)
    starts[-1] = len(piece.data)
    at_start = np.zeros(first[-1], bool)
    at_start[first[:-1]] = True
    starts[:-1][at_start] = piece.offsets[:-1]
    starts[:-1][~at_start] = breaks
    return Piece(0, _NORMAL[piece.data], starts), first


def line_keys(words: Words) -> np.ndarray:
    """A hash of each line's words in order; lines without words have key 0."""
    count = np.diff(words.first)
    if len(words.hash) == 0:
        return np.zeros(len(count), np.uint64)
    place = np.arange(len(words.hash)) - words.first[words.row]
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hash) * powers(int(count.max()))[place])])
    keys = mix(total[words.first[1:]] - total[words.first[:-1]] + count.astype(np.uint64))
    return np.where(count > 0, keys, np.uint64(0))


def word_samples(words: Words) -> np.ndarray:
    """A hash of 32 bits for each sample of each line, two to a number."""
    out = np.zeros((len(words.first) - 1, SAMPLES), np.uint32)
    filled = np.flatnonzero(np.diff(words.first))
    if len(filled) == 0:
        return out.view(np.uint64)
    starts = words.first[filled]
    shifts = _SHIFTS[np.minimum(words.end - words.start, len(_SHIFTS) - 1)]
    for i in range(SAMPLES):
        made = np.zeros(len(filled), np.uint64)
        for factor in _FACTORS[i * SAMPLE_WORDS : (i + 1) * SAMPLE_WORDS]:
            made = mix(made + np.minimum.reduceat((words.hash * factor) >> shifts, starts) + np.uint64(1))
        out[filled, i] = made >> np.uint64(32)
    return out.view(np.uint64)


def simhash(words: Words) -> np.ndarray:
    """The SimHash of each line: for each of 64 bits, whether most of its different words have it set.

    A word counts once however often the line has it. Otherwise the few most frequent words
    would decide most bits, and long lines with nothing else in common would look alike.
    """
    lines = len(words.first) - 1
    out = np.zeros(lines, np.uint64)
    if len(words.hash) == 0:
        return out
    # Line number above, leading bits of the hash below: one number to sort by, so equal words of a line meet.
    bits = np.uint64(lines.bit_length())
    keys = (words.row.astype(np.uint64) << (np.uint64(64) - bits)) | (words.hash >> bits)
    order = np.argsort(keys)
    keys = keys[order]
    order = order[np.concatenate([[True], keys[1:] != keys[:-1]])]
    row, hashes = words.row[order], words.hash[order]
    count = np.bincount(row, minlength=lines)
    place = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    # Eight counters share one number, so that one sum adds eight bits; 255 words at most fit a counter.
    lanes = np.uint64(0x0101010101010101)
    starts = np.flatnonzero(place % 255 == 0)
    first = place[starts] == 0
    filled, later = row[starts[first]], row[starts[~first]]
    half = (count[filled] // 2).astype(np.uint32)[:, None]
    counts = np.zeros((lines, 8), np.uint32)
    mixed = mix(hashes + np.uint64(1))
    for shift in range(8):
        sums = np.add.reduceat((mixed >> np.uint64(shift)) & lanes, starts).view(np.uint8).reshape(-1, 8)
        counts[filled] = sums[first]
        np.add.at(counts, later, sums[~first])
        most = (counts[filled] > half).view(np.uint8)
        out[filled] |= most.view(np.uint64).ravel() << np.uint64(shift)
    return out


def word_parity(words: Words) -> np.ndarray:
    """64 bits for each line, each set if an odd number of its words fall on it.

    An inserted or deleted word changes one bit and a replaced one two at most. So two lines
    whose bits differ in more places than that can't be a few edits apart.
    """
    out = np.zeros(len(words.first) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(words.first))
    if len(filled):
        bits = np.uint64(1) << (mix(words.hash + np.uint64(2)) & np.uint64(63))
        out[filled] = np.bitwise_xor.reduceat(bits, words.first[filled])
    return out


def _may_be_alike() -> Column:
    """Whether the lines x and y can still turn out to be MIN_SIMILARITY alike."""
    allowed = F.floor(F.greatest("x.words", "y.words") * (1 - MIN_SIMILARITY) + 1e-9)
    length = F.abs(F.col("x.words") - F.col("y.words")) <= allowed
    return length & (different_bits(["parity"]) <= 2 * allowed) & (different_bits(["simhash"]) <= MAX_DIFFERENT_BITS)


def _lines(documents: DataFrame, sketched: bool = True) -> DataFrame:
    """One row for each different line of a document: doc_id, line, and its sketch if asked for (null for short lines)."""
    sketches = _SKETCH if sketched else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for piece in pieces(batch.column("text")):
                lines, first = split_lines(piece)
                words = find_words(lines)
                keys, count = line_keys(words), np.diff(words.first)
                if sketched:
                    sketch = np.column_stack([simhash(words), word_parity(words), count.astype(np.uint64), word_samples(words)])
                row = np.repeat(np.arange(piece.rows), np.diff(first))
                order = np.lexsort((keys, row))
                new = np.ones(len(order), bool)
                new[1:] = (keys[order][1:] != keys[order][:-1]) | (row[order][1:] != row[order][:-1])
                chosen = order[new & (keys[order] != 0)]
                columns = {
                    "doc_id": pa.array(ids[piece.first_row + row[chosen]], pa.int64()),
                    "line": pa.array(keys[chosen].view(np.int64)),
                }
                short = count[chosen] < MIN_WORDS
                columns |= {c: pa.array(sketch[chosen, i].view(np.int64), mask=short) for i, c in enumerate(sketches)}
                yield pa.record_batch(columns)

    schema = ", ".join(f"{c} long" for c in ("doc_id", "line", *sketches))
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _bucket_members(rows: DataFrame) -> DataFrame:
    """Of rows (id, bucket), each pair once, those whose bucket holds several ids, with the smallest as `center`.

    All rows are shuffled once and pass by in order, so that even a very large bucket needs no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_bucket, center, told = None, 0, False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            bucket, ids = (batch.column(c).to_numpy() for c in ("bucket", "id"))
            new = np.append(bucket[0] != last_bucket, bucket[1:] != bucket[:-1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
            centers = np.where(first < 0, center, ids[first])
            other = ids != centers
            # The center itself is told with the first other id of its bucket.
            opens = other & (new | ~np.append(told, other[:-1]))
            columns = [np.concatenate([x[opens], y[other]]) for x, y in ((bucket, bucket), (centers, ids), (centers, centers))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "id", "center"])
            last_bucket, center, told = bucket[-1], centers[-1], bool(other[-1])

    ordered = rows.select("bucket", "id").repartition("bucket").sortWithinPartitions("bucket", "id")
    return ordered.mapInArrow(run, "bucket long, id long, center long")


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted lines (doc_id, lines) with a character for each word, so that edits count words: id, codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("lines").to_pylist()
            for piece in pieces(batch.column("text")):
                lines, first = split_lines(piece)
                words = find_words(lines)
                keys = line_keys(words).view(np.int64)
                codes = (words.hash % np.uint64(1 << 20)).astype("<u4") + 0x10000
                found = {}
                for row in range(piece.rows):
                    own = keys[first[row] : first[row + 1]]
                    for i in np.flatnonzero(np.isin(own, asked[piece.first_row + row])) + first[row]:
                        found[int(keys[i])] = codes[words.of(i)].tobytes().decode("utf-32-le")
                yield pa.record_batch({"id": pa.array(list(found), pa.int64()), "codes": pa.array(list(found.values()), pa.string())})

    return documents.join(wanted, "doc_id").select("text", "lines").mapInArrow(run, "id long, codes string")


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    one, other = texts.toDF("a", "of_a"), texts.toDF("b", "of_b")
    longer = F.greatest(F.length("of_a"), F.length("of_b"))
    allowed = F.floor(longer * (1 - MIN_SIMILARITY) + 1e-9)
    compared = pairs.join(one, "a").join(other, "b").filter(F.abs(F.length("of_a") - F.length("of_b")) <= allowed)
    return compared.filter(F.levenshtein("of_a", "of_b") <= allowed).select("a", "b")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that each document must give up because another one keeps them: doc_id, lines."""
    folder = new_run_dir(documents.sparkSession, "lines")
    store = lambda frame, name: write_and_reload(frame, os.path.join(folder, name))
    known = documents.filter("doc_id is not null")
    distinct = _lines(known).groupBy(F.col("line").alias("id")).agg(
        F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in _SKETCH]
    )
    distinct = store(distinct, "distinct")
    sample = lambda i: F.shiftrightunsigned(F.col(_SAMPLES[i // 2]), 32 * (i % 2)).bitwiseAND(F.lit(0xFFFFFFFF))
    keys = F.array(*[sample(i) + F.lit(i << 32) for i in range(SAMPLES)])
    members = store(_bucket_members(distinct.filter("simhash is not null").select("id", F.explode(keys).alias("bucket"))), "members")
    details = distinct.select("id", "keeper", *_COMPARED)
    details = store(details.join(members.select("id").distinct(), "id"), "details")
    wanted = details.groupBy(F.col("keeper").alias("doc_id")).agg(F.collect_set("id").alias("lines"))
    texts = store(_texts(documents.select("doc_id", "text"), wanted).dropDuplicates(["id"]), "texts")
    groups = link_members(members, details.select("id", *_COMPARED), _may_be_alike(), lambda pairs: _confirm(pairs, texts))

    linked = details.join(groups, details.id == groups.node).select("id", "keeper", "label")
    kept = linked.groupBy("label").agg(F.min(F.struct("keeper", "id")).alias("kept"), F.count(F.lit(1)).alias("lines"))
    fuzzy = linked.join(kept.filter("lines > 1"), "label").select("id", F.when(F.col("kept.id") == F.col("id"), F.col("keeper")).alias("keeps"))
    exact = distinct.filter("n > 1").join(fuzzy, "id", "left_anti").select("id", F.col("keeper").alias("keeps"))
    decided = store(exact.unionByName(fuzzy), "decided")
    # Reading the texts again costs less than keeping every line of every document.
    dropped = _lines(known, sketched=False).join(decided, F.col("line") == F.col("id")).filter("not doc_id <=> keeps")
    return dropped.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(documents: DataFrame, counts: tuple[str, str] = ("n_lines", "n_removed")) -> DataFrame:
    """Keep one occurrence of each group of similar lines over all documents (doc_id, text).

    The document with the smallest id keeps the line. If it has several similar ones, the one with
    the smallest hash stays, and of equal ones the first. All columns are kept;
    the `counts` of lines and of removed lines are added, or replaced if they exist. A null text stays null and a
    text without repeated lines stays as it is. Documents without an id, and rows that repeat an
    id, give up lines like others: rows with the same id count as one document.
    """
    documents = documents.drop(*counts)
    dropped = repeated_lines(documents).withColumnsRenamed({"doc_id": "_dropped_from", "lines": "_dropped"})
    joined = documents.join(dropped, documents.doc_id == F.col("_dropped_from"), "left").drop("_dropped_from")
    names = documents.columns
    schema = documents.select("*", *[F.lit(0).cast("long").alias(c) for c in counts]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_at = names.index("text")
        for batch in batches:
            asked, old = batch.column(len(names)).to_pylist(), batch.column(text_at)
            texts, totals, removed = old.to_pylist(), [], []
            for piece in pieces(old):
                lines, first = split_lines(piece)
                keys = line_keys(find_words(lines)).view(np.int64)
                for row in range(piece.rows):
                    own = keys[first[row] : first[row + 1]]
                    gone = np.isin(own, asked[piece.first_row + row] or [])
                    repeated = np.ones(len(own), bool)
                    repeated[np.unique(own, return_index=True)[1]] = False
                    gone |= repeated & (own != 0)
                    totals.append(len(own))
                    removed.append(int(gone.sum()))
                    if gone.any():
                        parts = texts[piece.first_row + row].split("\n")
                        texts[piece.first_row + row] = "\n".join(p for p, g in zip(parts, gone, strict=True) if not g)
            columns = list(batch.columns[: len(names)])
            columns[text_at] = pa.array(texts, old.type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], schema.names
            )

    return map_batches(joined, run, schema)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the lines that they keep: doc_id, n_lines, n_removed, text."""
    documents = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    return drop_repeated_lines(documents.select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")
