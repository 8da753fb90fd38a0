"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

Documents whose MinHash samples agree on a whole band are candidates. Their samples are also
folded into a bitmap of parities: the number of bits in which two bitmaps differ tells how
many samples differ, precisely where similarities are high (Mitzenmacher, Pagh and Pham,
"Efficient Estimation for High Similarities using Odd Sketches", WWW 2014). Candidates that
look similar by it are confirmed on their exact sets.

Equal sets are treated as one, and pairs within a group are never all listed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.buckets import different_bits, link_members, shared_buckets
from clickwise.llm.text_arrays import Piece, find_words, mix, pieces, shingle_hashes
from clickwise.workspace import new_run_dir, write_and_reload

MIN_SIMILARITY = 80
"""Percent of the union of two shingle sets that their intersection must reach."""

BANDS, BAND_ROWS = 28, 5
"""A pair at the limit shares no band with a probability of (1 - 0.8**5)**28, or 1 in 67,000."""

SKETCH_WORDS = 8
MAX_DIFFERENT_BITS = 100
"""Bits of 512 that may differ. A pair at the limit differs in 50 on average, so this is five standard deviations more."""

FULL_WORDS = 32
"""Size of the bitmap of a full set. Two such bitmaps never differ in more bits than the sets
differ in shingles, so a pair with too many different bits is no link for certain."""

_FULL = [f"full{i}" for i in range(FULL_WORDS)]
_PARITY = [f"parity{i}" for i in range(SKETCH_WORDS)]
_RNG = np.random.default_rng(20)
_XOR = _RNG.integers(0, 2**63, BANDS * BAND_ROWS, np.uint64)
_TIMES = _RNG.integers(0, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row (hash, row), sorted by row and hash.

    A row with fewer than `size` words has its whole word sequence as its only shingle.
    """
    words = find_words(piece)
    hashes, row = shingle_hashes(words, size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = [mix(np.cumsum(words.hash[words.of(r)] * np.uint64(3) + np.uint64(count[r]))[-1:])[0] for r in short]
        hashes, row = np.append(hashes, np.array(whole, np.uint64)), np.append(row, short)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def _sketch(documents: DataFrame, size: int) -> DataFrame:
    """Per document: size and fingerprint of its set, band keys, and the parity bitmap."""
    samples = BANDS * BAND_ROWS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                hashes, row = shingle_sets(piece, size)
                first = np.flatnonzero(np.diff(row, prepend=-1))
                filled = row[first]
                low = np.zeros((samples, piece.rows), np.uint64)
                if len(first):
                    for i in range(samples):
                        low[i, filled] = np.minimum.reduceat((hashes ^ _XOR[i]) * _TIMES[i], first)
                total = np.zeros(piece.rows, np.uint64)
                if len(first):
                    total[filled] = np.add.reduceat(mix(hashes), first)
                bands = np.zeros((BANDS, piece.rows), np.uint64)
                for i in range(samples):
                    bands[i // BAND_ROWS] = mix(bands[i // BAND_ROWS] + low[i] + np.uint64(i))
                bit = (mix(low + np.arange(samples, dtype=np.uint64)[:, None]) >> np.uint64(55)).astype(np.int64)
                width = 64 * SKETCH_WORDS
                bits = np.bincount((bit + np.arange(piece.rows) * width).ravel(), minlength=piece.rows * width) & 1
                parity = np.packbits(bits.astype(bool).reshape(piece.rows, -1), axis=1).view(np.int64)
                columns = {
                    "doc_id": batch.column("doc_id")[piece.first_row : piece.first_row + piece.rows],
                    "n_shingles": pa.array(np.bincount(row, minlength=piece.rows), pa.int64()),
                    "set_hash": pa.array(total.view(np.int64)),
                    "bands": pa.FixedSizeListArray.from_arrays(
                        pa.array(np.ascontiguousarray(bands.T).view(np.int64).ravel()), BANDS
                    ).cast(pa.list_(pa.int64())),
                }
                columns |= {name: pa.array(np.ascontiguousarray(parity[:, i])) for i, name in enumerate(_PARITY)}
                yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, set_hash long, bands array<long>, " + ", ".join(f"{p} long" for p in _PARITY)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _full_sets(documents: DataFrame, size: int) -> DataFrame:
    """The distinct shingles of each document, and the parity bitmap of all of them."""
    width = 64 * FULL_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                hashes, row = shingle_sets(piece, size)
                first = np.searchsorted(row, np.arange(piece.rows + 1)).astype(np.int32)
                bit = (hashes >> np.uint64(64 - 11)).astype(np.int64) + row * width
                bits = (np.bincount(bit, minlength=piece.rows * width) & 1).astype(bool)
                full = np.packbits(bits.reshape(piece.rows, -1), axis=1).view(np.int64)
                columns = {
                    "id": batch.column("doc_id")[piece.first_row : piece.first_row + piece.rows],
                    "shingles": pa.ListArray.from_arrays(pa.array(first), pa.array(hashes.view(np.int64))),
                }
                columns |= {name: pa.array(np.ascontiguousarray(full[:, i])) for i, name in enumerate(_FULL)}
                yield pa.record_batch(columns)

    schema = "id long, shingles array<long>, " + ", ".join(f"{name} long" for name in _FULL)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    compared = pairs.join(one, "a").join(other, "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"), F.size("of_a").alias("n"), F.size("of_b").alias("m")
    )
    return compared.filter(f"100 * shared >= {MIN_SIMILARITY} * (n + m - shared)").select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Group documents (doc_id, text) that are linked by similar sets of word shingles.

    Returns doc_id, n_shingles, component_id (the smallest id of the group) and kept (whether
    that is the document itself). A null text or one without words is linked with nothing. Rows
    that repeat an id are compared as one document, with one of their texts. Null ids are left out.
    """
    folder = new_run_dir(documents.sparkSession, "near-duplicates")
    store = lambda frame, name: write_and_reload(frame, os.path.join(folder, name))
    sketches = store(_sketch(documents.filter("doc_id is not null"), shingle_words), "sketches")

    same = ["n_shingles", "set_hash"]
    leaders = store(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "leaders")
    distinct = sketches.withColumnRenamed("doc_id", "id").join(leaders, ["id", *same])
    members = shared_buckets(distinct.select("id", F.explode("bands").alias("bucket")), folder)
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = _full_sets(documents.join(wanted, "doc_id", "left_semi"), shingle_words)
    sets = store(sets.join(distinct.select("id", "n_shingles", *_PARITY), "id").dropDuplicates(["id"]), "sets")

    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    alike = (different_bits(_PARITY) <= MAX_DIFFERENT_BITS) & (
        different_bits(_FULL) * (100 + MIN_SIMILARITY) <= total * (100 - MIN_SIMILARITY)
    )
    groups = link_members(members, sets.drop("shingles"), alike, lambda pairs: _confirm(pairs, sets))

    components = leaders.join(groups, leaders.id == groups.node, "left")
    components = store(components.select(*same, F.coalesce("label", "id").alias("component")), "components")
    found = sketches.select("doc_id", *same).join(components, same, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles, directly or through others."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(base_dir, "documents.parquet")), shingle_words=2)


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Documents without those that are near-duplicates of a document with a smaller id."""
    dropped = near_duplicate_groups(documents, shingle_words).filter("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
