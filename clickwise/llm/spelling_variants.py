"""Group spelling variants: words that differ by one letter, each led to the spelling that is far more frequent.

Every word gets an end mark, and all rotations of the marked word are sorted, as in a permuterm
index. A letter that is edited can always be turned to the end of a rotation, so words that
differ only there share all that comes before it: `rd$wo` begins a rotation of `word`, `wood$`
and of every other word with one letter between `wo` and `rd`, and is a whole rotation of `word`
without that letter. Each range of rotations with such a common beginning is scanned once. It
holds one word for each letter of the alphabet at most.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import Piece, hash_ranges, pieces
from clickwise.workspace import new_run_dir, write_and_reload

MIN_LETTERS = 7
"""Shorter words often differ by one letter without being variants of each other."""

MIN_COUNT = 2
DOMINANCE = 10
"""A neighbour so many times as frequent as a word is taken for its proper spelling."""

END = "$"
COUNTED_BYTES = 8 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LATIN_LEAD = 0xC3
"""First UTF-8 byte of U+00C0 to U+00FF."""


def letter_runs(piece: Piece, min_letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of a piece, and start and end of each run of letters (A to Z, U+00C0 to U+00FF)."""
    data = _LOWER[piece.data]
    lead = data == _LATIN_LEAD
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = _LETTER[data] | lead
    letter[2:-1] |= lead[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[piece.offsets] = True
    start = np.flatnonzero(letter[1:-1] & (~letter[:-2] | edge[:-1]))
    end = np.flatnonzero(letter[1:-1] & (~letter[2:] | edge[1:])) + 1
    leads = np.concatenate([[0], np.cumsum(lead)])
    chosen = end - start - (leads[end] - leads[start]) >= min_letters
    return data, start[chosen], end[chosen]


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of the texts and how often they occur: word, n. Only A to Z are lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text"), COUNTED_BYTES):
                data, start, end = letter_runs(piece, min_letters)
                _, at, count = np.unique(hash_ranges(data, start, end), return_index=True, return_counts=True)
                size = end[at] - start[at]
                offsets = np.concatenate([[0], np.cumsum(size)])
                place = np.arange(offsets[-1]) + np.repeat(start[at] - offsets[:-1], size)
                words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data[place]))
                yield pa.record_batch([words.cast(pa.string()), pa.array(count, pa.int64())], names=["word", "n"])

    counted = documents.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of the words with their end mark: shared, edited, n.

    Each rotation occurs as a whole (`edited` is empty) and, if it ends with a letter, also
    without it: `shared` is what it has in common with words that have another letter there.
    """
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    before = F.substring("word", F.lit(1), F.col("i"))
    after = lambda i: F.substring("word", i + 1, F.length("word"))
    whole = F.struct(F.concat(after(F.col("i")), F.lit(END), before).alias("shared"), F.lit("").alias("edited"))
    without = F.struct(
        F.concat(after(F.col("i") + 1), F.lit(END), before).alias("shared"),
        F.substring("word", F.col("i") + 1, F.lit(1)).alias("edited"),
    )
    kinds = F.when(F.col("i") < F.length("word"), F.array(whole, without)).otherwise(F.array(whole))
    return turned.select("n", F.inline(kinds)).select("shared", "edited", "n")


def scan_range(shared: str, members: list[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """The words of one range that have neighbours in it: word, number of neighbours, count and text of the best.

    A letter beside an equal one can be left out at either place with the same result. Such a
    pair counts only where the letter is the last of the equal ones.
    """
    after, before = shared.split(END)
    ranked = sorted((-n, before + letter + after, letter) for letter, n in members)
    plain = any(not letter for letter, _ in members)
    twin = plain and any(letter and letter == after[:1] for letter, _ in members)
    for _, word, letter in ranked:
        apart = after[:1] if not letter else "" if letter == after[:1] else None
        near = len(members) - 1 - (twin if not letter else plain and letter == after[:1])
        if near:
            less, best, _ = next(r for r in ranked if r[2] != letter and (apart is None or r[2] != apart))
            yield word, near, -less, best


def neighbours(words: DataFrame) -> DataFrame:
    """For each of the words (word, n) with a neighbour: word, n_near, best (its most frequent neighbour and that one's n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks().to_batches()[0]
            begin = starts(rows)
            # The last range may go on in the next batch.
            yield from scanned(rows.slice(0, begin[-1]), begin)
            waiting = rows.slice(begin[-1])
        if waiting is not None:
            yield from scanned(waiting, np.array([0, waiting.num_rows]))

    def starts(rows: pa.RecordBatch) -> np.ndarray:
        shared = rows.column("shared")
        changed = pc.not_equal(shared.slice(1), shared.slice(0, len(shared) - 1)).to_numpy(zero_copy_only=False)
        return np.flatnonzero(np.concatenate([[True], changed]))

    def scanned(rows: pa.RecordBatch, begin: np.ndarray) -> Iterator[pa.RecordBatch]:
        count = np.diff(begin)
        several = rows.filter(pa.array(np.repeat(count > 1, count)))
        shared, edited, n = (several.column(c).to_pylist() for c in ("shared", "edited", "n"))
        found, first = [], 0
        for size in count[count > 1].tolist():
            found += scan_range(shared[first], list(zip(edited[first : first + size], n[first : first + size], strict=True)))
            first += size
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*found, strict=True) if found else ([], [], [], [])
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "near", "n", "best"])

    ranges = rotations(words).repartition("shared").sortWithinPartitions("shared", "edited")
    partly = ranges.mapInArrow(run, "word string, near long, n long, best string")
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("best").alias("word")))
    return partly.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))


def follow_forms(forms: DataFrame, folder: str) -> DataFrame:
    """The last word that each word's forms lead to: word, root, of rows word, form.

    Each step doubles the distance. Counts grow tenfold from form to form, so a few steps are enough.
    """
    paths, step = write_and_reload(forms.toDF("word", "root"), os.path.join(folder, "paths-0")), 0
    while True:
        further = paths.toDF("root", "next")
        joined = paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step += 1
        joined = write_and_reload(joined, os.path.join(folder, f"paths-{step}"))
        paths = joined.select("word", "root")
        if joined.filter("moved").isEmpty():
            return paths


def group_spelling_variants(
    documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """The words of all texts (a `text` column) with their proper spellings.

    Returns word, form, root, n, n_near, form_n. `n_near` counts the other words that differ by
    one inserted, deleted or replaced letter. `form` is the most frequent of them (of equal ones
    the first in code-point order) if it is `dominance` times as frequent as the word, else null.
    `root` is the last word reached from form to form, or the word itself. Null and empty texts
    have no words.
    """
    folder = new_run_dir(documents.sparkSession, "spelling")
    words = write_and_reload(count_words(documents, min_letters, min_count), os.path.join(folder, "words"))
    proper = F.when(-F.col("best.less") >= dominance * F.col("n"), F.struct(F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n")))
    found = words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), proper.alias("proper")
    )
    found = write_and_reload(found.select("word", "n", "n_near", "proper.form", "proper.form_n"), os.path.join(folder, "forms"))
    roots = follow_forms(found.filter("form is not null").select("word", "form"), folder)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
