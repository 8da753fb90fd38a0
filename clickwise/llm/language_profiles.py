"""Identify the language of texts by hyperdimensional profiles.

Every letter has a random vector of many thousand signs. An n-gram's vector binds those of its
letters, each permuted by its place, so that every n-gram gets a vector nearly at right angles to
all others. A text is the sum (bundle) of its n-grams' vectors, and a language is the sum of its
texts. A text gets the language whose vector lies at the smallest angle to its own.

Vectors follow from the letters' code points, so every task makes the same ones and no alphabet
has to be known before. Signs are bits, binding is XOR, and permuting is a rotation by words of 64 bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import Piece, mix, pieces

DIMENSIONS = 2048
GRAM_LETTERS = 3
"""Three at least, so that each n-gram has a letter in its middle that tells its text."""

UNKNOWN = "und"

ROWS_AT_ONCE = 256
GRAMS_AT_ONCE = 8192
"""Texts and distinct n-grams multiplied at a time, which bounds memory whatever the texts hold."""

_BREAK = 0
"""Stands for everything between two words."""


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or _BREAK if it is none."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 32
    characters = points.view("U1")
    lower = np.char.lower(characters).view(np.uint32)
    return np.where(np.char.isalpha(characters), lower, _BREAK).astype(np.uint32)


class GramVectors:
    """Bundles the n-grams of texts into vectors."""

    def __init__(self, dimensions: int = DIMENSIONS, letters: int = GRAM_LETTERS):
        self.dimensions, self.letters = dimensions, letters
        self.table = _letter_table()
        self.words = np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def grams(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """All n-grams of a piece as numbers and their rows. Each text begins and ends with a break."""
        points = np.frombuffer(piece.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])[piece.offsets]
        begins = np.minimum(begins, len(points))
        letters = np.insert(self.table[points], begins, _BREAK)
        row = np.repeat(np.arange(piece.rows + 1), np.append(np.diff(begins), 0) + 1)
        # One break is enough between words, and the break at a row's end belongs to the next row.
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != _BREAK) | (letters[:-1] != _BREAK)
        letters, row = letters[keep], row[keep]
        count = len(letters) - self.letters + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        made = np.zeros(count, np.uint64)
        for k in range(self.letters):
            made = (made << np.uint64(21)) | letters[k : k + count]
        # What lies between the first and the last letter must be one word of one text.
        inside = np.ones(count, bool)
        for k in range(1, self.letters - 1):
            inside &= letters[k : k + count] != _BREAK
        return made[inside], row[1 : 1 + count][inside]

    def vectors(self, grams: np.ndarray) -> np.ndarray:
        """One row of signs for each n-gram."""
        bits = np.zeros((len(grams), len(self.words)), np.uint64)
        for k in range(self.letters):
            letter = (grams >> np.uint64(21 * (self.letters - 1 - k))) & np.uint64(0x1FFFFF)
            bits ^= np.roll(mix(letter[:, None] * np.uint64(0xC2B2AE3D27D4EB4F) + self.words), self.letters - 1 - k, axis=1)
        signs = np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)
        signs *= 2
        signs -= 1
        return signs

    def bundle(self, grams: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """The sum of the n-gram vectors of each row."""
        out = np.zeros((rows, self.dimensions), np.float32)
        order = np.argsort(grams, kind="stable")
        grams, row = grams[order], row[order]
        new = np.ones(len(grams), bool)
        new[1:] = grams[1:] != grams[:-1]
        begin = np.append(np.flatnonzero(new), len(grams))
        for first in range(0, len(begin) - 1, GRAMS_AT_ONCE):
            chosen = begin[first : first + GRAMS_AT_ONCE + 1]
            size = len(chosen) - 1
            kind = np.repeat(np.arange(size), np.diff(chosen))
            counts = np.bincount(row[chosen[0] : chosen[-1]] * size + kind, minlength=rows * size)
            out += counts.reshape(rows, size).astype(np.float32) @ self.vectors(grams[chosen[:-1]])
        return out

    def texts(self, piece: Piece) -> Iterator[tuple[int, np.ndarray]]:
        """Vectors of the texts of a piece, some rows at a time, with the number of the first; zero without letters."""
        grams, row = self.grams(piece)
        for first in range(0, piece.rows, ROWS_AT_ONCE):
            rows = min(ROWS_AT_ONCE, piece.rows - first)
            lo, hi = np.searchsorted(row, [first, first + rows])
            yield first, self.bundle(grams[lo:hi], row[lo:hi] - first, rows)


def learn_languages(documents: DataFrame) -> DataFrame:
    """The vector of each language (lang, vector) in documents (text, lang).

    Every text counts, by the number of its n-grams. Rows without text or language teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker, sums = GramVectors(), {}
        for batch in batches:
            codes = batch.column("lang").dictionary_encode()
            names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            for piece in pieces(batch.column("text")):
                grams, row = maker.grams(piece)
                made = maker.bundle(grams, code[piece.first_row + row], len(names))
                for name, vector in zip(names, made, strict=True):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        vectors = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
        yield pa.record_batch([pa.array(list(sums), pa.string()), vectors], names=["lang", "vector"])

    labelled = documents.filter("text is not null and lang is not null").select("text", "lang")
    partly = labelled.mapInArrow(run, "lang string, vector array<double>").withColumn("task", F.spark_partition_id() % 64)
    partly = partly.groupBy("lang", "task").agg(Summarizer.sum(array_to_vector("vector")).alias("vector"))
    summed = partly.groupBy("lang").agg(Summarizer.sum(F.col("vector")).alias("vector"))
    return summed.select("lang", vector_to_array("vector").alias("vector"))


def predict_languages(documents: DataFrame, languages: DataFrame) -> DataFrame:
    """Add `lang_pred` and `score` to documents with a `text` column; existing columns of these names are replaced.

    `languages` comes from learn_languages and has one row for each language. `score` is the
    cosine between the text's and the language's vectors, 0 at least. Of equally near languages
    the first by name is taken. Texts that are null or hold no letter, and all texts if no
    language was learned, get UNKNOWN and 0.
    """
    known = sorted((row.lang, row.vector) for row in languages.collect())
    names = [name for name, _ in known]
    profiles = np.array([vector for _, vector in known]).reshape(len(names), DIMENSIONS)
    profiles = (profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    documents = documents.drop("lang_pred", "score")
    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    text_at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = GramVectors()
        for batch in batches:
            found, scores = np.full(batch.num_rows, len(names)), np.zeros(batch.num_rows)
            for piece in pieces(batch.column(text_at)) if names else ():
                for first, vectors in maker.texts(piece):
                    rows = slice(piece.first_row + first, piece.first_row + first + len(vectors))
                    size = np.linalg.norm(vectors, axis=1)
                    cosines = vectors @ profiles.T / np.maximum(size, 1e-12)[:, None]
                    found[rows] = np.where(size > 0, cosines.argmax(axis=1), len(names))
                    scores[rows] = np.where(size > 0, np.clip(cosines.max(axis=1), 0, 1), 0)
            predicted = pa.array([*names, UNKNOWN], pa.string()).take(pa.array(found))
            yield pa.RecordBatch.from_arrays([*batch.columns, predicted, pa.array(scores)], schema.names)

    return documents.mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = learn_languages(documents.filter(~held_out))
    predicted = predict_languages(documents.select("doc_id", "text"), languages)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
