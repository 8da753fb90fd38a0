"""Document quality learned from preferences: a Bradley-Terry ranking over text features.

Every document gets a strength, a weighted sum of its features. The weights make it likely
that a good document beats a bad one, by logistic loss on the difference of their features.
A cut at a quantile of the strengths then turns the ranking into a decision.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import Piece, find_words, map_batches, pieces, shingle_hashes, unused_name

LABELLED_ROWS = 40_000
"""At most so many labelled documents are used to fit the weights; scoring covers every document."""

PAIRS_PER_ROW = 4
CUT_SCORE = 0.3
"""Score of a document whose strength lies exactly at the cut."""

_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[48:58] = 2
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 3
_KINDS[[ord(c) for c in "!#$%&*|<>{}[]=+@^~_\\/`"]] = 4
_KINDS[10] = 5


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, weights, and the strength at the cut with the slope of the score around it."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def score(self, features: np.ndarray) -> np.ndarray:
        strength = (features - self.mean) / self.scale @ self.weights
        odds = self.slope * (strength - self.cut) + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def text_features(piece: Piece) -> np.ndarray:
    """One row of features for each text: repetition, symbols, capitals, line and word shape."""
    rows, size = piece.rows, np.diff(piece.offsets)
    byte_row = np.repeat(np.arange(rows), size)
    kinds = np.bincount(byte_row * 6 + _KINDS[piece.data], minlength=rows * 6).reshape(rows, 6)
    capitals, digits, marks, symbols, lines = (kinds[:, k] / np.maximum(size, 1) for k in range(1, 6))

    words = find_words(piece)
    count = np.diff(words.first)
    many = np.maximum(count, 1)

    def distinct(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, row))
        h, r = hashes[order], row[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
        return np.bincount(r[new], minlength=rows)

    share = lambda flag, row=words.row: np.bincount(row[flag], minlength=rows) / many
    pairs, pair_row = shingle_hashes(words, 2)
    repeated = np.zeros(len(words.hash), bool)
    repeated[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    length = words.end - words.start
    last = _KINDS[piece.data[words.end - 1]] if len(words.end) else np.zeros(0, np.int64)
    first = _KINDS[piece.data[words.start]] if len(words.start) else np.zeros(0, np.int64)
    pair_count = np.maximum(np.bincount(pair_row, minlength=rows), 1)
    log_count = np.log1p(count)
    word_variety = distinct(words.hash, words.row) / many
    pair_variety = np.where(count > 1, distinct(pairs, pair_row) / pair_count, 1.0)
    columns = [
        log_count,
        np.log1p(count) ** 2,
        np.bincount(words.row, length, minlength=rows) / many,
        word_variety,
        word_variety * log_count,
        pair_variety,
        pair_variety**2,
        share(repeated),
        np.sqrt(share(repeated)),
        share(last == 4),
        np.sqrt(share(last == 4)),
        share((first == 4) & (length == 1)),
        np.sqrt(share((first == 4) & (length == 1))),
        share((first == 1) & (last == 1)),
        np.sqrt(capitals),
        capitals,
        digits,
        marks,
        symbols,
        np.sqrt(symbols),
        lines,
        (count == 0).astype(float),
    ]
    return np.column_stack(columns).astype(np.float64)


def fit(features: np.ndarray, labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Learn the weights from pairs of one good and one bad document.

    The cut is the quantile of the strengths that leaves as many documents below it as the
    labels call bad. Without both kinds of label all weights are 0 and every document passes.
    """
    width = features.shape[1]
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if len(good) == 0 or len(bad) == 0:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -1.0, 1.0)
    mean, scale = features.mean(0), features.std(0)
    scale[scale == 0] = 1
    scaled = (features - mean) / scale
    rng = np.random.default_rng(seed)
    pairs = PAIRS_PER_ROW * len(labels)
    difference = scaled[rng.choice(good, pairs)] - scaled[rng.choice(bad, pairs)]
    weights, ridge = np.zeros(width), np.eye(width) * 1e-3 * pairs
    for _ in range(30):
        lose = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        gradient = difference.T @ lose - ridge @ weights
        curvature = (difference * (lose * (1 - lose))[:, None]).T @ difference + ridge
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    strength = scaled @ weights
    return QualityModel(mean, scale, weights, float(np.quantile(strength, len(bad) / len(labels))), 1.0)


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit on the labelled documents (doc_id, text; doc_id, quality), `rows` of them at most.

    Which rows are used depends on a hash of their id only. Labels other than 0 and 1 don't count.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for piece in pieces(batch.column("text")):
                made = text_features(piece)
                yield pa.record_batch(
                    {"features": pa.array(list(made)), "quality": batch.column("quality")[row : row + len(made)]}
                )
                row += len(made)

    found = sample.mapInArrow(measure, "features array<double>, quality int").toPandas()
    width = text_features(Piece(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]
    features = np.array(found["features"].tolist(), np.float64).reshape(len(found), width)
    return fit(features, found["quality"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """Add a column `quality_score` (0 to 1, higher is better) to each document; null texts score as empty ones.

    All columns are kept; one with the same name as the new column is replaced.
    """
    documents = documents.drop(column)
    schema = documents.select("*", F.lit(0.0).alias(column)).schema
    arrow_names = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [model.score(text_features(piece)) for piece in pieces(batch.column(text_at))]
            scores = pa.array(np.concatenate(made) if made else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], arrow_names)

    text_at = documents.columns.index("text")
    return map_batches(documents, score, schema)


def held_out(remainder: int) -> F.Column:
    """Whether a document is kept from training: a fifth of them by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder


def _tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    read = lambda name: spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    return read("documents"), read("labels")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model that has not seen the labels of the held-out fifth."""
    documents, labels = _tables(spark, base_dir)
    model = fit_quality_model(documents, labels.filter(~held_out(0)))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out(0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= CUT_SCORE).cast("int").alias("predicted"),
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents at or above the cut, with their columns unchanged."""
    model = fit_quality_model(documents, labels)
    score = unused_name("quality_score", documents.columns)
    scored = score_quality(documents, model, score)
    return scored.filter(F.col(score) >= CUT_SCORE).select(*[F.col(f"`{c}`") for c in documents.columns])
