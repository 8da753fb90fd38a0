"""Score texts by a probabilistic suffix tree: a language model with contexts of variable length.

The tree's root knows how often each token occurs. A context of one or more words becomes a
state only if some token follows it far more often than the shorter context predicts, by a
divergence test. A token is scored by the longest context before it that is a state. Each
state keeps part of its probability for the next shorter context, so nothing has probability 0.

Because of that, the log-probability of a text is a plain sum over its word sequences, up to one
word longer than the longest context: a token adds its own weight, and a longer sequence what it
changes. Sequences with a fixed share of all tokens are looked up in each task, all others are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import find_words, mix, pieces
from clickwise.workspace import new_run_dir, write_and_reload

MIN_COUNT = 10
"""A context and what follows it must have been seen together so often, however much the model reads."""

MIN_GAIN = 12.0
"""A token needs a state of its own if that makes its occurrences more likely by this much (log-likelihood)."""

DISCOUNT = 0.75
CONTEXT_WORDS = 2
"""Words in the longest contexts. Each further word costs two more passes over the texts."""

LOOKED_UP = 4_000_000
"""A sequence that makes up at least one in so many tokens is looked up in each task, the others are joined.

No more than this number of sequences of one length can be so frequent, however much the model reads.
With contexts of two words, a task thus never holds more than 300 MB of them.
"""

FILTER_BITS = 27
"""Size of the bit filters (as a power of two) that keep most sequences without a weight out of shuffles."""

_END = np.uint64(0xE2D0F7E8D0C5A3B1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _sequences(piece, longest: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Tokens and their rows, and for each length the keys of all sequences and where they end."""
    words = find_words(piece)
    count = np.diff(words.first)
    at = words.first[1:] + np.arange(piece.rows)
    tokens = np.full(len(words.hash) + piece.rows, _END)
    inner = np.ones(len(tokens), bool)
    inner[at] = False
    tokens[inner] = words.hash
    row = np.repeat(np.arange(piece.rows), count + 1)
    keys, ends = [tokens], [np.arange(len(tokens))]
    for length in range(2, longest + 1):
        last = np.flatnonzero(row[length - 1 :] == row[: len(row) - length + 1]) + length - 1 if len(row) >= length else np.zeros(0, np.int64)
        made = tokens[last - length + 1]
        for back in range(length - 2, -1, -1):
            made = mix(made * _STEP + tokens[last - back] + np.uint64(length))
        keys.append(made)
        ends.append(last)
    return tokens, row, keys, ends


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _bit_filter(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets all keys of the one column pass, and few others."""
    place = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - FILTER_BITS)
    slots = keys.select(F.shiftright(place, 6).alias("slot"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
    found = slots.groupBy("slot").agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _count(documents: DataFrame, length: int, admitted: np.ndarray | None = None, narrowed: np.ndarray | None = None) -> DataFrame:
    """How often sequences of one length occur: key, context, shorter, n.

    `context` is the sequence without its last token, `shorter` the one without its first. Both
    must pass the filter `admitted`, and the key `narrowed`, where these are given.
    """
    shared = documents.sparkSession.sparkContext.broadcast((admitted, narrowed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        admit, narrow = shared.value
        for batch in batches:
            parts = []
            for piece in pieces(batch.column("text")):
                _, row, keys, ends = _sequences(piece, length)
                if length == 1:
                    parts.append(keys[0][None])
                    continue
                last = ends[-1]
                # Sequences one shorter that end at a given token; END ends no context.
                before = np.zeros(len(row), np.uint64)
                before[ends[-2]] = keys[-2]
                rows = np.stack([keys[-1], before[last - 1], before[last]])
                rows = rows[:, _passes(admit, rows[1]) & _passes(admit, rows[2])]
                parts.append(rows if narrow is None else rows[:, _passes(narrow, rows[0])])
            rows = np.concatenate(parts, axis=1) if parts else np.zeros((1, 0), np.uint64)
            key, first, n = np.unique(rows[0], return_index=True, return_counts=True)
            one, other = (rows[1][first], rows[2][first]) if len(rows) > 1 else (key, key)
            yield pa.record_batch([pa.array(x.astype(np.uint64).view(np.int64)) for x in (key, one, other, n)], names=["key", "context", "shorter", "n"])

    return documents.select("text").mapInArrow(run, "key long, context long, shorter long, n long")


def _often(documents: DataFrame, length: int, admitted: np.ndarray) -> DataFrame:
    """Sequences seen at least MIN_COUNT times. A first count by filter position leaves out most rare ones."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    slots = _count(documents, length, admitted).groupBy(place.alias("place")).agg(F.sum("n").alias("n"))
    slots = slots.filter(F.col("n") >= MIN_COUNT).select(F.shiftleft("place", 64 - FILTER_BITS))
    counted = _count(documents, length, admitted, _bit_filter(slots)).groupBy("key", "context", "shorter")
    return counted.agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _add_states(grams: DataFrame, contexts: DataFrame, shorter: DataFrame, store) -> tuple[DataFrame, DataFrame]:
    """Divergence test and smoothing for sequences of one length.

    `contexts` has key and n of the contexts, `shorter` the log10 probability p of each last
    token after the next shorter context. Returns the sequences with their p and change, and the
    contexts that are states with the log10 of what they leave to shorter ones.
    """
    rows = grams.join(contexts.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
    rows = store(rows.join(shorter.select(F.col("key").alias("shorter"), F.col("p").alias("parent")), "shorter"))
    gain = F.col("n") * (F.log(F.col("n") / F.col("total")) - F.col("parent") * float(np.log(10)))
    rows = rows.withColumn("own", F.when(gain >= MIN_GAIN, (F.col("n") - DISCOUNT) / F.col("total")))
    states = store(rows.groupBy("context").agg(F.log10(1 - F.sum("own")).alias("rest")).filter("rest is not null"))
    rows = rows.join(states, "context", "left").fillna(0.0, ["own", "rest"])
    p = F.log10(F.col("own") + F.pow(F.lit(10.0), F.col("rest") + F.col("parent")))
    rows = rows.withColumn("p", p).withColumn("change", F.col("p") - F.col("rest") - F.col("parent"))
    return store(rows.select("key", "n", "p", F.when(F.col("own") > 0, F.col("change")).alias("change"))), states


def train(documents: DataFrame, context_words: int = CONTEXT_WORDS) -> tuple[DataFrame, int, int]:
    """Learn from the texts; returns weights (key, n, word, base, weight), the tokens read, and how many differ."""
    folder, made = new_run_dir(documents.sparkSession, "suffix-tree"), iter(range(1000))
    store = lambda frame: write_and_reload(frame, os.path.join(folder, f"{next(made):03d}"))
    words = store(_count(documents, 1).groupBy("key").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    root = words.withColumn("p", F.log10((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))))

    none = F.lit(0.0)
    weights = root.select("key", "n", F.lit(True).alias("word"), F.col("p").alias("base"), F.col("p").alias("weight"))
    as_context = documents.sparkSession.createDataFrame([], "key long, rest double")
    rows = root.filter(F.col("n") >= MIN_COUNT)
    for length in range(2, context_words + 2):
        grams = store(_often(documents, length, _bit_filter(rows.select("key"))))
        rows, states = _add_states(grams, rows, rows, store)
        weights = weights.union(rows.select("key", "n", F.lit(False), none, F.coalesce("change", none)))
        as_context = as_context.union(states.select("context", "rest"))
    weights = weights.join(as_context, "key", "left").withColumn("weight", F.col("weight") + F.coalesce("rest", none))
    return store(weights.filter("word or weight != 0").drop("rest")), int(total), int(distinct)


def score(documents: DataFrame, weights: DataFrame, total: int, distinct: int, context_words: int = CONTEXT_WORDS) -> DataFrame:
    """Log10 probabilities of texts: doc_id, n_tokens, n_known, base_score (by the root alone), score.

    `context_words` is that of the training; a smaller number leaves longer contexts out.
    A null text is empty, and an empty text is its end alone. Rows that repeat an id are scored separately.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "scores")
    frequent = F.col("n") * LOOKED_UP >= total
    head = weights.filter(frequent).select("key", "base", "weight").toArrow()
    keys = head.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    table = [keys[order], *(head.column(c).to_numpy()[order] for c in ("base", "weight"))]
    tail = weights.filter(~frequent)
    unknown = float(np.log10(0.5 / (total + 0.5 * (distinct + 1))))
    longer = _bit_filter(weights.filter("not word").select("key"))
    shared = spark.sparkContext.broadcast((table, _bit_filter(tail.select("key")), longer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, base, weight), rare, listed = shared.value
        for batch in batches:
            for piece in pieces(batch.column("text")):
                tokens, row, keys, ends = _sequences(piece, context_words + 1)
                sums, missing = np.zeros((3, piece.rows)), []
                for length in range(context_words + 1):
                    key, at = keys[length], row[ends[length]]
                    if length:
                        chosen = _passes(listed, key)
                        key, at = key[chosen], at[chosen]
                    place = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
                    found = known[place] == key if len(known) else np.zeros(len(key), bool)
                    sums[1] += np.bincount(at[found], base[place[found]], piece.rows)
                    sums[2] += np.bincount(at[found], weight[place[found]], piece.rows)
                    joined = ~found & _passes(rare, key)
                    missing.append((at[joined], key[joined]))
                    if length == 0:
                        sums[0] += np.bincount(at[found], minlength=piece.rows)
                        new = np.bincount(at[~found & ~joined], minlength=piece.rows) * unknown
                        sums[1:] += new
                lists = []
                for at, key in (missing[0], tuple(np.concatenate(x) for x in zip(*missing[1:], strict=True))):
                    order = np.argsort(at, kind="stable")
                    first = np.searchsorted(at[order], np.arange(piece.rows + 1)).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(first), pa.array(key[order].view(np.int64))))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[piece.first_row : piece.first_row + piece.rows],
                        "n_tokens": pa.array(np.bincount(row, minlength=piece.rows), pa.int64()),
                        "n_known": pa.array(sums[0].astype(np.int64)),
                        "base_score": pa.array(sums[1]),
                        "score": pa.array(sums[2]),
                        "rare_words": lists[0],
                        "rare_sequences": lists[1],
                    }
                )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare_words array<long>, rare_sequences array<long>"
    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    rows = write_and_reload(rows.withColumn("row", F.monotonically_increasing_id()), os.path.join(folder, "frequent"))
    asked = rows.select("row", F.explode("rare_words").alias("key"), F.lit(True).alias("is_word")).union(
        rows.select("row", F.explode("rare_sequences"), F.lit(False))
    )
    tail = tail.withColumn("is_word", F.col("word")).drop("n")
    missed = F.when(F.col("is_word"), unknown).otherwise(0.0)
    more = asked.join(tail, ["key", "is_word"], "left").groupBy("row").agg(
        F.sum(F.col("word").cast("int") * F.col("is_word").cast("int")).alias("more_known"),
        F.sum(F.coalesce("base", missed)).alias("more_base"),
        F.sum(F.coalesce("weight", missed)).alias("more_score"),
    )
    plus = lambda one, other: (F.col(one) + F.coalesce(other, F.lit(0))).alias(one)
    return rows.join(more, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), plus("base_score", "more_base"), plus("score", "more_score")
    )


def text_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents by a model that has not read the held-out fifth of them."""
    documents = spark.read.parquet(os.path.join(base_dir, "documents.parquet")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    weights, total, distinct = train(documents.filter(~held_out))
    return score(documents, weights, total, distinct).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
