"""Count the tokens of documents under a unigram vocabulary without building the tokens.

A unigram tokenizer cuts a text into the pieces with the highest total score. For a count it
is enough to carry the best score and its number of pieces from character to character. An
Aho-Corasick automaton lists all pieces that end at each character in one pass over the text.

The pieces of a BPE model can serve as the vocabulary too, with its merge ranks as scores. The
counts are then those of a unigram tokenizer with these pieces, not those of the BPE model.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import Piece, find_words, hash_ranges, pieces

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
"""An unknown character scores this much less than the worst piece, as unigram tokenizers have it."""


def load_vocabulary(model_path: str) -> tuple[dict[str, float], bool]:
    """Ordinary pieces of a sentencepiece model file with their scores, and whether it has byte pieces for all else."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    vocabulary = {
        model.id_to_piece(i): model.get_score(i)
        for i in ids
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    }
    return vocabulary, any(model.is_byte(i) for i in ids)


def find_stretches(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where no token crosses: before spaces, and around each tab and line feed.

    Returns the bytes, with the space that a tokenizer puts before each text that isn't empty,
    and start, end and row of each stretch.
    """
    filled = np.diff(piece.offsets) > 0
    data = np.insert(piece.data, piece.offsets[:-1][filled], 32)
    offsets = piece.offsets + np.concatenate([[0], np.cumsum(filled)])
    if len(data) == 0:
        return data, *np.zeros((3, 0), np.int64)
    space, single = data == 32, (data == 9) | (data == 10)
    cut = space | single
    cut[1:] = (space[1:] & ~space[:-1]) | single[1:] | single[:-1]
    cut[offsets[:-1][filled]] = True
    start = np.flatnonzero(cut)
    return data, start, np.append(start[1:], len(data)), np.searchsorted(offsets, start, "right") - 1


class TokenCounter:
    """Number of pieces in the best cut of a text.

    The text is read from left to right. Of cuts with equal scores the one found first wins, and
    pieces are tried from the earliest start, so the longest last piece wins. A character that no
    piece of its own length covers may stand as unknown. With `byte_pieces` it is a token for each
    of its UTF-8 bytes; without, neighbouring unknown characters form one token together.
    """

    def __init__(self, vocabulary: dict[str, float], byte_pieces: bool = False):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.empty = not len(self.automaton)
        self.byte_pieces = byte_pieces

    def count(self, text: str) -> int:
        size = len(text)
        if self.empty:
            return len(text.encode()) if self.byte_pieces else int(size > 0)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, found in self.automaton.iter(text):
            ends[end].append(found)
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            top, single = None, False
            for length, score in sorted(ends[end - 1], reverse=True):
                total = best[end - length] + score
                single |= length == 1
                if top is None or total > top:
                    top, count[end], unknown[end] = total, count[end - length] + 1, False
            if not single:
                total = best[end - 1] + self.unknown
                if top is None or total > top:
                    more = len(text[end - 1].encode()) if self.byte_pieces else not unknown[end - 1]
                    top, count[end], unknown[end] = total, count[end - 1] + more, True
            best[end] = top
        return count[size]


def count_tokens(documents: DataFrame, vocabulary: dict[str, float], byte_pieces: bool = False) -> DataFrame:
    """Tokens of each document (doc_id, text): doc_id, n_words, n_tokens.

    White space counts as the tokenizer sees it: a space is a word-start mark, and each text has
    one before it. Null and empty texts have no tokens. No piece of the vocabulary may hold a tab, a
    line feed, or a mark after other text. So texts are counted in stretches between these, and a
    task counts each distinct stretch once and keeps the count.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = TokenCounter(shared.value, byte_pieces), {}
        for batch in batches:
            done = 0
            for piece in pieces(batch.column("text")):
                data, start, end, row = find_stretches(piece)
                distinct, at, inverse = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
                counts = np.zeros(len(distinct), np.int64)
                if len(known) > KEPT_STRETCHES:
                    known.clear()
                for i, (stretch, first) in enumerate(zip(distinct.tolist(), at.tolist(), strict=True)):
                    if (n := known.get(stretch)) is None:
                        text = data[start[first] : end[first]].tobytes().decode("utf-8", "replace")
                        n = known[stretch] = counter.count(text.replace(" ", SPACE))
                    counts[i] = n
                total = np.bincount(row, counts[inverse], minlength=piece.rows).astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[done : done + piece.rows],
                        "n_words": pa.array(np.diff(find_words(piece).first), pa.int64()),
                        "n_tokens": pa.array(total, pa.int64()),
                    }
                )
                done += piece.rows

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")


KEPT_STRETCHES = 2_000_000
"""Distinct stretches whose counts a task remembers before it starts afresh."""


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000 pieces in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    return count_tokens(documents, *load_vocabulary(path))
