"""Pack tokenised documents into training sequences of equal attention cost and without padding.

A document piece of n tokens costs n + n * n / ATTENTION_SCALE: a linear part for the dense
layers, a quadratic one for attention within the piece. Pieces go, longest first, to the
sequence with the lowest cost so far that still has room. What fits nowhere whole is cut to
fill the room that is left, and the last tokens go to sequences whose lengths are powers of two.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import Piece, hash_ranges, pieces

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
"""Special tokens of the tokenizer, which its rank file doesn't list."""

ATTENTION_SCALE = 4096
"""Piece length at which attention costs as much as the dense layers."""

GROUP_TOKENS = 4_000_000
"""Documents are packed together in groups of about so many tokens, which bounds a task's memory."""

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_WIDE_SPACE_LEADS = np.zeros(256, bool)
_WIDE_SPACE_LEADS[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


class DocumentEncoder:
    """Token ids of whole documents by the rank file of a byte-level tokenizer.

    The tokenizer never joins text across the start of white space, so each distinct stretch of
    white space and the text after it is encoded once and its ids are reused. Texts with white
    space beyond ASCII are encoded whole. A special token's name in a text becomes that token.
    """

    KEPT_TOKENS = 8_000_000
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokenizer = tiktoken.Encoding(
            "documents", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
        )
        self.id_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.id_bytes[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_ordinary(text), np.uint32)

    def _learn(self, place: np.ndarray, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new stretches. Those that start with white space and end without go in one call,
        since their ids can be told apart by the bytes that they stand for."""
        count = np.zeros(len(texts), np.int64)
        joined = np.array([t[0].isspace() and not t[-1].isspace() for t in texts])
        together = [t for t, j in zip(texts, joined, strict=True) if j]
        ids = self._encode("".join(together))
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum([len(t.encode()) for t in together])) + 1
        count[joined] = np.diff(ends, prepend=0)
        alone = [self._encode(texts[i]) for i in np.flatnonzero(~joined)]
        count[~joined] = [len(x) for x in alone]
        begin = np.zeros(len(texts), np.int64)
        for chosen, first in ((joined, len(self.ids)), (~joined, len(self.ids) + len(ids))):
            begin[chosen] = first + np.cumsum(count[chosen]) - count[chosen]
        self.ids = np.concatenate([self.ids, ids, *alone])
        self.known = np.insert(self.known, place, hashes)
        self.begin = np.insert(self.begin, place, begin)
        self.count = np.insert(self.count, place, count)

    def encode(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the rows of a piece, one row after the other, and the number of each row."""
        data, offsets = piece.data, piece.offsets
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(piece.rows, np.int64)
        space = _SPACES[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        cut[inner] = True
        cut[0] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        hashes = hash_ranges(data, start, end)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            if len(self.ids) > self.KEPT_TOKENS:
                self._forget()
                new[:], place[:] = True, 0
            texts = [data[start[i] : end[i]].tobytes().decode("utf-8", "replace") for i in at[new]]
            self._learn(place[new], distinct[new], texts)
            place = np.searchsorted(self.known, distinct)
        begin, count = self.begin[place][inverse], self.count[place][inverse]
        first = np.cumsum(count) - count
        ids = self.ids[np.arange(count.sum()) + np.repeat(begin - first, count)]
        row = np.searchsorted(offsets, start, "right") - 1
        sizes = np.bincount(row, count, minlength=piece.rows).astype(np.int64)
        return self._with_rare_parts(piece, ids, sizes)

    def _with_rare_parts(self, piece: Piece, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts again that hold wide spaces or special tokens."""
        leads = _WIDE_SPACE_LEADS[piece.data]
        leads[:-1] |= (piece.data[:-1] == ord("<")) & (piece.data[1:] == ord("|"))
        rows = np.unique(np.searchsorted(piece.offsets, np.flatnonzero(leads), "right") - 1)
        texts = {r: piece.data[piece.offsets[r] : piece.offsets[r + 1]].tobytes().decode("utf-8", "replace") for r in rows}
        texts = {r: t for r, t in texts.items() if any(c in t for c in (*_WIDE_SPACES, *SPECIAL_TOKENS))}
        if not texts:
            return ids, sizes
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for row, text in texts.items():
            parts[row] = np.array(self.tokenizer.encode(text, allowed_special="all"), np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)


@dataclass
class Placed:
    """A piece of a document in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def cost(length: int) -> float:
    return length + length * length / ATTENTION_SCALE


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[Placed]:
    """Place documents of the given token counts; each token lies in exactly one piece.

    Every sequence is full, except for some at the end whose lengths are distinct powers of two.
    """
    placed: list[Placed] = []
    sequences = 0
    rest: list[tuple[int, int, int]] = []
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            placed.append(Placed(document, start, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            rest.append((length % capacity, document, whole))
    total = sum(length for length, _, _ in rest)
    full = total // capacity
    rooms = [capacity] * full + [1 << bit for bit in range(capacity.bit_length(), -1, -1) if total % capacity >> bit & 1]
    filled, spent = np.zeros(full, np.int64), np.zeros(full)
    left = []
    for length, document, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        fits = np.flatnonzero(filled + length <= capacity)
        if len(fits):
            room = int(fits[spent[fits].argmin()])
            placed.append(Placed(document, start, length, sequences + room, int(filled[room])))
            filled[room] += length
            spent[room] += cost(length)
        else:
            left.append((length, document, start))
    used = filled.tolist() + [0] * (len(rooms) - full)
    room = 0
    for length, document, start in left:
        while length:
            while used[room] == rooms[room]:
                room += 1
            taken = min(length, rooms[room] - used[room])
            placed.append(Placed(document, start, taken, sequences + room, used[room]))
            used[room] += taken
            start, length = start + taken, length - taken
    return placed


def pack_documents(documents: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents (doc_id, text) into sequences; one row per piece, as in PIECE_SCHEMA.

    Each document is its token ids followed by END_TOKEN, so an empty or null text is one token.
    Repeated ids are packed as separate documents. Nothing is shuffled: documents that are read
    together are packed together, in groups of a bounded number of tokens.
    """

    def rows_of(ids: list, tokens: list[np.ndarray], group: int) -> pa.RecordBatch:
        made = pack([len(t) for t in tokens], capacity)
        crc = [zlib.crc32(tokens[p.document][p.start : p.start + p.length].astype("<u4").tobytes()) for p in made]
        columns = [
            [ids[p.document] for p in made],
            [p.start for p in made],
            [p.length for p in made],
            crc,
            [len(tokens[p.document]) for p in made],
            [group + p.sequence for p in made],
            [p.offset for p in made],
        ]
        names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = DocumentEncoder(ranks_path)
        group = TaskContext.get().partitionId() << 36
        ids, tokens, held = [], [], 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for piece in pieces(batch.column("text")):
                made, sizes = encoder.encode(piece)
                end = np.cumsum(sizes)
                for row in range(piece.rows):
                    own = made[end[row] - sizes[row] : end[row]]
                    ids.append(names[piece.first_row + row])
                    tokens.append(np.append(own, np.uint32(END_TOKEN)))
                held += len(made) + piece.rows
                if held >= GROUP_TOKENS:
                    yield rows_of(ids, tokens, group)
                    group += held
                    ids, tokens, held = [], [], 0
        if ids:
            yield rows_of(ids, tokens, group)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents by the byte-level tokenizer in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(os.path.join(base_dir, "documents.parquet")), path)
