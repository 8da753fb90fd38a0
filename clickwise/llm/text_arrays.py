"""Words and hashes of whole Arrow text columns as NumPy arrays, without a Python loop per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return in the UTF-8 text. Null texts count as empty. Hashes are 64 bits wide and the
same in every process, so they can be shuffled, joined and compared across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 1 << 20
"""Documents are worked on in pieces of about this many bytes, so that arrays stay in the CPU cache."""

_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Piece:
    """Some neighbouring rows of a batch: row i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """Words of a piece in order: byte range, row, hash, and the index of each row's first word."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def of(self, row: int) -> slice:
        return slice(self.first[row], self.first[row + 1])


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The rows of a text or binary column in order, in pieces of about `limit` bytes (one row at least)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Piece(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def unused_name(wanted: str, columns: list[str]) -> str:
    """A name for a new column that clashes with none of these, in whatever case they are written."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def map_batches(documents: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """`mapInArrow` for columns of any name, also with dots. `run` must find its columns by their places."""
    return documents.toDF(*[f"c{n}" for n in range(len(documents.columns))]).mapInArrow(run, schema)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def powers(count: int) -> np.ndarray:
    """The first powers of the hash base modulo 2**64."""
    out = np.full(max(count, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of non-empty byte ranges that lie in order without overlapping."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    lengths = end - start
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = data[within + np.repeat(start, lengths)].astype(np.uint64) + np.uint64(1)
    values *= powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def find_words(piece: Piece, fold_case: bool = True) -> Words:
    """All words of a piece; with `fold_case`, hashes ignore the case of A to Z."""
    data, offsets = piece.data, piece.offsets
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACES[data]
    first_byte = np.zeros(len(data) + 1, bool)
    first_byte[offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | first_byte[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | first_byte[1:])) + 1
    hashes = hash_ranges(_LOWER[data] if fold_case else data, start, end)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(piece.rows), np.diff(first))
    return Words(start, end, row, hashes, first)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of `size` words within a row, in order."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes *= np.uint64(_BASE)
        hashes += words.hash[k : k + count]
    inside = words.row[:count] == words.row[size - 1 :]
    return mix(hashes[inside]), words.row[:count][inside]
