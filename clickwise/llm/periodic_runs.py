"""Find stretches of text that repeat the same words over and over, and cut them to one period.

A run of period q is a maximal stretch in which words q apart are identical, at least four
periods long. The search takes blocks whose lengths are powers of two and which start at
multiples of their length. A run of period q holds a whole block of q to 2q - 1 words, and that
block occurs again exactly q words later or earlier. So each block asks for its next and its
last occurrence. All occurrences of a block are neighbours in the suffix array, and the nearest
one after a position is a range-successor query, answered by a wavelet tree over that array.
Occurrences closer than half a block form a progression, whose difference a shorter block finds.
Each distance found is a candidate period; it is extended both ways as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import Piece, Words, find_words, pieces, powers

MIN_LENGTH = 6
"""Shorter runs are left alone, such as a word said four times."""

MIN_PERIODS = 4
"""The search for candidates relies on runs of at least this many periods."""

RUN_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


@dataclass(frozen=True)
class Blocks:
    """Blocks of `width` words that occur more than once in their text: where each starts, and the
    part of the suffix array that holds all suffixes starting with it."""

    width: int
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def suffix_array(words: Words, row_end: np.ndarray) -> tuple[np.ndarray, list[Blocks]]:
    """The order of all suffixes, texts one after the other, and the repeated blocks of each width.

    Sorting by the first word, then by the first two, four and so on (prefix doubling) gives both:
    after each step, suffixes that are still equal are those that start with the same block.
    """
    size = len(words.hash)
    order = np.lexsort((words.hash, words.row))
    row, value = words.row[order], words.hash[order]
    first = np.ones(size, bool)
    first[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    slots, low, high = np.arange(size), np.zeros(size, np.int64), np.zeros(size, np.int64)
    blocks, width = [], 1
    while len(slots):
        begin = np.flatnonzero(first)
        count = np.diff(np.append(begin, len(slots)))
        suffixes = order[slots]
        low[suffixes] = np.repeat(slots[begin], count)
        high[suffixes] = low[suffixes] + np.repeat(count, count)
        slots = slots[np.repeat(count > 1, count)]
        suffixes = order[slots]
        at = suffixes[(suffixes % width == 0) & (suffixes + width <= row_end[suffixes])]
        blocks.append(Blocks(width, at, low[at], high[at]))
        later = suffixes + width
        inside = later < row_end[suffixes]
        keys = low[suffixes] << 32
        keys[inside] |= low[later[inside]] + 1
        by_key = np.argsort(keys, kind="stable")
        keys, order[slots] = keys[by_key], suffixes[by_key]
        first = np.ones(len(slots), bool)
        first[1:] = keys[1:] != keys[:-1]
        width *= 2
    return order, blocks


def _wavelet_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
    """The levels of a wavelet tree, highest bit first: bit, how many of the values before each place
    have it set, and how many have not. Only one level is held at a time."""
    for bit in reversed(range(int(len(values) - 1).bit_length())):
        is_set = (values >> bit) & 1 == 1
        before = np.zeros(len(values) + 1, np.int64)
        np.cumsum(is_set, out=before[1:])
        yield bit, before, len(values) - int(before[-1])
        values = np.concatenate([values[~is_set], values[is_set]])


def neighbours_in_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range of a permutation and a value `at` within it: the next larger value in the range
    and the next smaller one (-1 for none)."""
    if len(at) == 0:
        return at, at
    below, lo, hi = np.zeros(len(at), np.int64), low, high
    for bit, before, unset in _wavelet_levels(values):
        set_lo, set_hi = before[lo], before[hi]
        right = (at >> bit) & 1 == 1
        below += np.where(right, (hi - set_hi) - (lo - set_lo), 0)
        lo, hi = np.where(right, unset + set_lo, lo - set_lo), np.where(right, unset + set_hi, hi - set_hi)
    # The k-th smallest value of each range, for the rank after and the rank before the given value.
    rank = np.concatenate([below + 1, below - 1])
    missing = (rank < 0) | (rank >= np.tile(high - low, 2))
    rank, found = np.where(missing, 0, rank), np.zeros(2 * len(at), np.int64)
    lo, hi = np.tile(low, 2), np.tile(high, 2)
    for bit, before, unset in _wavelet_levels(values):
        set_lo, set_hi = before[lo], before[hi]
        smaller = (hi - set_hi) - (lo - set_lo)
        right = rank >= smaller
        rank = np.where(right, rank - smaller, rank)
        found |= right.astype(np.int64) << bit
        lo, hi = np.where(right, unset + set_lo, lo - set_lo), np.where(right, unset + set_hi, hi - set_hi)
    found[missing] = -1
    return found[: len(at)], found[len(at) :]


def _longest(limit: np.ndarray, agrees: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The largest number up to each limit for which `agrees` holds, if it holds for all smaller ones."""
    found = np.zeros(len(limit), np.int64)
    for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
        tried = found + (1 << bit)
        possible = tried <= limit
        found = np.where(possible & agrees(np.where(possible, tried, 0)), tried, found)
    return found


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs in the texts of a piece: first word (counted over the piece), length and period."""
    none = np.zeros(0, np.int64)
    if len(words.hash) == 0:
        return none, none, none
    row_start, row_end = words.first[words.row], words.first[words.row + 1]
    order, blocks = suffix_array(words, row_end)
    width = np.concatenate([np.full(len(b.at), b.width) for b in blocks])
    at, low, high = (np.concatenate([getattr(b, name) for b in blocks]) for name in ("at", "low", "high"))
    after, before = neighbours_in_ranges(order, low, high, at)
    one = np.concatenate([at, before])
    period = np.concatenate([np.where(after < 0, 0, after - at), np.where(before < 0, 0, at - before)])
    width = np.tile(width, 2)
    near = (period <= width) & (2 * period > width)
    one, period = one[near], period[near]

    scale = powers(len(words.hash) + 1)
    prefix = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(words.hash * scale[:-1], out=prefix[1:])

    def equal(start: np.ndarray, size: np.ndarray) -> np.ndarray:
        moved = start + period
        return (prefix[start + size] - prefix[start]) * scale[period] == prefix[moved + size] - prefix[moved]

    right = _longest(row_end[one] - one - period, lambda size: equal(one, size))
    left = _longest(one - row_start[one], lambda size: equal(one - size, size))
    start, length = one - left, left + period + right
    long_enough = length >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    # A stretch that also repeats at a multiple of its period is listed once, by its smallest period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _join_words(piece: Piece, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces."""
    start, size = words.start[keep], words.end[keep] - words.start[keep] + 1
    kept = np.bincount(words.row[keep], minlength=piece.rows)
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first - start, size)
    last = first + size - 1
    place[last] = 0
    data = piece.data[place] if len(piece.data) else np.zeros(0, np.uint8)
    data[last] = 32
    closing = last[np.cumsum(kept)[kept > 0] - 1]
    data = np.delete(data, closing)
    bytes_of_row = np.bincount(words.row[keep], size, minlength=piece.rows).astype(np.int64) - (kept > 0)
    offsets = np.concatenate([[0], np.cumsum(bytes_of_row)])
    return pa.LargeStringArray.from_buffers(piece.rows, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each text (doc_id, text), and the text without their repetitions.

    Returns one row for each input row: doc_id; runs, ordered by start and period, with start
    (number of the first word, from 0), length in words, and period; text, the words that are
    left, joined by single spaces. Of each run only the first period stays, unless another run
    repeats it. Words are compared exactly. A null or empty text has no runs and an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = find_words(piece, fold_case=False)
                start, length, period = find_runs(words)
                change = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                row = words.row[start]
                offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=piece.rows))]).astype(np.int32)
                fields = [pa.array(x, pa.int64()) for x in (start - words.first[row], length, period)]
                runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(piece.first_row, piece.rows),
                        pa.ListArray.from_arrays(pa.array(offsets), runs),
                        _join_words(piece, words, np.cumsum(change)[:-1] == 0),
                    ],
                    ["doc_id", "runs", "text"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RUN_SCHEMA)


def longest_run(runs: str = "runs"):
    """The run with the greatest length; of equal ones the first, then that of the smallest period. Null for none."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(ranked)
    return F.when(best.isNotNull(), F.struct(best["start"].alias("start"), (-best["less"]).alias("length"), best["period"].alias("period")))
