"""Find documents that hold benchmark items, even with their passages in another order.

Item and document are compared by greedy string tiling: of all passages that they share, the
longest is marked first, then the longest among the words that are left, and so on. The share
of the item's words that end up marked tells how much of it the document gives away.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.text_arrays import find_words, map_batches, pieces, shingle_hashes, unused_name

SEED_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_WORDS = 2_000_000
"""Items are compared in blocks of about this many words, which bounds what each task holds."""

LEAKS = "array<struct<item_id: long, coverage: double, tiles: int>>"


@dataclass(frozen=True)
class ItemBlock:
    """Some benchmark items: their ids and lengths, and all their seeds sorted by hash."""

    ids: np.ndarray
    lengths: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[ItemBlock]:
    """The items (item_id, text) in blocks. Those with fewer than SEED_WORDS words have no seeds and match nothing."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text or "") // 5
        if held >= block_words:
            yield _block(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield _block(ids, texts)


def _block(ids: list, texts: list) -> ItemBlock:
    lengths, seeds, items, places = [], [], [], []
    for piece in pieces(pa.array(texts, pa.string())):
        words = find_words(piece)
        lengths.append(np.diff(words.first))
        hashes, row = shingle_hashes(words, SEED_WORDS)
        seeds.append(hashes)
        items.append(row + piece.first_row)
        places.append(np.arange(len(row)) - np.searchsorted(row, row))
    seeds, items, places = map(np.concatenate, (seeds, items, places))
    order = np.argsort(seeds, kind="stable")
    return ItemBlock(np.array(ids, object), np.concatenate(lengths), seeds[order], items[order], places[order])


def tile(at: np.ndarray, item_at: np.ndarray, item_length: int) -> tuple[int, int]:
    """Greedy string tiling from the seeds that a document and an item share: words marked, tiles.

    Seeds are word positions in the document and in the item. Neighbouring seeds on one diagonal
    make up one shared passage. Of equally long passages the first in the document wins.
    """
    marked_words, tiles = 0, 0
    order = np.lexsort((at, at - item_at))
    at, item_at = at[order], item_at[order]
    while len(at):
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(item_at) != 1)) + 1
        first = np.concatenate([[0], breaks])
        length = np.diff(np.append(first, len(at)))
        longest = np.flatnonzero(length == length.max())
        best = first[longest[np.argmin(at[first[longest]])]]
        size = int(length.max()) + SEED_WORDS - 1
        marked_words, tiles = marked_words + size, tiles + 1
        here, there = at[best], item_at[best]
        free = ((at + SEED_WORDS <= here) | (at >= here + size)) & ((item_at + SEED_WORDS <= there) | (item_at >= there + size))
        at, item_at = at[free], item_at[free]
    return min(marked_words, item_length), tiles


def _leaks(hashes: np.ndarray, block: ItemBlock, min_coverage: float) -> list[dict]:
    """Items of a block that a document with these seeds covers well enough."""
    low, high = np.searchsorted(block.seeds, hashes, "left"), np.searchsorted(block.seeds, hashes, "right")
    count = high - low
    if not count.any():
        return []
    at = np.repeat(np.arange(len(hashes)), count)
    seed = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
    item, item_at = block.seed_item[seed], block.seed_at[seed]
    found = []
    for one in np.unique(item):
        own = item == one
        covered = len(np.unique((item_at[own][:, None] + np.arange(SEED_WORDS)).ravel()))
        if covered < min_coverage * block.lengths[one]:
            continue
        words, tiles = tile(at[own], item_at[own], int(block.lengths[one]))
        if words >= min_coverage * block.lengths[one]:
            found.append({"item_id": block.ids[one], "coverage": words / int(block.lengths[one]), "tiles": tiles})
    return found


def mark_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE, column: str = "leaks") -> DataFrame:
    """Add a column `leaks` to each document: the items of which it holds at least that share, with their coverage.

    All other columns are kept; one with the same name as the new column is replaced. Null and empty texts leak nothing.
    Documents are neither shuffled nor split. One pass handles one block of items.
    """
    documents = documents.drop(column).withColumn(column, F.array().cast(LEAKS))
    for block in item_blocks(benchmark):
        documents = _mark_block(documents, block, min_coverage)
    return documents


def _mark_block(documents: DataFrame, block: ItemBlock, min_coverage: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(block)
    text_at = documents.columns.index("text")
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            leaks = batch.column(len(names) - 1).to_pylist()
            for piece in pieces(batch.column(text_at)):
                hashes, row = shingle_hashes(find_words(piece), SEED_WORDS)
                place = np.minimum(np.searchsorted(items.seeds, hashes), max(len(items.seeds) - 1, 0))
                hit = items.seeds[place] == hashes if len(items.seeds) else np.zeros(len(hashes), bool)
                for r in np.unique(row[hit]):
                    own = slice(*np.searchsorted(row, [r, r + 1]))
                    leaks[piece.first_row + r] += _leaks(hashes[own], items, min_coverage)
            kind = batch.schema.field(len(names) - 1).type
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, kind)], names)

    return map_batches(documents, run, documents.schema)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it gives away: doc_id, item_id, coverage, tiles."""
    read = lambda name: spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
    marked = mark_leaks(read("documents").select("doc_id", "text"), read("benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that give away no benchmark item, with their columns unchanged."""
    leaks = unused_name("leaks", documents.columns)
    marked = mark_leaks(documents, benchmark, column=leaks).filter(F.size(leaks) == 0)
    return marked.select(*[F.col(f"`{c}`") for c in documents.columns])
