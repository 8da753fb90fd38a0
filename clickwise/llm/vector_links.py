"""Near-duplicate vectors by a pivot-permutation index.

A vector is described by its nearest reference points, the pivots. Similar vectors have mostly
the same ones. Each choice of three of a vector's nearest pivots is an inverted list, so two
vectors meet wherever they share three pivots. All pairs that meet are compared by their true
cosine inside the tasks; only sums and links that span a group leave a task.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.components import connected_components
from clickwise.workspace import new_run_dir, write_and_reload

MIN_COSINE = 0.9
PIVOTS = 256
"""Reference points, taken from the vectors themselves by a hash of their id. Every vector is indexed."""

PIVOT_COSINE = 0.7
NEAREST, SHARED = 8, 3
"""Of two vectors with a cosine of 0.9, 97% share three of their eight nearest pivots (of six, 82%)."""

BLOCK = 1024
"""Longer lists are dealt into blocks of about this size, and each pair of blocks is a task's work of its own."""


def unit_vectors(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be compared, scaled to length 1 in double precision, and their positions.

    Vectors that are null, zero or hold null or non-finite numbers can't, and neither can those
    of another length than `width`, when it is given.
    """
    sizes = np.array([-1 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()], np.int64)
    rows = np.flatnonzero(sizes == width) if width else np.flatnonzero(sizes > 0)
    if width is None:
        rows = rows[sizes[rows] == np.bincount(sizes[rows]).argmax()] if len(rows) else rows
    if len(rows) == 0:
        return np.zeros((0, width or 0)), rows
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(len(rows), -1)
    with np.errstate(over="ignore", invalid="ignore"):
        largest = np.abs(values).max(1, keepdims=True)
        values = values / largest
        values = values / np.linalg.norm(values, axis=1, keepdims=True)
    fine = np.isfinite(values).all(1)
    return values[fine], rows[fine]


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Directions that lie well apart, from a bounded sample of the vectors (vec_id, embedding).

    Pivots close to each other would change places in the order of nearest ones at random.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(8 * count).toArrow()
    found, _ = unit_vectors(sample.column("embedding").combine_chunks()) if sample.num_rows else (np.zeros((0, 0)), None)
    chosen: list[int] = []
    for i, vector in enumerate(found):
        if len(chosen) < count and (not chosen or (found[chosen] @ vector).max() < PIVOT_COSINE):
            chosen.append(i)
    return found[chosen]


def _describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """vec_id, unit vector and nearest pivots (sorted by number) of the vectors that can be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows = unit_vectors(batch.column("embedding"), pivots.shape[1])
            near = np.sort(np.argsort(-(values @ pivots.T), axis=1, kind="stable")[:, :NEAREST], axis=1).astype(np.int32)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(rows)),
                    "unit": pa.array([v.tobytes() for v in values], pa.binary()),
                    "near": pa.array(list(near), pa.list_(pa.int32())),
                }
            )

    return vectors.mapInArrow(run, "vec_id long, unit binary, near array<int>")


def link_block(units: np.ndarray, near: np.ndarray, weight: np.ndarray, last_pivot: int, split: int | None, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the rows of a block, or those before `split` with those from it on.

    Returns for each row the weight of its links, and the first row that it is linked with,
    directly or not. A pair is counted only in the list of the first three pivots that it
    shares, of which `last_pivot` is the last, since it can meet in several lists. Where there
    are fewer pivots, all vectors share them all.
    """
    rows = len(units)
    if split is None:
        one, other = np.nonzero(np.triu(units @ units.T >= limit, 1))
    else:
        one, other = np.nonzero(units[:split] @ units[split:].T >= limit)
        other = other + split
    same = (near[one][:, :, None] == near[other][:, None, :]) & (near[one] <= last_pivot)[:, :, None]
    here = same.sum((1, 2)) == min(SHARED, near.shape[1])
    links = np.bincount(one[here], weight[other[here]], rows) + np.bincount(other[here], weight[one[here]], rows)
    label = np.arange(rows)
    while True:
        low = np.minimum(label[one], label[other])
        new = label.copy()
        np.minimum.at(new, one, low)
        np.minimum.at(new, other, low)
        new = new[new]
        if (new == label).all():
            return links.astype(np.int64), label
        label = new


def _compare(lists: DataFrame, limit: float) -> DataFrame:
    """Links within each (list, block, other_block); rows must come sorted by them and by own_block."""
    order = ["list", "block", "other_block"]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in order])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if held and any(held[-1].column(c)[0] != part.column(c)[0] for c in order):
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(part)
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, links, first = [], [], []
        for group in groups(batches):
            if group.num_rows < 2:
                continue
            units = np.stack([np.frombuffer(u) for u in group.column("unit").to_pylist()])
            near = np.array(group.column("near").to_pylist(), np.int32)
            own, block = group.column("own_block").to_numpy(), group.column("block")[0].as_py()
            crossed = block != group.column("other_block")[0].as_py()
            split = int(np.searchsorted(own, block, "right")) if crossed else None
            made, label = link_block(units, near, group.column("weight").to_numpy(), group.column("last_pivot")[0].as_py(), split, limit)
            names = group.column("vec_id").to_numpy()
            found = (made > 0) | (label != np.arange(len(label)))
            ids.append(names[found])
            links.append(made[found])
            first.append(names[label[found]])
            if len(ids) >= 10_000:
                yield pa.record_batch([pa.array(np.concatenate(x), pa.int64()) for x in (ids, links, first)], names=["vec_id", "links", "linked"])
                ids, links, first = [], [], []
        if ids:
            yield pa.record_batch([pa.array(np.concatenate(x), pa.int64()) for x in (ids, links, first)], names=["vec_id", "links", "linked"])

    return lists.mapInArrow(run, "vec_id long, links long, linked long")


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int = PIVOTS) -> DataFrame:
    """Link all vectors (vec_id, embedding) whose cosine is at least `min_cosine`.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest id
    reachable by links, the vector's own included) and kept (whether that is its own). Equal
    vectors are compared once and counted as often as they occur. Rows are expected to have
    distinct ids; those with a null id are left out.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").filter("vec_id is not null")
    folder = new_run_dir(vectors.sparkSession, "vector-links")
    store = lambda frame, name: write_and_reload(frame, os.path.join(folder, name))
    points = choose_pivots(vectors, pivots)
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if len(points) == 0:
        return alone
    described = store(_describe(vectors, points).withColumns({"hash": F.xxhash64("unit"), "check": F.crc32("unit")}), "described")
    same = ["hash", "check"]
    copies = store(described.groupBy(*same).agg(F.min("vec_id").alias("leader"), F.count(F.lit(1)).alias("weight")), "copies")
    leaders = described.join(copies.select(F.col("leader").alias("vec_id"), "weight"), "vec_id")

    few = min(NEAREST, len(points))
    choices = list(itertools.combinations(range(few), min(SHARED, few)))
    number = lambda c: sum((F.col("near")[p].cast("long") * (1 << 20) ** i for i, p in enumerate(c)), F.lit(0))
    lists = leaders.select("vec_id", F.explode(F.array(*[F.struct(number(c).alias("list"), F.col("near")[c[-1]].alias("last_pivot")) for c in choices])).alias("l"))
    lists = lists.select("vec_id", "l.*")
    sizes = store(lists.groupBy("list").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "sizes")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = lists.join(sizes, "list").withColumn("own_block", F.pmod(F.xxhash64("vec_id"), blocks))
    dealt = dealt.withColumn("with_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select(
        "list", "last_pivot", "vec_id", "own_block",
        F.least("own_block", "with_block").alias("block"), F.greatest("own_block", "with_block").alias("other_block"),
    )
    order = ["list", "block", "other_block"]
    dealt = dealt.join(leaders, "vec_id").repartition(*order).sortWithinPartitions(*order, "own_block", "vec_id")
    found = store(_compare(dealt, min_cosine), "found")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("vec_id").alias("src"), F.col("linked").alias("dst"))
    labels = connected_components(edges)
    groups = copies.join(links, copies.leader == links.vec_id, "left").drop("vec_id").join(labels, F.col("leader") == F.col("node"), "left")
    groups = store(
        groups.select(
            *same,
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
            F.coalesce("label", "leader").alias("component"),
        ),
        "groups",
    )
    placed = described.select("vec_id", *same).join(groups, same).select("vec_id", "links", "component")
    component = F.coalesce("component", "component_id")
    return alone.join(placed, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", "n_links").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return link_vectors(spark.read.parquet(os.path.join(base_dir, "embeddings.parquet")))
