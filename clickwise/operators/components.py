"""Connected components of graphs of any size and shape, as grouped joins."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickwise.workspace import new_run_dir, write_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph (src, dst) with the smallest node it can reach: node, label.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", SoCC 2014) turn every component into a star around its smallest
    node. They go on until nothing changes, which takes a logarithmic number of rounds however
    long the chains are. Nodes without neighbours are given as (n, n); edges with a null end
    are left out.

    Each step's minima and edges are stored in the shared folder, so a lost executor repeats one
    step only. Both sides of a join are then plain scans, and adaptive execution can split the
    edges of a node with very many neighbours over several tasks.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    names = (os.path.join(folder, f"{n:05d}") for n in itertools.count())
    edges = edges.select("src", "dst").dropna()
    star = write_and_reload(
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), next(names)
    )
    links = star.filter("src != dst")
    before = None
    while True:
        links = _reconnect(_both_ways(links), links, "src", next(names), next(names))[0]
        larger_first = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        links, state = _reconnect(larger_first, larger_first, "dst", next(names), next(names))
        if state == before:
            break
        before = state
    nodes = star.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("src", "dst").union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _reconnect(around: DataFrame, links: DataFrame, kind: str, minima_path: str, links_path: str) -> tuple[DataFrame, tuple]:
    """Link the neighbours of each node to the smallest node around it.

    kind "src" is the large-star step (larger neighbours only), "dst" the small-star step
    (smaller neighbours and the node itself). Also returns a count and checksum of the new links.
    """
    minima = around.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    minima = write_and_reload(minima, minima_path)
    moved = around.filter("dst > src") if kind == "src" else links
    found = moved.join(minima, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    if kind == "dst":
        found = found.union(minima.select("src", F.col("low").alias("dst")))
    seen = Observation()
    found = found.filter("src != dst").distinct().observe(
        seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("sum")
    )
    found = write_and_reload(found, links_path)
    return found, (seen.get["n"], seen.get["sum"])
