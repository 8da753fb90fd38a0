"""Link the similar members of candidate buckets without listing all pairs of a bucket."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.operators.components import connected_components
from clickwise.workspace import new_run_dir, write_and_reload


def different_bits(columns: list[str]) -> Column:
    """In how many bits the 64-bit columns of rows x and y differ."""
    return sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in columns), F.lit(0))


def shared_buckets(rows: DataFrame, folder: str) -> DataFrame:
    """Of rows (id, bucket), those whose bucket holds several ids, with the smallest of them as `center`.

    Most buckets hold one row. They are ruled out by a count, so that only the buckets' own
    numbers are shuffled for all rows, and ids only for the buckets that are left.
    """
    several = rows.groupBy("bucket").count().filter("count > 1").select("bucket")
    several = write_and_reload(several, os.path.join(folder, "buckets"))
    found = write_and_reload(rows.join(several, "bucket"), os.path.join(folder, "found"))
    centers = found.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("last")).filter("center != last")
    members = found.join(centers.select("bucket", "center"), "bucket").distinct()
    return write_and_reload(members, os.path.join(folder, "members"))


def link_members(
    members: DataFrame, details: DataFrame, alike: Column, confirm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Components of the ids that are linked directly or through others: node, label (the smallest id).

    `members` comes from shared_buckets; `details` has one row for each of its ids. `alike`
    compares details x and y cheaply and must not rule out a link; `confirm` returns those of
    the pairs (a, b) that are links.

    First each member is compared with the center of its bucket, which links most groups. Then
    members that are in another component than most of their bucket are compared with all
    members of other components, so that no link between two components is missed.
    """
    folder = new_run_dir(members.sparkSession, "links")
    store = lambda frame, name: write_and_reload(frame, os.path.join(folder, name))
    x, y = details.alias("x"), details.alias("y")
    pairs = members.filter("id != center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    near = pairs.join(x, F.col("a") == F.col("x.id")).join(y, (F.col("b") == F.col("y.id")) & alike).select("a", "b")
    links = confirm(near).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    alone = details.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    labels = store(connected_components(links.union(alone)), "labels")

    placed = members.join(labels, members.id == labels.node).select("bucket", "id", "label")
    sizes = placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("bucket").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("labels")
    )
    mixed = store(mixed.filter("labels > 1").select("bucket", "main"), "mixed")
    unsettled = store(placed.join(mixed, "bucket").join(details, "id"), "unsettled")
    x, y = unsettled.filter("label != main").alias("x"), unsettled.alias("y")
    once = (F.col("y.label") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    across = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.label") != F.col("y.label")) & once & alike)
    more = confirm(across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    known = labels.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    return store(connected_components(known.union(more.select("a", "b"))), "groups")
