"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger, or its smaller, neighbours to its least neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger else both.where("b < a")
    least = side.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = side.join(least, "a").where("b > a" if larger else "b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as columns node and root.

    links has columns a and b of one orderable type. Every round links nodes to smaller
    ones until each component is a star around its least node; the number of rounds grows
    with the logarithm of the longest path. Links within a node are left out.
    """
    links = materialize(links.where("a != b").select("a", "b").distinct())
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        seen, links = now, materialize(_star(_star(links, True), False))
