"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``(node, component)`` for nodes that have a link to another node.
    Each step links a node's neighbours straight to the smallest of them:
    first the larger neighbours, then the smaller ones. The steps end when the
    links no longer change; each node then hangs on its component's smallest.
    The number of links never grows, minima are combined before the shuffle,
    and each step's links are written to the shared folder. Links with a NULL
    end or from a node to itself are ignored; an empty graph gives no rows.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _digest(links)
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        after = _digest(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    """Number of links and an order-free sum over them: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
