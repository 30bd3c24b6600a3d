"""Connected components of an undirected graph given as a DataFrame of edges.

Alternates large-star and small-star steps: each points a node's neighbours at
the smallest of them, so that every component ends as a star around its
smallest node, after a number of rounds that grows with the logarithm of the
component size. Edges and labels stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatescope.sources.workspace import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Points each node's larger neighbours at the smallest node of its neighbourhood."""
    both = edges.unionAll(edges.selectExpr("b as a", "a as b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").selectExpr("b as a", "m as b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Points each node and its smaller neighbours at the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").selectExpr("b as a", "m as b")
    return moved.unionAll(least.selectExpr("a", "m as b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b``) that is not its component's smallest.

    ``component`` is the smallest node reachable. Loops, repeated edges and either direction are fine.
    """
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(a - b as decimal(38, 0)))")).first()
        if state == before:
            return edges.selectExpr("a as node", "b as component")
        before, edges = state, stage(_small_star(_large_star(edges)))
