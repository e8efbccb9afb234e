"""Connected components of an edge table, by alternating star steps.

Each step points nodes at the smallest neighbour they know. The number of
steps grows with the logarithm of a component's size, no step gathers a
component in one place, and the stored edges never grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.sources.scratch import Scratch


def _star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _gather(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them; edges lead from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns a, b); root is its component's smallest node.

    Edges with a null end and loops count for nothing; an empty table gives an
    empty result."""
    edges = scratch.keep(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).alias("state")
    before, now = None, edges.agg(state).first()["state"]
    while now != before and now[0]:
        edges = scratch.keep(_gather(_star(edges)), "edges")
        before, now = now, edges.agg(state).first()["state"]
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))
