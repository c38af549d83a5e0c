"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.sources.tables import shared_root


def connected(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b) with the smallest node of their component.

    Returns (node, root) for every node that has an edge to another node. Each round links the
    larger neighbours of a node to its smallest neighbour, then the smaller ones, until all edges are
    stars; the number of rounds grows with the logarithm of the longest path. Edges stay
    distributed and are checkpointed after every round. Edges with a NULL end are ignored.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        edges = _stars(both, larger=True)
        edges = _stars(edges, larger=False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours b of each node a (those above it, or those below it and a itself) to the smallest of them.

    ``edges`` is used in two places only, so that the plan of a round stays small.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = edges.join(least, "a")
    if larger:
        linked = linked.where("b > a or b = low")
    # The edge from a to the smallest stays; the other neighbours get one of their own.
    moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
    return linked.select(moved.alias("a"), F.col("low").alias("b")).distinct()
