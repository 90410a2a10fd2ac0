"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import stage


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node that each node of ``edges`` (``a``, ``b``) reaches.

    Alternates two steps until nothing changes, a logarithmic number of times: link every larger
    neighbour of a node to its smallest neighbour, then do so with the smaller neighbours. Edges
    stay at most as many as they were, and stars are summed up with partial aggregation. Every
    round is written to the shared folder, so a lost executor repeats one round at most.
    """
    edges = stage(edges.select("a", "b").where("a <> b"), "components")
    before = None
    while True:
        edges = stage(_star(_star(edges, larger=True), larger=False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return roots.union(roots.select("root", "root")).groupBy("node").agg(F.min("root").alias("root"))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link a node's larger (or its smaller) neighbours to the smallest of node and neighbours."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "other")
    turned = both if larger else both.where("other < node")
    centre = turned.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("at"), F.least("node", "least").alias("least")
    )
    joined = turned.join(centre, F.col("node") == F.col("at"))
    moved = joined.where("other > node") if larger else joined
    linked = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        linked = linked.union(centre.select("at", "least"))
    return linked.where("a <> b").distinct()
