"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import stored


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    ``larger_only`` moves a node's larger neighbours; otherwise its smaller ones and the node itself.
    """
    if larger_only:
        arcs = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        arcs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = arcs.groupBy("node").agg(F.min("other").alias("low"))
    least = least.withColumn("low", F.least("node", "low"))
    moved = arcs.join(least, "node")
    if larger_only:
        links = moved.filter("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        links = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return links.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Rounds of star contraction: each ends in a written table, their number grows with
    the logarithm of the longest chain, and no task gathers a component.
    """
    edges = stored(edges.toDF("a", "b").filter("a <> b").distinct(), "links")
    seen = None
    while True:
        edges = stored(_hang_on_smallest(_hang_on_smallest(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
