"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.shared import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among it and them.

    With ``both_ways`` the larger neighbours move, else the smaller ones and
    the node itself; alternating the two halves the depth of every tree.
    """
    near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges.select(
        F.col("b").alias("a"), F.col("a").alias("b")
    )
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = near.join(least, "a")
    if both_ways:
        moved = joined.filter("b > a").select(F.col("low").alias("a"), "b")
    else:
        moved = joined.select(F.col("low").alias("a"), "b").union(least.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return moved.filter("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node of its component.

    Edges are rewired until every component is a star around its smallest
    node, which takes a number of steps logarithmic in the number of nodes.
    """
    current = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "edges")
    mark = None
    while True:
        # The sum of hashes identifies the set of edges; decimals cannot overflow.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        current = stored(_stars(_stars(current, True), False), "edges")
    return current.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
