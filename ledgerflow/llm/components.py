"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import written


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node`` and its ``component`` (the smallest node it reaches) for every node of ``edges``.

    ``edges`` has columns ``a`` and ``b`` of one orderable type, in any direction and
    repeated at will. Rounds of large-star and small-star steps (each a grouped minimum
    and a join, with never more edges than before) end when every component is a star
    around its smallest node. Nodes that only link to themselves are left out.
    """
    state = None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = written(edges, label)
        # Equal edge sets have equal sums; sums of decimals can't overflow.
        key = F.xxhash64("a", "b").cast("decimal(38,0)")
        found = edges.agg(F.count("*"), F.sum(key)).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = found
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).distinct()
