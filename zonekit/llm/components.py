"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the undirected edges (a, b); a component is
    named by its least node.

    Each round hangs the neighbours of a node below the least of them, first the
    greater ones and then the smaller ones. That turns every component into a star
    around its least node after a few rounds, with no more edges than at the start,
    and no step needs all neighbours of a node in one place."""
    edges = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        greater = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = greater.groupBy("node").agg(F.min("to").alias("least"))
        smaller = greater.join(least, "node")
        edges = stored(
            smaller.select("node", F.col("least").alias("to"))
            .union(smaller.where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to")))
            .distinct(),
            "edges",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to") % (1 << 40))).first()
        if state == before:
            break
        before = state
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())
