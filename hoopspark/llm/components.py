"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopspark.llm.storage import stored


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    # Stored, so that the join shuffles both sides anew and Spark can split a node with very many neighbours.
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("least")))
    joined = links.join(smallest, "a").withColumn("least", F.least("least", "a"))
    moved = joined.where("b > a") if larger_only else joined.select(F.explode(F.array("a", "b")).alias("b"), "least")
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach.

    ``edges`` has two columns of integers, in either direction, repeats
    allowed. Returns ``node, root`` for every node of a component except the
    root itself. Alternates two rewiring steps that keep components intact and
    at least halve long chains, until only links to the roots remain.
    """
    a, b = edges.columns
    links = stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    )
    while True:
        # Done when no node has two targets and no target has one of its own.
        deeper = links.select(F.col("b").alias("a")).distinct().join(links.select("a"), "a", "left_semi")
        doubled = links.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
        if deeper.union(doubled).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.union(links.select("b", "a"))
        links = stored(_toward_smallest(stored(_toward_smallest(both, True)), False))
