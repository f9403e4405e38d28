"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    Takes ``a, b`` with ``a < b`` in every row.  Returns ``node, root`` for
    every node but the roots.  Each step hangs a node's larger neighbours, and
    then the node itself, on its smallest neighbour, which leaves one star per
    component after a number of steps that grows with the logarithm of its
    size.  All steps are joins and aggregates, so a node may have any number
    of links.
    """
    def from_each_row(edges: DataFrame, *pairs) -> DataFrame:
        """``a, b`` of the given pairs that aren't null; no branch of the plan is run twice for it."""
        return edges.select(F.explode(F.array(*pairs)).alias("pair")).where("pair IS NOT NULL").select("pair.*")

    def pair(a: str, b: str):
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))

    edges, before = links.select("a", "b").distinct(), None
    while True:
        both = from_each_row(edges, pair("a", "b"), pair("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = materialize(both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("low").alias("a"), "b"), "links")
        least = edges.groupBy("b").agg(F.min("a").alias("low"))
        edges = materialize(
            from_each_row(edges.join(least, "b"), pair("low", "b"), F.when(F.col("a") != F.col("low"), pair("low", "a")))
            .distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = state
