"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (``a``, ``b``, two nodes each).

    Returns ``node`` and ``root``, the smallest node of its component. Large-star and small-star steps alternate:
    the first ties a node's larger neighbours to its smallest one, the second its smaller ones, until
    only stars around the roots are left. Every step is a partial minimum and a join on node
    keys, so a node with very many links is neither collected nor paired with itself.
    """
    links = links.filter("a <> b")
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        # Sums of hashes tell whether a step changed the set of edges.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        # The larger neighbours of a node go to its smallest neighbour.
        starred = (edges.select(F.col("root").alias("hub"), "node")
                   .join(least.select(F.col("node").alias("hub"), "low"), "hub")
                   .select("node", F.col("low").alias("root")).distinct())
        low = starred.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (starred.join(low, "node").filter("root <> low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        edges = saved(smaller.union(low.select("node", F.col("low").alias("root"))).distinct(), "links")
