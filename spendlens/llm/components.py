"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node, root: every node that ``links`` (columns a, b) names, with the smallest node it reaches.

    Rounds of two steps turn the links into stars around each component's smallest node: every node
    first hands its larger neighbours, then itself and its smaller neighbours, to its smallest one.
    Distances shrink geometrically, so the number of rounds grows with their logarithm. Minima are
    combined before each shuffle and joined back, so a node with very many links is never one group.
    """
    links = links.where(F.col("a") != F.col("b"))
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()):
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a > b").distinct()
        smaller = _to_smallest(larger)
        to_least = smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = smaller.select("a", F.col("least").alias("b"))
        links = stored(to_least.unionByName(own).where("a > b").distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """a, b, least: each link with the smallest of a and all its neighbours."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = links.join(least, links["a"] == least["node"])
    return joined.select("a", "b", F.least("a", "least").alias("least"))
