"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import materialized


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) that isn't itself the smallest of its component.

    Alternates two star contractions until the links no longer change; the
    rounds grow with the logarithm of the longest path. Each round is written to
    the shared folder, so a lost executor repeats one round at most. Minima are
    aggregated before the shuffle and joined back, so a node with very many
    links is never gathered in one task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = materialized(links, "links"), None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = tuple(mark)
        links = materialized(_small_star(_large_star(links).distinct()).distinct(), "links")
