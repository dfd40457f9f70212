"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _linked_to_least(near: DataFrame) -> DataFrame:
    """Per row (a, b): b's least fellow neighbour of a, a included, as ``least``.

    The minima are stored first, so that the join can split a node with very many
    neighbours over several tasks.
    """
    least = stored(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
    return near.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that can be reached, from edges (a, b).

    Alternates two local steps: every node links its larger neighbours to its least
    one, then its smaller ones, until each component is a star.  The number of
    steps grows with the logarithm of the longest path.  Nodes without an edge to
    another node do not appear.
    """
    links = stored(edges.where("a <> b").select("a", "b").distinct(), "components")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a <> b").distinct(), "components")  # a > b in every row from here on
        small = _linked_to_least(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))
        links = stored(small.where("a <> b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
