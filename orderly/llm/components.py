"""Connected components of a graph in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its component, for every id in ``a`` or ``b`` of the edges.

    Each round hangs the neighbours of every node on the smallest of them, first those larger
    than the node and then the smaller ones.  After a number of rounds that grows with the
    logarithm of the graph, all edges lead to a root.  The smallest neighbours are counted
    before the shuffle and stored before they are joined, so a node may have any number of edges.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """pairs a, b with the smallest of a and all its b as ``low``."""
        lowest = materialize(pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "components-low")
        return pairs.join(lowest, "a")

    edges, before = materialize(edges.select("a", "b").where("a <> b").distinct(), "components"), None
    while True:
        both = hang(edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = hang(materialize(larger, "components-large"))
        edges = materialize(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(smaller.select("a", F.col("low").alias("b")))
                            .where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        before = now
