"""Connected components of a graph of any size, as joins and minima over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.tables import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then each node's smaller ones, to the least of them."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return small.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that it is linked to, for every node of ``edges`` (two id columns).

    Ends when every node links straight to its root, after a number of rounds
    that grows with the logarithm of the longest chain. Edges stay distributed,
    and each round is stored, so that a lost executor costs one round at most.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    before = None
    while True:
        edges = stored(_to_least(edges), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).toDF("id", "root")
