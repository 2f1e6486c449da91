"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplysentry.llm.stored import stored


def _linked_to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node among them and ``a`` itself.

    With ``keep_larger`` only neighbours above ``a`` move, otherwise only those below it and ``a``.
    """
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    if keep_larger:
        moved = edges.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionByName(smallest.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each node of ``edges`` (``a, b`` bigint) reaches.

    Alternates between linking larger and smaller neighbours to the smallest one
    until only stars remain.  The number of edges never grows, and every step is a
    grouped minimum and a join, so long chains and very large components stay distributed.
    Nodes without edges are not in the result; rows with a null end are ignored.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while True:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _linked_to_smallest(both_ways, keep_larger=True)
        edges = stored(_linked_to_smallest(larger.where("b < a"), keep_larger=False))
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
