"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it can reach: ``node``, ``component``.

    Rounds of large-star and small-star steps hang each node's neighbours onto the smallest of them until every
    component is a star. The number of edges never grows, and a node with very many edges needs only their minimum.
    """
    held = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    state = _summary(held)
    while True:
        both = held.union(held.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        held = stored(small.union(smallest).distinct(), "edges")
        before, state = state, _summary(held)
        if state == before:
            break
    return held.select(F.col("a").alias("node"), F.col("b").alias("component")).union(held.select("b", "b").distinct())


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
