"""Connected components of a graph that only ever exists as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.stages import stored


def _with_smallest(pairs: DataFrame) -> DataFrame:
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    near = _with_smallest(edges)
    return (near.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
            .select("e.u", F.col("e.m").alias("v")).where("u > v").distinct())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For a table of links (a, b), the smallest id that each node can reach.

    Returns (node, component) for every node but the smallest of its
    component. Alternates two kinds of star contraction until nothing
    changes; each round is a few shuffles of the remaining edges, and a node
    with very many neighbours is pre-aggregated and its join split. Links of a
    node with itself or with null say nothing.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a is not null and b is not null and a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "edges")
