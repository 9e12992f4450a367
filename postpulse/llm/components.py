"""Connected components of a graph held as a table of edges.

Alternating large-star and small-star steps: each step points nodes at the
smallest neighbour they know, until every component is one star around its
smallest node.  A step is a map-side combined minimum per node and a join, so
a node with very many neighbours is never gathered in one task: the minima are
written first, and adaptive execution splits the join's large partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``; ``root`` is the
    component's smallest node.

    Both columns are bigint.  Self-links, repeated and null edges are ignored;
    nodes that no edge links to another node have no row.
    """
    state = saved(
        edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "component-edges")
    before = None
    while True:
        state = _small_star(_large_star(state))
        now = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == before:
            break
        before = now
    return (state.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .unionByName(state.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = saved(both.groupBy("u").agg(F.min("v").alias("m")).where("m < u"), "component-minima")
    return (both.where("v > u").join(smallest, "u", "left")
            .select(F.col("v").alias("hi"), F.coalesce("m", "u").alias("lo")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    edges = saved(edges.distinct(), "component-edges")
    smallest = saved(edges.groupBy("hi").agg(F.min("lo").alias("m"), F.count("*").alias("n")), "component-minima")
    moved = (edges.join(smallest.where("n > 1").select("hi", "m"), "hi").where("lo != m")
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return saved(smallest.select("hi", F.col("m").alias("lo")).unionByName(moved).distinct(), "component-edges")
