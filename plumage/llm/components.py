"""Connected components of an undirected graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.common import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest one.

    Both ways: the larger neighbours to the smallest of node and neighbours.
    Else: the node and its smaller neighbours to the smallest of them.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = edges.join(least, "a")
    if both_ways:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return tied.where("a > b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is tied to one other at most, and none that is tied to another is a centre."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("tied"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("tied"), F.lit(1).alias("centre")))
    return (ends.groupBy("node").agg(F.sum("tied").alias("tied"), F.max("centre").alias("centre"))
            .where("tied > 0 and tied + centre > 1").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate until only stars are left.  Each
    step shuffles the edges, keeps at most as many, and writes them to shared
    storage.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    while True:
        edges = stored(_stars(_stars(edges, True), False), "components")
        if _are_stars(edges):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
