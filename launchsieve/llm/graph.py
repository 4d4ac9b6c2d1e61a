"""Connected components of an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than u points to u's smallest neighbour (or u)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """u and its smaller neighbours point to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge up, to a node that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up * down > 0").isEmpty()


def components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); component is the smallest node reachable.

    Alternates large-star and small-star steps until the edges are stars around
    the smallest nodes. A node with very many neighbours is only ever reduced by
    a minimum and joined back, never gathered. Self-loops and repeated edges are
    allowed; an empty table gives an empty result.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    current, step = scratch.store(current, f"{name}-0"), 0
    while not _are_stars(current):
        step += 1
        current = scratch.store(_small_star(_large_star(current)).distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
