"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.sources.store import run_folder, write_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node points to the node's smallest neighbour, or to the node itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b"))


def _settled(edges: DataFrame) -> bool:
    """Whether every node has at most one edge down, and none that has one is itself pointed to."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down > 1 or down * up > 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); the component is its smallest node.

    Chains of any length are followed in a number of steps that grows with the
    logarithm of their length. A node with very many neighbours is only reduced to a
    minimum and joined back. Edges from a node to itself, repeated ones and ones with
    a null end count as none. Steps are written tables in the shared folder.
    """
    root = run_folder(edges.sparkSession, "components")
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, step = write_table(current, f"{root}/0"), 0
    while not _settled(current):
        step += 1
        current = write_table(_small_star(_large_star(current)).distinct(), f"{root}/{step}")
    smallest = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)
