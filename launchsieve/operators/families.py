"""Families of tokens that share links, and the blacklist entries that follow from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.functions.graph import components
from launchsieve.functions.ordered import with_position
from launchsieve.operators.insights import token_links


def blocked_ids(obs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Ids seen with the pool address or the mint of a confirmed blacklist row."""
    confirmed = blacklist.where("status = 'confirmed'")
    pools, mints = (confirmed.select(F.col(c).alias(to)).distinct() for c, to in (("adress", "address"), ("tokenAddress", "tokenAddress")))
    seen = obs.select("id", "address", "tokenAddress").distinct()
    hits = seen.join(pools, "address", "left_semi").select("id").unionByName(seen.join(mints, "tokenAddress", "left_semi").select("id"))
    return hits.distinct()


def link_families(obs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Tokens tied by common links, directly or through others: id, family (smallest id), n_tokens, blocked.

    Each link ties its tokens to the smallest of them, so a link that very many
    tokens share gives one edge per token and not all pairs.
    """
    links = token_links(obs).distinct()
    least = links.groupBy("kind", "link").agg(F.min("id").alias("b"))
    edges = links.join(least, ["kind", "link"]).select(F.col("id").alias("a"), "b")
    members = components(edges).select(F.col("node").alias("id"), F.col("component").alias("family"))
    marked = members.join(blocked_ids(obs, blacklist).withColumn("_hit", F.lit(True)), "id", "left")
    families = marked.groupBy("family").agg(F.count("id").alias("n_tokens"), F.coalesce(F.max("_hit"), F.lit(False)).alias("blocked"))
    return members.join(families, "family").select("id", "family", "n_tokens", "blocked")


def suspects(families: DataFrame, obs: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Pending blacklist rows for the members of blocked families that no blacklist row names yet.

    A member's addresses are those of its latest observation. New ids follow the
    largest one in use, handed out by position without passing all rows through one task.
    """
    latest = F.max_by(F.struct("address", "tokenAddress"), F.struct("observed_at", "seq"))
    members = obs.join(families.where("blocked"), "id", "left_semi").groupBy("id").agg(latest.alias("_at")).select("id", "_at.*")
    for column, listed in (("address", "adress"), ("tokenAddress", "tokenAddress")):
        members = members.join(blacklist.select(F.col(listed).alias(column)), column, "left_anti")
    placed = with_position(members.withColumn("_all", F.lit(0)), "_all", ["id"], "_place")
    top = blacklist.agg(F.max("id")).first()[0] or 0
    return placed.select(
        (F.lit(top + 1) + F.col("_place")).cast("long").alias("id"), F.lit("pending").alias("status"), F.col("address").alias("adress"), "tokenAddress"
    )
