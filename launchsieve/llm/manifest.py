"""Merkle manifest of a dataset: one digest that commits to every row, and a proof for each row.

Rows are the leaves of one tree per source, and the roots of these trees are the leaves
of a last tree. Proofs come from pointer jumping: a node first holds its siblings and
points to its parent; each self-join appends what the node pointed to holds and takes
over its pointer, so the distance doubles and a tree of any height takes a few joins.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve.functions.ordered import with_position
from launchsieve.llm.scratch import Scratch

ARITY = 3
STEP = 6  # levels that are built at once, from blocks of ARITY ** STEP nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SOURCES = -1  # the tree over the sources' roots


def digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf(fields: list[Column]) -> Column:
    """Digest of a row's values, each behind its length in bytes so that no two rows read alike; ``-`` stands for null."""
    texts = [field.cast("string") for field in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _width(level: Column) -> Column:
    """Nodes of the tree on a level, from the number on the block's first."""
    return F.ceil(F.col("width") / F.pow(F.lit(ARITY), level)).cast("long")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, place, width, digest, row) in blocks, each with the digests of the ``STEP`` levels above it."""
    size = ARITY**STEP
    members = F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")

    def above(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(last) - 1) / ARITY).cast("int"))
        return F.concat(levels, F.array(F.transform(runs, lambda r: digest(F.array_join(F.slice(last, r * ARITY + 1, ARITY), "")))))

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(STEP)), F.array(F.col("members.digest")), above)
    blocks = nodes.groupBy("tree", "width", F.floor(F.col("place") / size).alias("block")).agg(members)
    return blocks.withColumn("levels", levels)


def _siblings(blocks: DataFrame, base: int) -> DataFrame:
    """(node, to, path, row, digest) of the blocks' nodes that have a parent; ``path`` holds the siblings on both sides.

    A node below its source's root points to that root's place in the tree of sources.
    """
    level, place, at = F.col("level"), F.col("place"), F.col("at")
    before = at % ARITY

    def joined(start: Column, length: Column) -> Column:
        return F.unhex(F.array_join(F.slice("digests", start, length), ""))

    sides = joined(at - before + 1, before).alias("left"), joined(at + 2, ARITY - 1 - before).alias("right")
    each = (
        blocks.select("tree", "width", "block", "members", F.posexplode(F.slice("levels", 1, STEP)).alias("level", "digests"))
        .where(_width(level) > 1)
        .select("*", F.posexplode("digests").alias("at", "digest"))
        .withColumn("place", F.col("block") * F.pow(F.lit(ARITY), STEP - level).cast("long") + F.col("at"))
    )
    up = _node(F.col("tree"), level + base + 1, F.floor(place / ARITY))
    ends = (_width(level + 1) == 1) & (F.col("tree") != SOURCES)
    row = F.when(level == 0, F.get("members", F.col("at"))["row"])
    return each.select(
        _node(F.col("tree"), level + base, place).alias("node"),
        F.when(ends, _node(F.lit(SOURCES), F.lit(0), F.col("tree"))).otherwise(up).alias("to"),
        F.array(F.struct(*sides)).alias("path"),
        row.alias("row"),
        "digest",
    )


def _grow(leaves: DataFrame, scratch: Scratch, name: str) -> tuple[DataFrame, DataFrame, int]:
    """Nodes with a parent, roots (tree, digest) and the greatest height of the trees over leaves (tree, place, width, digest, row)."""
    widest = leaves.agg(F.max("width")).first()[0] or 1
    nodes, roots, base = [], [leaves.where("width = 1").select("tree", "digest")], 0
    while True:
        blocks = scratch.store(_blocks(leaves.where("width > 1")), f"{name}-{base}")
        nodes.append(_siblings(blocks, base))
        levels = blocks.select("tree", "width", "block", F.posexplode("levels").alias("level", "digests"))
        ended = (_width(F.col("level")) == 1) & (_width(F.col("level") - 1) > 1)
        roots.append(levels.where(ended).select("tree", F.get("digests", F.lit(0)).alias("digest")))
        base += STEP
        if widest <= ARITY**base:
            break
        nobody = F.lit(None).cast(leaves.schema["row"].dataType).alias("row")
        width = _width(F.lit(STEP))
        top = levels.where((F.col("level") == STEP) & (width > 1)).withColumn("digest", F.get("digests", F.lit(0)))
        leaves = top.select("tree", F.col("block").alias("place"), width.alias("width"), "digest", nobody)
    return _union(nodes), _union(roots), _height(widest)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _height(width: int) -> int:
    levels = 0
    while width > 1:
        width, levels = ceil(width / ARITY), levels + 1
    return levels


def _jump(nodes: DataFrame, ahead: DataFrame) -> DataFrame:
    """Each node with the path and pointer of the one it points to appended; nodes that point to a root stay as they are."""
    next_ = ahead.select(F.col("node").alias("to"), F.col("to").alias("further"), F.col("path").alias("rest"))
    path = F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest"))
    kept = [c for c in nodes.columns if c not in ("to", "path")]
    return nodes.join(next_, "to", "left").select(*kept, F.coalesce("further", "to").alias("to"), path.alias("path"))


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Root digest and proof of every row, and whether the row as received still leads to the root.

    ``docs`` has the columns ``FIELDS``; others are ignored. Rows are ordered by
    source (null first) and doc_id; equal rows may change places, which changes no
    digest. ``received`` names a column with the text to verify; without it the text
    itself is. Gives doc_id, leaf, subroot (of the row's source), root, proof_sha256
    (digest of all siblings from the leaf to the root), folded_root (the root that the
    received row leads to) and verified. Without rows the result is empty.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    arrived = F.col(received) if received else F.col("text")
    rows = docs.select(
        "doc_id", "source", leaf([F.col(c) for c in FIELDS]).alias("digest"), leaf([F.col(c) for c in FIELDS[:-1]] + [arrived]).alias("received")
    )
    rows = scratch.store(rows, "leaves")
    sources = rows.groupBy("source").agg(F.count(F.lit(1)).alias("width")).withColumn("all", F.lit(0))
    sources = scratch.store(with_position(sources, "all", ["source"], "tree").drop("all"), "sources")
    placed = with_position(rows, "source", ["doc_id", "digest"], "place")
    placed = placed.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    leaves = placed.select("tree", "place", "width", "digest", F.struct("doc_id", "received").alias("row"))
    leaves = scratch.store(leaves, "placed")

    nodes, subroots, height = _grow(leaves, scratch, "sources-trees")
    subroots = scratch.store(subroots, "subroots")
    nothing = F.lit(None).cast("int")
    tops = subroots.select(
        F.lit(SOURCES).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(sources.count()).cast("long").alias("width"), "digest", nothing.alias("row")
    )
    top_nodes, root, top_height = _grow(tops, scratch, "last-tree")
    root = (root.first() or {"digest": ""})["digest"]

    inner = scratch.store(nodes.where("row is null").drop("row", "digest").unionByName(top_nodes.drop("row", "digest")), "paths-0")
    rounds = ceil(log2(max(1, height + top_height)))
    for step in range(rounds):
        ahead = inner.where((F.col("node.tree") == SOURCES) | (F.col("node.level") > 2**step))
        inner = scratch.store(_jump(inner, ahead), f"paths-{step + 1}")
        scratch.drop(f"paths-{step}")
    below = nodes.where("row is not null").select(F.col("node.tree").alias("tree"), "row", "digest", "to", "path")
    alone = leaves.where("width = 1").select(
        "tree",
        "row",
        "digest",
        _node(F.lit(SOURCES), F.lit(0), F.col("tree")).alias("to"),
        F.array().cast(nodes.schema["path"].dataType).alias("path"),
    )
    proofs = _jump(below.unionByName(alone), inner)

    def text(side: Column) -> Column:
        return F.lower(F.hex(side))

    fold = F.aggregate("path", F.col("row.received"), lambda done, level: digest(F.concat(text(level["left"]), done, text(level["right"]))))
    proof = digest(F.array_join(F.transform("path", lambda level: F.concat(text(level["left"]), text(level["right"]))), ""))
    return (
        proofs.join(subroots.withColumnRenamed("digest", "subroot"), "tree")
        .select(F.col("row.doc_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"), proof.alias("proof_sha256"), fold.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
