"""Exact deduplication over an extendible-hash index on shared files.

Texts are compared without white space. Copies collapse before they are moved:
a hash table keyed by a 64-bit hash and the text itself compares the bytes of
texts whose hashes collide. The index of distinct texts is an extendible hash:
its directory doubles until no bucket is overfull, buckets that fit stay whole,
and each bucket is a key range of the index files that one task owns. Documents
find their bucket in the directory and look up their text's entry there.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch

#: Distinct texts per bucket above which the bucket splits.
BUCKET_ENTRIES = 20_000
#: A split beyond this many spare bits means equal hashes, which no split parts.
SPARE_BITS = 4
_ID_RANGE = "18446744073709551616BD"


def without_space(text: str) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def text_digest(text: str) -> Column:
    """SHA-256 of the text without ASCII white space, in lowercase hex."""
    return F.sha2(without_space(text), 256)


class Index(NamedTuple):
    """Entries filed by bucket, and the directory that names the bucket of each range of leading key bits."""

    entries: DataFrame
    directory: DataFrame
    bits: int

    def place(self, keyed: DataFrame) -> DataFrame:
        """Adds ``bucket`` to rows with a ``key``, by the directory."""
        return keyed.withColumn("cell", F.shiftrightunsigned("key", 64 - self.bits)).join(self.directory, "cell").drop("cell")


def _directory(keys: DataFrame) -> tuple[DataFrame, int]:
    """(cell, bucket): the bucket of each range of leading key bits, split until none is overfull."""
    bits = max(1, -(-keys.count() // BUCKET_ENTRIES)).bit_length() + SPARE_BITS
    cells = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("cell")).count()
    levels = cells.select("cell", "count", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
    fits = levels.groupBy("depth", "prefix").agg(F.sum("count").alias("entries")).where((F.col("entries") <= BUCKET_ENTRIES) | (F.col("depth") == bits))
    depths = levels.join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    return depths.select("cell", F.expr(f"shiftleft(shiftright(cell, {bits} - depth), {bits} - depth)").alias("bucket")), bits


def build_index(documents: DataFrame, scratch: Scratch) -> Index:
    """Index of (bucket, key, digest, keep_id, group_size), one entry per distinct text."""
    texts = documents.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("points"), without_space("text").alias("body"))
    # One number that ranks the copies: more code points first, then the smaller doc_id.
    rank = F.expr(f"cast(points as decimal(12,0)) * {_ID_RANGE} - cast(doc_id as decimal(20,0))").cast("decimal(38,0)")
    entries = texts.groupBy(F.xxhash64("body").alias("key"), "body").agg(F.max(rank).alias("best"), F.count("*").alias("group_size"))
    keep = F.expr(f"cast(round(best / {_ID_RANGE}) as decimal(12,0)) * {_ID_RANGE} - best").cast("long")
    entries = scratch.store(entries.select("key", F.unhex(F.sha2("body", 256)).alias("digest"), keep.alias("keep_id"), "group_size"), "entries")
    directory, bits = _directory(entries.select("key"))
    index = Index(entries, scratch.store(directory, "directory"), bits)
    filed = index.place(entries).repartitionByRange("bucket").sortWithinPartitions("bucket", "key")
    index = index._replace(entries=scratch.store(filed, "index"))
    scratch.drop("entries")
    return index


def look_up(documents: DataFrame, index: Index) -> DataFrame:
    """Each row's entry: (doc_id, keep_id, group_size, kept, text_sha256); a row whose bucket lacks its text gives none."""
    asked = documents.select("doc_id", without_space("text").alias("body"))
    asked = index.place(asked.select("doc_id", F.xxhash64("body").alias("key"), F.unhex(F.sha2("body", 256)).alias("digest")))
    found = asked.join(index.entries, ["bucket", "key", "digest"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``documents`` (doc_id, text).

    Rows whose texts are equal without white space form a group; the one with the
    most code points stays, then the one with the smallest doc_id. A null text
    counts as empty. A row without doc_id stays only where no row of its group has
    one. Repeated rows count each and share one verdict; an empty table gives an
    empty result.
    """
    return look_up(documents, build_index(documents, Scratch(documents.sparkSession, "exact-dedup")))
