"""Mixing of sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. Slot i stands at the fractional part of i times
the golden ratio; the source whose share of the cumulative weights covers that
point fills the slot, so every stretch of the mix holds the sources in nearly
their target shares. Each source's documents are shuffled into one stream, cut
into blocks of equal word counts, and its k-th slot takes its k-th block; a
source whose target exceeds its size starts over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch

WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
SHARE = 1.5
#: Most times that a source may be repeated.
MOST = 2.0
BLOCK_WORDS = 4096
STREAM_WORDS = 2_000_000
_CELLS = 1024
_GOLDEN = 0.6180339887498949


def word_count(text: str) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[\x00-\x08\x0E-\x1F\x21-\x{10FFFF}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(number, source, source_size, target) per source of ``sizes`` (source, size).

    Sources in code-point order, null last, weigh WEIGHTS in turn and share SHARE
    times all words. A target stops at MOST times the source's size; what is over
    is shared again by weight until no target is above. One row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    totals = totals.withColumn("number", F.row_number().over(order)).withColumn("weight", F.element_at(weights, F.expr(f"(number - 1) % {len(WEIGHTS)} + 1")))
    # The first sources in order of room per weight fill up; the level of the rest follows from what remains.
    totals = totals.withColumn("most", MOST * F.col("source_size")).withColumn("room", F.col("most") / F.col("weight"))
    every = Window.partitionBy()
    before = Window.orderBy("room", "number").rowsBetween(Window.unboundedPreceding, -1)
    level = (SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    totals = totals.withColumn("level", level)
    first = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "number", "level"))).over(every)
    return totals.withColumn("final", first["level"]).select("number", "source", "source_size", F.least("most", F.coalesce(F.col("final") * F.col("weight"), F.col("most"))).alias("target"))


def _streams(docs: DataFrame, seed: int) -> DataFrame:
    """Adds ``start``: where each document begins in its source's shuffled stream.

    A source is shuffled into strands of bounded size, which follow each other, so
    no task orders a whole source.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.withColumn("strand", F.pmod(place, F.expr(f"source_size div {STREAM_WORDS} + 1")))
    strands = docs.groupBy("number", "strand").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    strands = strands.select("number", "strand", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("number", "strand").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return docs.join(strands, ["number", "strand"]).withColumn("start", F.col("base") + F.col("offset")).drop("strand", "base", "offset")


def _draw(turns: DataFrame, first: int) -> DataFrame:
    """(number, turn, slot): slots from ``first`` on, drawn for the open turns of each source (number, done, turns)."""
    spark = turns.sparkSession
    share = turns.withColumn("open", F.col("turns") - F.col("done"))
    share = share.withColumn("high", F.sum("open").over(Window.orderBy("number")) / F.sum("open").over(Window.partitionBy()))
    share = share.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    slots = int(turns.agg(F.sum(F.col("turns") - F.col("done"))).first()[0] * 1.01) + 16
    cells = share.select("number", "done", "turns", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))).alias("cell"))
    points = spark.range(first, first + slots).select(F.col("id").alias("slot"), F.expr(f"id * {_GOLDEN}D - floor(id * {_GOLDEN}D)").alias("point"))
    placed = points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell").where("point >= low and point < high")
    # Ranks within a source: counts of earlier stretches plus the rank within the stretch.
    placed = placed.select("number", "done", "turns", "slot", F.expr("slot div 100000").alias("stretch"))
    counts = placed.groupBy("number", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("number", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot"))
    placed = placed.withColumn("rank", rank).join(counts, ["number", "stretch"]).withColumn("turn", F.col("done") + F.col("base") + F.col("rank") - 1)
    return placed.where("turn < turns").select("number", "turn", "slot")


def schedule(targets: DataFrame, scratch: Scratch) -> DataFrame:
    """(number, turn, slot): the slot in which each source's turn comes.

    A source with few turns may get fewer slots than it needs; slots are then
    drawn on for the turns still open, until every source has all of its own.
    """
    turns = targets.where("target >= 1 and source_size > 0").select("number", F.lit(0).cast("long").alias("done"), (F.ceil(F.col("target") / BLOCK_WORDS) + 1).alias("turns"))
    drawn, first = [], 1
    while not turns.isEmpty():
        drawn.append(scratch.store(_draw(turns, first), f"slots-{len(drawn)}"))
        ends = drawn[-1].groupBy("number").agg((F.max("turn") + 1).alias("end"), F.max("slot").alias("last"))
        ends = scratch.store(turns.join(ends, "number", "left").withColumn("done", F.coalesce("end", "done")), f"ends-{len(drawn)}")
        first = ends.agg(F.max("last")).first()[0] + 1
        turns = ends.where("done < turns").select("number", "done", "turns")
    return reduce(DataFrame.unionByName, drawn) if drawn else targets.sparkSession.createDataFrame([], "number int, turn long, slot long")


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: one row per stretch of a document in a slot, in the order of ``slot`` and ``at``.

    ``documents`` needs doc_id, source and size (words). Returns doc_id, size,
    source, source_size, target, row (identifies the document's row), slot, at (word of the source's stream), begin and words: the stretch's
    first word in the document and its length. A document that the mix leaves out
    has one row with no slot and 0 words. The order depends only on the rows and
    ``seed``. Documents of size 0 are never taken; an empty table gives an empty mix.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    sizes = scratch.store(documents.select("doc_id", "source", "size", F.monotonically_increasing_id().alias("row")), "sizes")
    targets = scratch.store(source_targets(sizes), "targets")
    known = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    docs = _streams(known.select("row", "doc_id", "size", "d.source", "number", "source_size", "target"), seed)
    # Blocks of every round through the source's stream, as far as the target reaches.
    pieces = docs.withColumn("block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + greatest(size, 1) - 1) div {BLOCK_WORDS})")))
    pieces = pieces.withColumn("round", F.explode(F.expr("sequence(0L, greatest(cast(ceil(target / greatest(source_size, 1)) as long), 1L) - 1)")))
    pieces = pieces.withColumns({
        "at": F.greatest("start", F.col("block") * BLOCK_WORDS),
        "until": F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS, F.expr("cast(target as long) - round * source_size")),
        "turn": F.expr(f"round * ((source_size + {BLOCK_WORDS} - 1) div {BLOCK_WORDS}) + block"),
    }).withColumn("words", F.greatest(F.col("until") - F.col("at"), F.lit(0)))
    # A block is taken in the slot of its turn; without a slot it is left out.
    placed = pieces.join(schedule(targets, scratch), ["number", "turn"], "left").withColumn("words", F.when(F.col("slot").isNull(), 0).otherwise(F.col("words")))
    slot = F.when(F.col("words") > 0, F.col("slot"))
    return placed.select("row", "doc_id", "size", "source", "source_size", "target", slot.alias("slot"), "at", (F.col("at") - F.col("start")).alias("begin"), "words")


def mix_report(documents: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per row of ``documents`` (doc_id, source, text)."""
    mixed = mix_sources(documents.select("doc_id", "source", word_count("text").alias("size")), seed)
    taken = mixed.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
    return taken.drop("row")
