"""Exact Jaccard join of documents on word shingles.

Sets are indexed by their rarest shingles (a prefix whose length follows from the
threshold), and the index lists keep each entry's set size and position, so whole
runs of entries that cannot reach the threshold are skipped before any set is
read. A short sketch of every set then rules out nearly all pairs that do not
link, so only the sets of the remaining pairs are built and sent. Answers are derived from similar sets: every list first compares its
members with one pivot, members that link with it share its answers, and only
members that no pivot has settled are compared with each other. A group of
thousands of near copies therefore costs a few comparisons per member, not one
per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.graph import components
from launchsieve.llm.scratch import Scratch
from launchsieve.llm.textbytes import Slice, mix, shingles, slices, words

CELL_BITS = 20
PARTS = 16
PIVOT_ROUNDS = 1
#: Entries on either side in a list that are tried before an entry is kept without trial.
NEIGHBOURS = 32
MEMBERS_PER_TASK = 512
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 16
#: Bits, as a power of two, of the map that marks the documents whose sets are compared.
MARK_BITS = 24

_COUNTS = "slice int, counts binary"
_SETS = f"doc_id long, n_shingles long, set_id long, sketch array<long>, {_COUNTS}"
_ENTRIES = "token long, set_id long, n int, pos int"


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, hash) of distinct shingles sorted by both, and the set size of each document of the slice."""
    documents = part.last - part.first
    doc, code = shingles(words(part), documents, size)
    order = np.argsort(code)
    order = order[np.argsort(doc[order].astype(np.uint16), kind="stable")]
    doc, code = doc[order], code[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])
    return doc[new], code[new], np.bincount(doc[new], minlength=documents)


def _set_ids(code: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One 64-bit id per document; equal sets have equal ids."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(code ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(count)
    return mix(sums[ends] - sums[ends - count] + count.astype(np.uint64)).view(np.int64)


def sketches(doc: np.ndarray, code: np.ndarray, documents: int) -> np.ndarray:
    """Per document, whether an odd number of its distinct shingles falls on each bit.

    Two sketches differ in no more bits than their sets differ in shingles.
    """
    out = np.zeros(documents * SKETCH_WORDS, np.uint64)
    bit = np.uint64(1) << (code & np.uint64(63))
    np.bitwise_xor.at(out, doc * SKETCH_WORDS + (code >> np.uint64(6)).astype(np.int64) % SKETCH_WORDS, bit)
    return out.view(np.int64)


def _summarise(size: int):
    """Set size, id and sketch of each document, and how often the shingles of each hash cell occur in the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                doc, code, count = shingle_sets(part, size)
                cells += np.bincount((code >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
                ids = batch.column("doc_id")[part.first : part.last]
                none = pa.nulls(len(ids))
                sketch = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * SKETCH_WORDS, sketches(doc, code, len(ids)))
                yield pa.record_batch(
                    [ids, pa.array(count.astype(np.int64)), pa.array(_set_ids(code, count)), sketch, none.cast(pa.int32()), none.cast(pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "sketch", "slice", "counts"],
                )
        none = pa.nulls(PARTS, pa.int64())
        if cells.any():
            blobs = [x.tobytes() for x in np.minimum(cells, 65535).astype(np.uint16).reshape(PARTS, -1)]
            columns = [none, none, none, pa.nulls(PARTS, pa.list_(pa.int64())), pa.array(range(PARTS), pa.int32()), pa.array(blobs, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_id", "sketch", "slice", "counts"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the count blocks of each slice; keeps one running block per slice."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, blob in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
            total[k] = total.get(k, np.int64(0)) + np.frombuffer(blob.as_buffer(), np.uint16)
    yield pa.record_batch([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["slice", "counts"])


def _levels(tables: DataFrame) -> np.ndarray:
    """Frequency level of every hash cell over all documents; a fixed-size array."""
    summed = tables.where("slice is not null").select("slice", "counts").repartition(PARTS, "slice").mapInArrow(_add_up, _COUNTS)
    cells = np.zeros((PARTS, (1 << CELL_BITS) // PARTS), np.int64)
    for row in summed.collect():
        cells[row.slice] = np.frombuffer(row.counts, np.int64)
    cells = cells.reshape(-1)
    return np.minimum(cells * 1024 // max(1, int(cells.mean())), 65535).astype(np.uint16)


def _index(size: int, percent: int, levels: np.ndarray):
    """Index entries of each distinct set: its rarest shingles, enough that linked sets share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                doc, code, count = shingle_sets(part, size)
                ids = _set_ids(code, count)
                once = np.zeros(len(count), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                keep = once[doc]
                doc, code = doc[keep], code[keep]
                token = (levels[(code >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(48)) | (code >> np.uint64(16))
                order = np.argsort(token)
                order = order[np.argsort(doc[order].astype(np.uint16), kind="stable")]
                doc, token = doc[order], token[order]
                own = np.where(once, count, 0)
                pos = np.arange(len(doc)) - (np.cumsum(own) - own)[doc]
                keep = pos <= (count - -(-percent * count // 100))[doc]
                doc = doc[keep]
                yield pa.record_batch(
                    [pa.array(token[keep].view(np.int64)), pa.array(ids[doc]), pa.array(count[doc].astype(np.int32)), pa.array(pos[keep].astype(np.int32))],
                    ["token", "set_id", "n", "pos"],
                )

    return run


def _promising(token: np.ndarray, n: np.ndarray, pos: np.ndarray, percent: int) -> np.ndarray:
    """Entries with a near neighbour in their list that sizes and positions do not rule out.

    Entries of long lists and at either end of the batch stay, as they may have partners further off.
    """
    keep = np.zeros(len(token), bool)
    keep[: NEIGHBOURS + 1] = keep[-NEIGHBOURS - 1 :] = True
    for d in range(1, min(NEIGHBOURS + 2, len(token))):
        same = token[d:] == token[:-d]
        if d <= NEIGHBOURS:
            same &= (100 + percent) * np.minimum(n[:-d] - pos[:-d], n[d:] - pos[d:]) >= percent * (n[:-d] + n[d:])
        keep[:-d] |= same
        keep[d:] |= same
    return keep


def _shared_lists(percent: int):
    """From entries sorted by token, size and set: those with a neighbour of a size that could link, each once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, joined = None, False
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            token, own = table.column("token").to_numpy(), table.column("set_id").to_numpy()
            new = np.concatenate([[True], (token[1:] != token[:-1]) | (own[1:] != own[:-1])])
            table, token = table.filter(pa.array(new)), token[new]
            n = table.column("n").to_numpy().astype(np.int64)
            near = (token[1:] == token[:-1]) & (100 * n[:-1] >= percent * n[1:])
            keep = np.concatenate([[joined], near]) | np.concatenate([near, [False]])
            held, joined = table.slice(len(token) - 1), bool(keep[-1])
            keep &= _promising(token, n, table.column("pos").to_numpy(), percent)
            yield from table.slice(0, len(token) - 1).filter(pa.array(keep[:-1])).combine_chunks().to_batches()
        if held is not None and joined:
            yield from held.combine_chunks().to_batches()

    return run


def _marks(documents: DataFrame) -> np.ndarray:
    """A fixed-size bit map with the bit of every ``mark`` set."""
    words = documents.groupBy(F.expr("mark div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros((1 << MARK_BITS) // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint8)


def _sorted_sets(size: int, marks: np.ndarray):
    """Sets of the documents whose mark is set; now and then one more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column("mark").to_numpy()
            text = batch.column("text").filter(pa.array((marks[mark >> 3] >> (mark & 7).astype(np.uint8) & 1).astype(bool)))
            for part in slices(text):
                _, code, count = shingle_sets(part, size)
                ends = np.cumsum(count)
                blobs = [code[a:b].tobytes() for a, b in zip(ends - count, ends, strict=True)]
                yield pa.record_batch([pa.array(_set_ids(code, count)), pa.array(blobs, pa.binary())], ["set_id", "codes"])

    return run


def _overlaps(percent: int):
    """Compares each pivot, which comes first, with the members that follow it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = None
        for batch in batches:
            a, b, linked = [], [], []
            for hub, member, blob in zip(batch.column("pivot").to_pylist(), batch.column("member").to_pylist(), batch.column("codes"), strict=True):
                codes = np.frombuffer(blob.as_buffer(), np.uint64)
                if member is None:
                    pivot = codes.copy()
                    continue
                at = np.searchsorted(pivot, codes)
                both = int((pivot[np.minimum(at, len(pivot) - 1)] == codes).sum())
                a.append(hub)
                b.append(member)
                linked.append(100 * both >= percent * (len(pivot) + len(codes) - both))
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    return run


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, linked) of the pairs; a task holds one pivot's set and streams the members past it."""
    dealt = pairs.select(F.col("a").alias("pivot"), F.col("b").alias("member"))
    stars = dealt.groupBy("pivot").agg((F.count("*") / MEMBERS_PER_TASK + 1).cast("int").alias("tasks"))
    # Only the few pivots with very many members need several tasks.
    dealt = dealt.join(stars.where("tasks > 1"), "pivot", "left")
    dealt = dealt.select("pivot", F.pmod(F.xxhash64("member"), F.coalesce("tasks", F.lit(1))).cast("int").alias("share"), "member", F.col("member").alias("set_id"))
    heads = stars.select("pivot", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("share"), F.lit(None).cast("long").alias("member"), F.col("pivot").alias("set_id"))
    rows = heads.unionByName(dealt).join(sets, "set_id").select("pivot", "share", "member", "codes")
    rows = rows.repartition("pivot", "share").sortWithinPartitions("pivot", "share", F.col("member").asc_nulls_first())
    return rows.mapInArrow(_overlaps(percent), "a long, b long, linked boolean")


def _reachable(percent: int, n: str, pos: str, m: str, at: str) -> str:
    """SQL: sets of sizes n and m whose first common shingle stands at pos and at may still reach the threshold."""
    return f"least({n} - {pos}, {m} - {at}) >= {percent} * ({n} + {m}) / {100 + percent}D - 1e-6"


def _close(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), each with whether the sketches and sizes of its sets leave room for a link."""
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("set_id").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"n_{side}")), side)
    apart = "aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (n, k) -> n + k)"
    return pairs.select("a", "b", F.expr(f"{100 + percent} * {apart} <= {100 - percent} * (n_a + n_b)").alias("close"))


def shingle_join(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``documents`` needs doc_id and text; other columns are ignored. Returns
    (doc_id, n_shingles, component_id): the size of the set and the smallest
    doc_id reachable over links. Words are runs without ASCII white space,
    compared with A-Z lower-cased. A document with fewer than ``size`` words has
    its whole word sequence as one shingle; one without words, or with a null
    text, has none and links with nothing. Every input row gives one output row,
    repeated rows too; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "shingle-join")
    texts = documents.select("doc_id", "text")
    summary = scratch.store(texts.mapInArrow(_summarise(size), _SETS), "summary")
    levels = _levels(summary)
    docs = summary.where("slice is null").select("doc_id", "n_shingles", "set_id")
    entries = texts.mapInArrow(_index(size, percent, levels), _ENTRIES)
    lists = entries.repartition("token").sortWithinPartitions("token", "n", "set_id").mapInArrow(_shared_lists(percent), _ENTRIES)
    lists = scratch.store(lists, "lists")
    scratch.free_shuffles()
    known = summary.where("slice is null").select("set_id", "n_shingles", "sketch").join(lists.select("set_id").distinct(), "set_id", "left_semi")
    known = scratch.store(known.dropDuplicates(["set_id"]), "known")
    first = docs.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS)).alias("mark")

    def sets_of(pairs: DataFrame) -> DataFrame:
        """(set_id, codes) of the sets in the pairs, built from one document each."""
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        marks = _marks(first.join(ids, "set_id").select(mark))
        return texts.select(mark, "text").mapInArrow(_sorted_sets(size, marks), "set_id long, codes binary")

    labels, compared, tried = None, None, None
    central = scratch.store(lists.groupBy("set_id").agg((F.count("*") / F.max("n")).alias("weight")), "central")
    for turn in range(PIVOT_ROUNDS + 1):
        at = lists.join(central, "set_id")
        if compared is None:
            at = at.withColumns({"component": F.col("set_id"), "used": F.lit(False)})
        else:
            pivots = tried.select(F.col("a").alias("set_id"), F.lit(True).alias("used")).distinct()
            at = at.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").join(pivots, "set_id", "left")
            at = at.withColumns({"component": F.coalesce("component", "set_id"), "used": F.coalesce("used", F.lit(False))})
        best = F.min(F.struct("used", -F.col("weight"), "set_id", "n", "pos", "component"))
        open_lists = at.groupBy("token").agg(best.alias("p"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
        if turn < PIVOT_ROUNDS:
            pairs = at.join(open_lists, "token").where("component <> p.component and " + _reachable(percent, "n", "pos", "p.n", "p.pos"))
            pairs = pairs.select(F.col("p.set_id").alias("a"), F.col("set_id").alias("b"))
        else:
            left = at.join(open_lists.select("token"), "token")
            right = left.select("token", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "pos", "component")])
            pairs = left.join(right, "token").where(
                f"set_id < other_set_id and component <> other_component and 100 * least(n, other_n) >= {percent} * greatest(n, other_n) and "
                + _reachable(percent, "n", "pos", "other_n", "other_pos")
            ).select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))
        pairs = pairs.distinct()
        if compared is not None:
            done = tried.select("a", "b").unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        pairs = scratch.store(_close(pairs, known, percent), f"pairs-{turn}")
        if pairs.isEmpty():
            if turn == 0:
                labels = docs.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        pairs = pairs.where("close").select("a", "b")
        found = scratch.store(_compare(pairs, sets_of(pairs), percent), f"compared-{turn}")
        scratch.free_shuffles()
        compared = found if compared is None else compared.unionByName(found)
        labels = scratch.store(components(compared.where("linked").select("a", "b"), scratch, f"links-{turn}"), f"labels-{turn}")
    scratch.drop("known", "lists")
    grouped = docs.where("n_shingles > 0").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.join(least, "component").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(docs.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
