"""Removal of long byte strings that repeat anywhere in a corpus.

A suffix array of all text would sort every position. Here a difference cover
picks a small sample of positions such that any two equal strings of ``length``
bytes hold, at the same distance from their starts, a sampled position each. The
sample gets ranks first: equal ranks mean equal next bytes. Positions are sorted
one bucket of the rank range at a time, so memory is bounded by a bucket. Only
starts next to a tied sample can repeat; ties between them are then resolved over
the full length, first at the sample and last at the edges it leaves open.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch
from launchsieve.llm.textbytes import rolling, slices, span_hash

#: Text bytes per bucket of ranks and per part of documents.
BUCKET_BYTES = 12_000_000

#: Ranks that a task holds before it deals them to their buckets.
SENT_AT_ONCE = 400_000

#: Text bytes whose ranks are computed at once.
RANKED_BYTES = 1 << 18

#: Rounds in which the edges' buckets are sorted; each round's ranks leave the disk before the next.
ROUNDS = 2

_SENT = "bucket int, known boolean, ranks binary, owners binary, starts binary"
_FOUND = "part int, owners binary, starts binary"


def difference_cover(modulus: int) -> np.ndarray:
    """Residues of which, for every distance, some two lie that far apart modulo ``modulus``."""
    step = max(1, round(math.sqrt(modulus / 2)))
    return np.unique(np.concatenate([np.arange(step), np.arange(step, modulus // 2 + 2 * step, step)]) % modulus)


def covered_runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs that strings of ``length`` at the sorted ``starts`` cover."""
    if not len(starts):
        return starts, starts
    gap = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return starts[np.concatenate([[0], gap + 1])], starts[np.concatenate([gap, [len(starts) - 1]])] + length


def _sampled(modulus: int, need: int) -> Callable:
    cover = np.zeros(modulus, bool)
    cover[difference_cover(modulus)] = True

    def choose(size: int) -> np.ndarray:
        return np.flatnonzero(np.resize(cover, max(0, size - need + 1)))

    return choose


def _tied(length: int) -> Callable:
    return lambda size, ties: ties[ties + length <= size]


def _before(ties: np.ndarray, modulus: int, room: int) -> np.ndarray:
    """Whether each of the first ``room`` starts lies less than a cover's period before one of the ties."""
    near = np.zeros(max(room, int(ties.max(initial=0)) + 1) + 1, np.int32)
    np.add.at(near, np.maximum(ties - modulus + 1, 0), 1)
    np.add.at(near, ties + 1, -1)
    return np.cumsum(near)[:room] > 0


def _open(size: int, ties: np.ndarray, hits: np.ndarray, modulus: int, length: int) -> np.ndarray:
    """Whether each start may repeat, by a tied sample after it, and is not wholly covered by repeats yet."""
    starts = _before(ties, modulus, max(0, size - length + 1))
    low, high = covered_runs(hits, length)
    for a, b in zip(low, high, strict=True):
        starts[a : b - length + 1] = False
    return starts


def _edges(modulus: int, length: int) -> Callable:
    """Open starts, and those that an open start elsewhere may equal."""

    def choose(size: int, ties: np.ndarray, hits: np.ndarray, asked: np.ndarray) -> np.ndarray:
        return np.flatnonzero(_open(size, ties, hits, modulus, length) | _before(asked, modulus, max(0, size - length + 1)))

    return choose


def _starts(column: pa.Array, k: int) -> np.ndarray:
    return np.frombuffer(column[k].as_buffer(), np.uint32).astype(np.int64)


def _release() -> None:
    """Give memory that Arrow keeps for later back to the system: tasks of all steps share their Python processes."""
    pa.default_memory_pool().release_unused()


def _rank(choose: Callable, length: int, buckets: int, turn: int, turns: int):
    """Sends the ranks of the chosen starts to their buckets, each rank at most twice at once.

    Of several turns, each serves an equal range of the ranks.
    """

    def deal(ranks: np.ndarray, owners: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        order, unsorted = np.argsort(ranks), ranks
        ranks = ranks[order]
        first = np.concatenate([[True], ranks[1:] != ranks[:-1]])
        bucket = (ranks >> np.uint64(32)).astype(np.int64) * buckets >> 32
        # The first of equal ranks stands for all; the second goes along so that the tie shows.
        second = ~first & np.concatenate([[False], first[:-1]])
        rows: tuple[list, ...] = ([], [], [], [], [])
        for known, some in ((False, first | second), (True, ~first & ~second)):
            some = np.flatnonzero(some)
            ends = np.searchsorted(bucket[some], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)):
                own = np.sort(order[some[ends[b] : ends[b + 1]]])  # document order compresses better
                sent = b"" if known else unsorted[own].tobytes()
                for column, value in zip(rows, (b, known, sent, owners[own].tobytes(), starts[own].tobytes()), strict=True):
                    column.append(value)
        types = pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()
        yield pa.record_batch([pa.array(c, t) for c, t in zip(rows, types, strict=True)], ["bucket", "known", "ranks", "owners", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, owners, starts, held = [], [], [], 0
            ids, stated = batch.column("owner").to_numpy(), [c for c in ("ties", "hits", "asked") if c in batch.schema.names]
            for part in slices(batch.column("text"), RANKED_BYTES):
                chosen, sums = [], rolling(part.data)
                for k, size in enumerate(np.diff(part.offsets)):
                    chosen.append(choose(int(size), *[_starts(batch.column(c), part.first + k) for c in stated]))
                count = np.array([len(x) for x in chosen])
                at = np.concatenate(chosen).astype(np.int64)
                starts.append(at.astype(np.uint32))
                owners.append(np.repeat(ids[part.first : part.last], count))
                at = at + np.repeat(part.offsets[:-1], count)
                ranks.append(span_hash(sums, at, at + length))
                if turns > 1:
                    due = (ranks[-1] >> np.uint64(32)).astype(np.int64) * turns >> 32 == turn
                    ranks[-1], owners[-1], starts[-1] = ranks[-1][due], owners[-1][due], starts[-1][due]
                held += len(ranks[-1])
                if held >= SENT_AT_ONCE:
                    yield from deal(*map(np.concatenate, (ranks, owners, starts)))
                    ranks, owners, starts, held = [], [], [], 0
            if held:
                yield from deal(*map(np.concatenate, (ranks, owners, starts)))
            _release()

    return run


def _ask(modulus: int, length: int, need: int, buckets: int):
    """Sends the rank of every tied sample; known marks those that an open start depends on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("owner").to_numpy()
            for part in slices(batch.column("text"), RANKED_BYTES):
                sums, sent = rolling(part.data), []
                for k in range(part.first, part.last):
                    a, b = part.offsets[k - part.first : k - part.first + 2]
                    ties, hits = (_starts(batch.column(c), k) for c in ("ties", "hits"))
                    opened = np.concatenate([[0], np.cumsum(_open(int(b - a), ties, hits, modulus, length))])
                    last = len(opened) - 1
                    asks = opened[np.minimum(ties + 1, last)] > opened[np.clip(ties - modulus + 1, 0, last)]
                    sent.append((span_hash(sums, a + ties, a + ties + need), np.full(len(ties), ids[k]), ties.astype(np.uint32), asks))
                ranks, owners, starts, asks = map(np.concatenate, zip(*sent, strict=True))
                bucket = ((ranks >> np.uint64(32)).astype(np.int64) * buckets >> 32) * 2 + asks
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(2 * buckets + 1))
                for b in np.flatnonzero(np.diff(ends)):
                    own = order[ends[b] : ends[b + 1]]
                    blobs = [pa.array([x[own].tobytes()], pa.binary()) for x in (ranks, owners, starts)]
                    yield pa.record_batch([pa.array([b // 2], pa.int32()), pa.array([bool(b % 2)]), *blobs], ["bucket", "known", "ranks", "owners", "starts"])

    return run


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]])


def _ties(parts: int):
    """Sorts one bucket and returns the starts whose rank occurs again, by part of their documents."""

    def run(table: pa.Table) -> pa.Table:
        _release()
        known = table.column("known").to_numpy()
        sent = table.filter(pa.array(~known))
        ranks = _joined(sent, "ranks", np.uint64)
        order = np.argsort(ranks)
        same = ranks[order][1:] == ranks[order][:-1]
        tied = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
        rest = table.filter(pa.array(known))
        owners = np.concatenate([_joined(sent, "owners", np.int64)[tied], _joined(rest, "owners", np.int64)])
        starts = np.concatenate([_joined(sent, "starts", np.uint32)[tied], _joined(rest, "starts", np.uint32)])
        return _by_part(owners, starts, parts)

    return run


def _asked(parts: int):
    """Returns the tied samples of a bucket whose rank some open start depends on."""

    def run(table: pa.Table) -> pa.Table:
        ranks = _joined(table, "ranks", np.uint64)
        wanted = np.unique(_joined(table.filter(table.column("known")), "ranks", np.uint64))
        if not len(wanted):
            return _by_part(np.zeros(0, np.int64), np.zeros(0, np.uint32), parts)
        hit = wanted[np.minimum(np.searchsorted(wanted, ranks), len(wanted) - 1)] == ranks
        return _by_part(_joined(table, "owners", np.int64)[hit], _joined(table, "starts", np.uint32)[hit], parts)

    return run


def _by_part(owners: np.ndarray, starts: np.ndarray, parts: int) -> pa.Table:
    part = owners % parts
    order = np.lexsort((starts, owners, part))
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(ends))
    blobs = [[x[order[ends[p] : ends[p + 1]]].tobytes() for p in full] for x in (owners, starts)]
    return pa.table({"part": pa.array(full, pa.int32()), "owners": pa.array(blobs[0], pa.binary()), "starts": pa.array(blobs[1], pa.binary())})


def _attach(name: str, inner: bool):
    """Adds the found starts of each document as column ``name``; ``inner`` drops documents without any."""

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        _release()
        owners, starts = _joined(found, "owners", np.int64), _joined(found, "starts", np.uint32)
        order = np.lexsort((starts, owners))
        owners, starts = owners[order], starts[order]
        ids = texts.column("owner").to_numpy()
        low, high = np.searchsorted(owners, ids), np.searchsorted(owners, ids, "right")
        if inner:
            keep = high > low
            texts, low, high = texts.filter(pa.array(keep)), low[keep], high[keep]
        own = pa.array([np.unique(starts[a:b]).tobytes() for a, b in zip(low, high, strict=True)], pa.binary())
        return texts.append_column(name, own)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, digests = [], [], []
            for k, text in enumerate(batch.column("text")):
                data = text.as_buffer()
                starts = np.union1d(_starts(batch.column("hits"), k), _starts(batch.column("edges"), k))
                low, high = covered_runs(starts, length)
                left, at = hashlib.sha256(), 0
                for a, b in zip(low.tolist(), high.tolist(), strict=True):
                    left.update(data[at:a])
                    at = b
                left.update(data[at:])
                removed.append(int((high - low).sum()))
                spans.append(np.stack([low, high], 1).tolist())
                digests.append(left.hexdigest())
            yield pa.record_batch(
                [batch.column("owner"), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(digests, pa.string())],
                ["owner", "n_removed", "spans", "kept_sha256"],
            )

    return run


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept_sha256) of every row of ``documents`` (doc_id, text).

    Removes each byte covered by a string of ``length`` bytes that also starts
    elsewhere, in the same document or another; overlapping repeats count, and
    strings never cross documents. ``spans`` lists the maximal removed runs as
    [begin, end) bytes. A null text counts as empty and loses nothing; repeated
    rows repeat each other; an empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "repeated-spans")
    modulus = max(1, length * 5 // 8)
    text = F.coalesce("text", F.lit("")).cast("binary")
    owner = F.abs(F.xxhash64("doc_id", "text") % (1 << 62))
    texts = documents.select(owner.alias("owner"), text.alias("text"))
    docs = documents.select("doc_id", owner.alias("owner"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    docs = scratch.store(docs, "documents")
    size = int(docs.agg(F.sum("n_bytes")).first()[0] or 0)
    parts = max(16, size // BUCKET_BYTES)

    def ties(rows: DataFrame, choose: Callable, need: int, turn: int = 0, turns: int = 1) -> DataFrame:
        return rows.mapInArrow(_rank(choose, need, parts, turn, turns), _SENT).groupBy("bucket").applyInArrow(_ties(parts), _FOUND)

    def joined(rows: DataFrame, found: DataFrame, name: str, inner: bool = False) -> DataFrame:
        rows = rows.withColumn("part", (F.col("owner") % parts).cast("int")) if "part" not in rows.columns else rows
        schema = ", ".join(f"{c} {t}" for c, t in rows.dtypes) + f", {name} binary"
        return rows.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(_attach(name, inner), schema)

    def attach(rows: DataFrame, found: DataFrame, name: str, inner: bool = False) -> DataFrame:
        out = scratch.store(joined(rows, found, name, inner), f"with-{name}")
        scratch.free_shuffles()
        return out

    need = length - modulus + 1
    found = scratch.store(ties(texts, _sampled(modulus, need), need), "ties")
    scratch.free_shuffles()
    marked = attach(texts, found, "ties", inner=True)
    scratch.drop("ties")
    hits = attach(marked, ties(marked, _tied(length), length), "hits")
    asked = hits.mapInArrow(_ask(modulus, length, need, parts), _SENT).groupBy("bucket").applyInArrow(_asked(parts), _FOUND)
    scratch.drop("with-ties")
    asked = attach(hits, asked, "asked")
    scratch.drop("with-hits")
    open_ends = []
    for turn in range(ROUNDS):
        open_ends.append(scratch.store(ties(asked, _edges(modulus, length), length, turn, ROUNDS), f"edges-{turn}"))
        scratch.free_shuffles()
    edges = joined(asked.select("owner", "text", "part", "hits"), reduce(DataFrame.unionByName, open_ends), "edges")
    cut = edges.mapInArrow(_cut(length), "owner long, n_removed long, spans array<array<long>>, kept_sha256 string")
    cut = scratch.store(cut.dropDuplicates(["owner"]), "cut")
    scratch.drop("with-asked")
    scratch.free_shuffles()
    return docs.join(cut, "owner", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.array().cast("array<array<long>>")).alias("spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
