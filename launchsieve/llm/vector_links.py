"""Near-duplicate vectors by collision counting over one-dimensional projections.

Every vector is projected on many random directions. Two vectors with a high
cosine fall into each other's window on nearly every projection, so the number of
projections on which they collide, counted around each vector, tells candidates
apart; only pairs that reach a count calibrated for recall are verified with exact
cosines. Counting takes place among the vectors that share a cell on several
further projections. There are as many such projections as keep the number of
chance partners in a cell constant, and as many tables of cells as recall at the
threshold asks for, so the work per vector grows far slower than their number.
Tight groups collapse into balls beforehand: all members of a ball link with each
other, so thousands of near copies cost one comparison each instead of one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.graph import components
from launchsieve.llm.scratch import Scratch
from launchsieve.llm.textbytes import mix

PROJECTIONS = 24
#: Half the window in which two vectors collide, in standard deviations at the cosine asked for.
WINDOW = 2.0
#: Width of a cell on each projection that brings vectors together, in the same unit.
CELL = 4.5
#: Chance partners that a vector should meet in a cell.
PARTNERS = 50
#: Share of the pairs at the threshold that must share a cell in some table.
MET = 0.98
#: Share of the pairs at the threshold that must reach the count of collisions.
RECALL = 0.995
#: Balls hold vectors within this cosine of their centre.
BALL = 0.998
#: Vectors of a cell that are compared at once; fuller cells are compared block by block.
BLOCK = 2048
_STEP = 0.04
_SLACK = 1e-9
#: Columns that hold the steps of eight projections each.
_PACKED = [f"steps_{k}" for k in range(PROJECTIONS // 8)]


def collisions_needed(recall: float = RECALL) -> int:
    """The highest count that this share of the pairs at the threshold reaches."""
    chance = math.erf(WINDOW / math.sqrt(2))
    reached, count = 0.0, PROJECTIONS + 1
    while reached < recall:
        count -= 1
        reached += math.comb(PROJECTIONS, count) * chance**count * (1 - chance) ** (PROJECTIONS - count)
    return count


def _unit_rows(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows and their unit vectors in double precision."""
    rows = [(i, x) for i, x in enumerate(column.to_pylist()) if x is not None and len(x) == dimensions and None not in x]
    if not rows:
        return np.zeros(0, np.int64), np.zeros((0, dimensions))
    at, values = np.array([i for i, _ in rows]), np.array([x for _, x in rows], np.float64)
    peak = abs(values).max(1)
    good = np.isfinite(values).all(1) & (peak > 0)
    values = values[good] / peak[good, None]
    return at[good], values / np.sqrt((values * values).sum(1))[:, None]


def _vectors(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), np.float64) for x in column])


def _balls(dimensions: int):
    """Groups the vectors of a batch around centres; each row names its centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, unit = _unit_rows(batch.column("embedding"), dimensions)
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[at]
            centre = np.full(len(at), -1)
            # Vectors of a ball are neighbours in a sorted projection, so each centre looks at a short stretch.
            line = unit @ _directions(dimensions)[0]
            order = np.argsort(line)
            reach = np.sqrt(2 - 2 * BALL) * np.linalg.norm(_directions(dimensions)[0]) + _SLACK
            ends = np.searchsorted(line[order], line[order] + reach, "right")
            for k, i in enumerate(order):
                if centre[i] < 0:
                    near = order[k : ends[k]]
                    near = near[centre[near] < 0]
                    near = near[unit[near] @ unit[i] >= BALL]
                    centre[near] = i
                    centre[i] = i
            radius = np.arccos(np.clip((unit * unit[centre]).sum(1), -1, 1))
            radius[centre == np.arange(len(at))] = 0
            vectors = pa.array([x.tobytes() for x in unit], pa.binary())
            yield pa.record_batch([pa.array(ids), pa.array(ids[centre]), pa.array(radius), vectors], ["vec_id", "ball", "radius", "unit"])

    return run


def _directions(dimensions: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((PROJECTIONS, dimensions))


def cell_tables(vectors: int, chord: float) -> tuple[int, int]:
    """Projections per cell and number of tables for so many vectors, linked within ``chord``."""

    def together(distance: float) -> float:
        x = CELL * chord / distance
        return math.erf(x / math.sqrt(2)) - math.sqrt(2 / math.pi) / x * (1 - math.exp(-x * x / 2))

    depth = max(1, math.ceil(math.log(max(1, vectors / PARTNERS)) / -math.log(together(math.sqrt(2)))))
    return depth, math.ceil(math.log(1 - MET) / math.log(1 - together(chord) ** depth))


def _deal(dimensions: int, chord: float, depth: int, tables: int):
    """Each ball once per table: its cell there, and its steps on the counted projections packed into longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(12)
        lines = draw.standard_normal((tables, dimensions, depth))
        shifts = draw.random((tables, depth))
        odd = draw.integers(1, 1 << 62, (tables, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _vectors(batch.column("unit"))
            steps = np.clip(np.round(unit @ _directions(dimensions).T / _STEP) + 128, 0, 255).astype(np.uint8)
            packed = [pa.array(x) for x in np.ascontiguousarray(steps).view(np.int64).T]
            for k in range(tables):
                place = np.floor(unit @ lines[k] / (CELL * chord) + shifts[k]).astype(np.int64).view(np.uint64)
                cell = mix((place * odd[k]).sum(1) + np.uint64(k)).view(np.int64)
                yield pa.record_batch([pa.array(cell), batch.column("ball"), batch.column("radius"), *packed], ["cell", "ball", "radius", *_PACKED])

    return run


def _collide(chord: float, largest: float):
    """Pairs of a group (cell, low, high) that collide on enough projections; groups arrive whole, one after another."""
    needed = collisions_needed()
    widest = math.ceil(WINDOW * (chord + 2 * largest) / _STEP + 1)

    def pairs(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        steps = np.stack([table.column(c).to_numpy() for c in _PACKED], 1).view(np.uint8)
        order = np.lexsort((steps[:, 0], group))
        steps, group = steps[order], group[order]
        ball, radius, share, low, high = (table.column(c).to_numpy()[order] for c in ("ball", "radius", "share", "low", "high"))
        at, ahead = np.arange(len(group)), 0
        # Rows are sorted by the first projection, so a row is done once the next one lies outside its window.
        while len(at):
            ahead += 1
            at = at[: np.searchsorted(at, len(group) - ahead)]
            at = at[(group[at] == group[at + ahead]) & (steps[at + ahead, 0] - steps[at, 0] <= widest)]
            i = at[(low[at] == high[at]) | (share[at] != share[at + ahead])]
            one, two = steps[i], steps[i + ahead]
            reach = np.ceil(WINDOW * (chord + radius[i] + radius[i + ahead]) / _STEP + 1)
            i = i[(np.maximum(one, two) - np.minimum(one, two) <= reach.astype(np.uint8)[:, None]).sum(1) >= needed]
            if len(i):
                a, b = ball[i], ball[i + ahead]
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in ("cell", "low", "high")], 1)
            group = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(1))])
            whole = int(np.searchsorted(group, group[-1]))
            yield from pairs(table.slice(0, whole), group[:whole])
            held = table.slice(whole)
        if held is not None:
            yield from pairs(held, np.zeros(len(held), np.int64))

    return run


def _settle(angle: float):
    """Exact check of two balls: certain if all their members link, dropped if none can."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            dot = np.einsum("ij,ij->i", _vectors(batch.column("x")), _vectors(batch.column("y")))
            slack = batch.column("slack").to_numpy()
            far = np.arccos(np.clip(dot, -1, 1))
            certain = np.where(slack == 0, dot >= np.cos(angle), far + slack <= angle - _SLACK)
            keep = certain | ((slack > 0) & (far - slack <= angle + _SLACK))
            out = batch.select(["a", "b", "members_a", "members_b"]).append_column("certain", pa.array(certain))
            yield out.filter(pa.array(keep))

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors found with at least this cosine, component_id
    is the smallest vec_id reachable over links, and kept marks it. Vectors that
    are null, zero, or hold null or non-finite components link with nothing.
    vec_id is taken to be unique; of repeated ids one row stays. An empty table
    gives an empty result. Every link returned is verified; the cells and windows may miss a
    small share of the links near the threshold.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-links")
    rows = vectors.select("vec_id", "embedding").dropDuplicates(["vec_id"])
    size = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions, angle = (size.n if size else 1), math.acos(cosine)
    chord = math.sqrt(2 - 2 * cosine)
    grouped = rows.mapInArrow(_balls(dimensions), "vec_id long, ball long, radius double, unit binary")
    grouped = scratch.store(grouped, "members")
    sizes = grouped.groupBy("ball").agg(F.count("*").alias("members"), F.max("radius").alias("radius"))
    balls = grouped.where("vec_id = ball").select("ball", "unit").join(sizes, "ball").select("ball", "members", "radius", "unit")
    balls = scratch.store(balls, "balls")
    largest = float(balls.agg(F.max("radius")).first()[0] or 0.0)
    depth, tables = cell_tables(balls.count(), chord)
    packed = ", ".join(f"{c} long" for c in _PACKED)
    dealt = balls.mapInArrow(_deal(dimensions, chord, depth, tables), f"cell long, ball long, radius double, {packed}")
    full = dealt.groupBy("cell").count().where(F.col("count") > BLOCK).select("cell", F.expr(f"cast(count div {BLOCK} as int)").alias("last"))
    full = scratch.store(full, "full-cells")
    last = F.coalesce("last", F.lit(0))
    dealt = dealt.join(full, "cell", "left").withColumn("share", F.pmod(F.xxhash64("ball"), last + 1).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    dealt = dealt.select("cell", F.least("share", "other").alias("low"), F.greatest("share", "other").alias("high"), "share", "ball", "radius", *_PACKED)
    dealt = dealt.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    near = scratch.store(dealt.mapInArrow(_collide(chord, largest), "a long, b long").distinct(), "near")
    one, two = (balls.toDF(x, f"members_{x}", f"radius_{x}", unit) for x, unit in (("a", "x"), ("b", "y")))
    near = near.join(one, "a").join(two, "b").withColumn("slack", F.col("radius_a") + F.col("radius_b"))
    near = scratch.store(near.mapInArrow(_settle(angle), "a long, b long, members_a long, members_b long, certain boolean"), "settled")
    pairs = near.select(F.col("a").alias("ball"), F.col("b").alias("other"), F.col("members_b").alias("members"), "certain")
    pairs = pairs.unionByName(near.select(F.col("b").alias("ball"), F.col("a").alias("other"), F.col("members_a").alias("members"), "certain"))
    # Balls that link only in part are settled member by member.
    partly = pairs.where("not certain").select("ball", "other")
    one = grouped.select("ball", F.col("vec_id").alias("a"), F.col("unit").alias("x"))
    two = grouped.select(F.col("ball").alias("other"), F.col("vec_id").alias("b"), F.col("unit").alias("y"))
    single = partly.join(one, "ball").join(two, "other").select("a", "b", "x", "y").mapInArrow(_verify(cosine), "a long, b long")
    single = scratch.store(single, "single")
    edges = pairs.where("certain").select(F.col("ball").alias("a"), F.col("other").alias("b")).unionByName(single)
    edges = edges.unionByName(grouped.select(F.col("vec_id").alias("a"), F.col("ball").alias("b")))
    labels = components(edges, scratch).withColumnRenamed("node", "vec_id")
    whole = pairs.where("certain").groupBy("ball").agg(F.sum("members").alias("whole"))
    some = single.groupBy(F.col("a").alias("vec_id")).agg(F.count("*").alias("some"))
    links = grouped.select("vec_id", "ball").join(sizes.select("ball", "members"), "ball").join(whole, "ball", "left").join(some, "vec_id", "left")
    links = links.select("vec_id", (F.col("members") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("some", F.lit(0))).alias("links"))
    out = rows.select("vec_id").join(links, "vec_id", "left").join(labels, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _verify(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dot = np.array([np.frombuffer(x.as_buffer()) @ np.frombuffer(y.as_buffer()) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)])
            yield batch.select(["a", "b"]).filter(pa.array(dot >= cosine, pa.bool_()))

    return run
