"""Ordered scans per key that stay balanced when one key holds a large share of rows.

A window partitioned by key sorts each key's rows in one task, so a key that
holds a third of the table would end up in one task. These helpers
range-partition the rows by ``(key, order...)`` instead: the range bounds are
sampled over the full sort key, so a hot key is cut into several contiguous
chunks of ordinary size. Each chunk runs the window locally, and one small
summary per (key, chunk) carries the state across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchsieve.sources.store import work_root

CHUNK = "_chunk"


def _chunk_count(df: DataFrame, chunks: int | None) -> int:
    if chunks:
        return chunks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def chunked(df: DataFrame, key: str, order: Sequence[str], chunks: int | None = None) -> DataFrame:
    """Range-partition by (key, order) and tag each row with its contiguous chunk number.

    The tagged rows are checkpointed: the rows and their per-chunk summaries
    are read from the same written copy, so both see the same chunk of every
    row even if the range bounds would be sampled again.
    """
    n = _chunk_count(df, chunks)
    work_root(df.sparkSession)
    tagged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).withColumn(
        CHUNK, F.spark_partition_id()
    )
    return tagged.checkpoint()


def _local_window(key: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(key, CHUNK).orderBy(*[F.col(c) for c in order])


def _chunk_window(key: str) -> Window:
    return Window.partitionBy(key).orderBy(CHUNK)


def _join_chunks(local: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join of a per-chunk summary (key, chunk, values); rows with a null key have one too."""
    key = summary.columns[0]
    named = summary.withColumnsRenamed({key: "_chunk_key", CHUNK: "_chunk_no"})
    same = local[key].eqNullSafe(named["_chunk_key"]) & (local[CHUNK] == named["_chunk_no"])
    return local.join(named, same, "left").drop("_chunk_key", "_chunk_no")


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: dict[str, str],
    chunks: int | None = None,
) -> DataFrame:
    """Add, per key in ``order``, the previous row's value of each column.

    ``values`` maps an output column to the input column it lags. The first
    row of a key gets null.
    """
    c = chunked(df, key, order, chunks)
    w = _local_window(key, order)
    rn = "_rn"
    local = c.withColumn(rn, F.row_number().over(w))
    for out, src in values.items():
        local = local.withColumn(out, F.lag(src).over(w))
    sort_key = F.struct(*[F.col(o) for o in order])
    tails = c.groupBy(key, CHUNK).agg(
        *[F.max_by(F.col(src), sort_key).alias(f"_tail_{out}") for out, src in values.items()]
    )
    cw = _chunk_window(key)
    carry = tails.select(
        key, CHUNK, *[F.lag(f"_tail_{out}").over(cw).alias(f"_carry_{out}") for out in values]
    )
    joined = _join_chunks(local, carry)
    for out in values:
        joined = joined.withColumn(
            out, F.when(F.col(rn) == 1, F.col(f"_carry_{out}")).otherwise(F.col(out))
        )
    return joined.drop(rn, CHUNK, *[f"_carry_{out}" for out in values])


def with_running_max(
    df: DataFrame, key: str, order: Sequence[str], value: str, out: str, chunks: int | None = None
) -> DataFrame:
    """Add the running maximum of ``value`` per key in ``order`` (nulls skipped)."""
    c = chunked(df, key, order, chunks)
    w = _local_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = c.withColumn("_local_max", F.max(value).over(w))
    maxima = c.groupBy(key, CHUNK).agg(F.max(value).alias("_chunk_max"))
    before = _chunk_window(key).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(key, CHUNK, F.max("_chunk_max").over(before).alias("_carry"))
    return (
        _join_chunks(local, carry)
        .withColumn(out, F.greatest(F.col("_local_max"), F.col("_carry")))
        .drop("_local_max", "_carry", CHUNK)
    )


def with_position(
    df: DataFrame, key: str | Column, order: Sequence[str], out: str, chunks: int | None = None
) -> DataFrame:
    """Add the 0-based position of each row within its key, in ``order``."""
    c = chunked(df, key, order, chunks)
    w = _local_window(key, order)
    local = c.withColumn("_local", F.row_number().over(w) - 1)
    counts = c.groupBy(key, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = _chunk_window(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        _join_chunks(local, offsets)
        .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_local", "_offset", CHUNK)
    )


def median_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of the known values of each key: the middle one, or the mean of the middle two.

    Only the middle rows are picked from the sorted chunks; no task holds a key's values.
    """
    known = df.select(key, value).where(F.col(value).isNotNull())
    placed = with_position(known, key, [value], "_place")
    counts = known.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_count"))
    joined = placed.join(counts, F.col(key).eqNullSafe(F.col("_key")))
    middle = F.col("_place").between(F.floor((F.col("_count") - 1) / 2), F.floor(F.col("_count") / 2))
    return joined.where(middle).groupBy(key).agg(F.avg(value).alias("median"))
