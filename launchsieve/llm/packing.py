"""Batches with little padding: optimal length buckets and token budgets.

Dynamic programming over the histogram of all lengths picks the bucket bounds
that minimise padding; documents of a bucket then form batches that stay within
the token budget when each is padded to the bucket's bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch

BUCKETS = 12
BATCH_TOKENS = 65_536
#: Lengths above this are told apart to one part in this many, which bounds the histogram.
FINE = 128
#: Documents of a bucket are batched in groups of about this many.
GROUP_ROWS = 20_000


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds (from ``lengths``, ascending) of at most ``buckets`` buckets with the least total padding."""
    n = len(lengths)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # cost[j]: least padded tokens of the first j lengths; the real tokens are the same for every choice.
    cost = np.concatenate([[0.0], np.full(n, np.inf)])
    choices = []
    for _ in range(min(buckets, n)):
        best, cut = cost.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            total = cost[:j] + lengths[j - 1] * (before[j] - before[:j])
            i = int(total.argmin())
            if total[i] < best[j]:
                best[j], cut[j] = total[i], i
        cost = best
        choices.append(cut)
    bounds, j = [], n
    for cut in reversed(choices):
        if cut[j] != j:
            bounds.append(int(lengths[j - 1]))
            j = int(cut[j])
    return bounds[::-1]


def pack(documents: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(doc_id, tokens, bucket, padded_to, batch, place) per row of ``documents`` (doc_id, tokens).

    ``batch`` names the batch, ``place`` counts its rows from 0. A batch holds as
    many documents as fit the budget at the bucket's bound; one that is longer
    than the budget has a batch of its own. Null tokens count as 0; such
    documents lie in the first bucket. Repeated rows are placed one by one; an
    empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    docs = scratch.store(documents.select("doc_id", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens")), "lengths")
    step = F.expr(f"cast(power(2, greatest(floor(log2(greatest(tokens, 1))) - {FINE.bit_length() - 1}, 0)) as long)")
    docs = docs.withColumn("step", step).withColumn("rounded", F.expr("(tokens + step - 1) div step * step")).drop("step")
    histogram = sorted((r.rounded, r["count"]) for r in docs.groupBy("rounded").count().collect())
    lengths, counts = (np.array([h[k] for h in histogram], np.int64) for k in (0, 1))
    bounds = bucket_bounds(lengths, counts, buckets) or [0]
    ends = np.searchsorted(lengths, bounds, "right")
    held = np.diff(np.concatenate([[0], np.concatenate([[0], np.cumsum(counts)])[ends]]))
    numbers = [F.when(F.col("rounded") <= b, F.lit(k)) for k, b in enumerate(bounds)]
    docs = docs.withColumn("bucket", F.coalesce(*numbers))
    at = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket") + 1)
    docs = docs.withColumn("padded_to", at(bounds)).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), at(held // GROUP_ROWS + 1)))
    rows = F.greatest(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1)), F.lit(1)).cast("long")
    number = F.row_number().over(Window.partitionBy("bucket", "part").orderBy(F.xxhash64("doc_id"), "doc_id")) - 1
    docs = docs.withColumn("number", number).withColumn("rows", rows)
    return docs.select("doc_id", "tokens", "bucket", "padded_to", F.expr("concat_ws('-', bucket, part, number div rows)").alias("batch"), F.expr("number % rows").alias("place"))
