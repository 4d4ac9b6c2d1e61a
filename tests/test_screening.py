"""The screening cycle over many batches against a literal loop of its jobs."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from launchsieve import catalog
from launchsieve import schemas as S
from launchsieve.operators import tiers, words
from launchsieve.plans import batch_jobs as jobs
from launchsieve.plans import replay, screening
from launchsieve.plans.history import HistoryLog
from launchsieve.sources import tables as T
from launchsieve.sources.store import VersionedTables

from .compare import assert_same
from .conftest import data_dir


def _loop(spark, tokens_df, history, staging, log, base):
    """Ingest and shortlist batch by batch; gives tokens, staging and the shared words of each batch."""
    work, cal, shared = tempfile.mkdtemp(prefix="screen-loop-"), replay.calendar_of(log), {}
    for k, (b, as_of) in enumerate(zip(cal.starts.tolist(), cal.as_of.tolist(), strict=True)):
        ingested, history = jobs.ingest_batch(tokens_df, history, log.where(F.col("_b") == b).drop("_b"), as_of, id_base=base)
        history.write.parquet(f"{work}/h{k}")
        ingested.write.parquet(f"{work}/i{k}")
        history, ingested = spark.read.parquet(f"{work}/h{k}"), spark.read.parquet(f"{work}/i{k}")
        shared[b] = sorted((r["word"] for r in words.word_frequency(tiers.classify(ingested, as_of)).collect()), key=str.encode)
        marked, staged = jobs.shortlist(ingested, staging, as_of)
        marked.write.parquet(f"{work}/t{k}")
        staged.write.parquet(f"{work}/s{k}")
        tokens_df, staging = spark.read.parquet(f"{work}/t{k}"), spark.read.parquet(f"{work}/s{k}")
    return tokens_df, staging, shared


@pytest.mark.parametrize("scale,seconds", [("sf0.001", 900), ("odd", 1800)])
def test_screening_equals_a_loop_over_its_jobs(spark, scale, seconds):
    folder = data_dir(scale)
    tokens_df, history, staging = T.tokens(spark, folder), T.snapshots(spark, folder), T.staging(spark, folder)
    # Fewer staged tokens at the start leave more to pick.
    staging = staging.where(F.crc32("id") % 2 == 0)
    log = replay.log_batches(T.observations(spark, folder), seconds).cache()
    base = jobs.snapshot_id_base(history, log)
    want_tokens, want_staging, want_words = _loop(spark, tokens_df, history, staging, log, base)

    store = VersionedTables(spark, tempfile.mkdtemp(prefix="screen-"))
    nothing = F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("array<string>").alias("shared_words")
    replay.start_state(store, tokens_df, history, {"staged": staging.select(*nothing, *S.STAGING_COLUMNS)})
    starts, carry = sorted(r["_b"] for r in log.select("_b").distinct().collect()), None
    middle = starts[len(starts) // 2]
    for part in (log.where(F.col("_b") < middle), log.where(F.col("_b") >= middle)):
        before = store.latest()
        carry = int(replay.apply_log(store, before, before + 1, part, base, carry, cycle=screening.screen_changes).as_of[-1])

    staged = store.read_all("staged")
    assert_same(staged.select(*S.STAGING_COLUMNS).toPandas(), want_staging.toPandas(), ["id"])
    assert_same(store.read("tokens").toPandas(), want_tokens.toPandas(), ["id"])
    new = staged.where("window_start is not null").select(F.unix_seconds("window_start").alias("b"), "shared_words").collect()
    assert len({r["b"] for r in new}) > 1
    assert all(list(r["shared_words"]) == want_words[r["b"]] for r in new)
    assert HistoryLog(store).rows().groupBy("id").count().where("count > 1").isEmpty()
    log.unpersist()


def test_streamed_screening_restarts(spark):
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="stream-screen-")
    first = catalog.stream_screen(spark, folder, root).toPandas()
    again = catalog.stream_screen(spark, folder, root).toPandas()
    assert_same(again, first, ["id"])
    added = catalog.stream_screen_windows(spark, folder, root)
    stored = T.staging(spark, folder).toPandas()
    assert_same(pd.concat([stored, added.drop("window_start", "shared_words").toPandas()]), first, ["id"])
