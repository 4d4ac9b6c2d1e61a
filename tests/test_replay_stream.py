"""Batch replays against a literal batch loop, and streams against their batch jobs."""

import json
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from launchsieve import catalog
from launchsieve import schemas as S
from launchsieve.plans import batch_jobs as jobs
from launchsieve.plans import replay
from launchsieve.sources import tables as T
from launchsieve.sources.store import VersionedTables

from .compare import assert_same
from .conftest import data_dir


def _tokens_equal(a: pd.DataFrame, b: pd.DataFrame):
    a = a.sort_values("id").reset_index(drop=True)[S.TOKEN_COLUMNS]
    b = b.sort_values("id").reset_index(drop=True)[S.TOKEN_COLUMNS]
    assert list(a["id"]) == list(b["id"])
    assert_same(a, b, ["id"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_batch_loop(spark, scale):
    folder = data_dir(scale)
    tokens_df, history = T.tokens(spark, folder), T.snapshots(spark, folder)
    log = replay.log_batches(T.observations(spark, folder), 1800)
    cal = replay.calendar_of(log)
    base = jobs.snapshot_id_base(history, log)
    fast_tokens, fast_history = replay.replay(tokens_df, history, log, cal, base)
    work = tempfile.mkdtemp(prefix="loop-")
    cur_t, cur_h = tokens_df, history
    for k, b in enumerate(cal.starts):
        batch = log.filter(F.col("_b") == int(b)).drop("_b")
        nt, nh = jobs.ingest_batch(cur_t, cur_h, batch, int(cal.as_of[k]), id_base=base)
        nh.write.parquet(f"{work}/h{k}")
        cur_h = spark.read.parquet(f"{work}/h{k}")
        nt.write.parquet(f"{work}/t{k}")
        cur_t = spark.read.parquet(f"{work}/t{k}")
    _tokens_equal(fast_tokens.toPandas(), cur_t.toPandas())
    assert sorted(r["id"] for r in fast_history.collect()) == sorted(r["id"] for r in cur_h.collect())


def test_backfill_resumes_and_stream_matches(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="backfill-")
    log = replay.log_batches(T.observations(spark, folder), 5)
    store = VersionedTables(spark, root)
    first, _ = replay.backfill(store, T.tokens(spark, folder), T.snapshots(spark, folder), log, 5)
    again, _ = replay.backfill(store, T.tokens(spark, folder), T.snapshots(spark, folder), log, 5)
    assert store.committed_versions() == [0, 1]
    batch = first.toPandas()
    _tokens_equal(again.toPandas(), batch)
    streamed = catalog.stream_ingest(spark, folder, tempfile.mkdtemp(prefix="stream-ingest-"))
    _tokens_equal(streamed.toPandas(), batch)


def test_ingest_commit_skips_a_committed_batch(spark):
    folder = data_dir("sf0.001")
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="ingest-"))
    t1, h1 = jobs.ingest_batch(T.tokens(spark, folder), T.snapshots(spark, folder), T.observations(spark, folder), 1772420400)
    assert store.commit(7, {"snapshots": h1, "tokens": t1})
    assert not store.commit(7, {"snapshots": h1, "tokens": t1})
    tokens_after = store.read("tokens")
    remaining = store.read("snapshots")
    assert remaining.join(
        T.tokens(spark, folder).join(tokens_after, "id", "left_anti").select(F.col("id").alias("token_id")), "token_id"
    ).count() == 0


def test_streams_equal_their_batch_jobs(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="land-")
    landed = catalog.stream_land_pairs(spark, folder, root)
    rerun = catalog.stream_land_pairs(spark, folder, root)
    batch = catalog.land_pair_feed(spark, folder)
    assert landed.count() == rerun.count() == batch.count()
    key = ["response_id", "pos"]
    assert landed.join(batch, key, "left_anti").count() == 0

    dedup_root = tempfile.mkdtemp(prefix="dedup-")
    dedup = catalog.stream_feed_dedup(spark, folder, dedup_root)
    expected = catalog.dedup_first(spark, folder)
    assert_same(dedup.toPandas(), expected.toPandas(), ["batch_start", "id"])
    assert_same(catalog.stream_feed_dedup(spark, folder, dedup_root).toPandas(), expected.toPandas(), ["batch_start", "id"])

    export_root = tempfile.mkdtemp(prefix="export-")
    want = catalog.feed_to_store(spark, folder)
    exp = {(r["batch_start"], r["chunk"]): json.loads(r["doc"]) for r in want.collect()}
    for _ in range(2):
        docs = catalog.stream_feed_export(spark, folder, export_root).collect()
        got = {(r["batch_start"], r["chunk"]): json.loads(r["doc"]) for r in docs}
        assert len(docs) == len(got) and got == exp

    snaps = catalog.stream_snapshots(spark, folder, tempfile.mkdtemp(prefix="snaps-"))
    built = catalog.build_snapshots(spark, folder)
    cols = [c for c in built.columns if c != "id"]
    assert_same(snaps.select(*cols).toPandas(), built.select(*cols).toPandas(), ["seq"])


def test_stream_ingest_restart_keeps_final_state(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="stream-restart-")
    first = catalog.stream_ingest(spark, folder, root).toPandas()
    second = catalog.stream_ingest(spark, folder, root).toPandas()
    _tokens_equal(second, first)


def test_segmented_backfill_equals_one_segment(spark):
    folder = data_dir("sf0.001")
    log = replay.log_batches(T.observations(spark, folder), 5)
    whole_store = VersionedTables(spark, tempfile.mkdtemp(prefix="whole-"))
    whole, _ = replay.backfill(whole_store, T.tokens(spark, folder), T.snapshots(spark, folder), log, 5)
    parts_store = VersionedTables(spark, tempfile.mkdtemp(prefix="parts-"))
    parts, _ = replay.backfill(
        parts_store, T.tokens(spark, folder), T.snapshots(spark, folder), log, 5, segment_batches=600
    )
    assert len(parts_store.committed_versions()) > 1
    _tokens_equal(parts.toPandas(), whole.toPandas())


def test_stream_ingest_over_several_micro_batches(spark):
    import time

    from launchsieve.streaming import jobs as streams

    folder = data_dir("sf0.001")
    obs = T.read_table(spark, folder, "observations")
    src = tempfile.mkdtemp(prefix="obs-files-")
    edges = obs.select(F.percentile_approx(F.unix_seconds("arrived_at"), [0.25, 0.5, 0.75])).first()[0]
    bounds = [None, *edges, None]
    for i in range(4):
        part = obs
        if bounds[i] is not None:
            part = part.filter(F.unix_seconds("arrived_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.unix_seconds("arrived_at") <= bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.1)
    root = tempfile.mkdtemp(prefix="stream-multi-")
    streamed, _ = streams.ingest(
        spark, src, T.tokens(spark, folder), T.snapshots(spark, folder), root, files_per_trigger=1
    )
    store = VersionedTables(spark, f"{root}/state")
    assert len(store.committed_versions()) >= 4
    log = replay.log_batches(T.observations(spark, folder), 5)
    batch, _ = replay.backfill(
        VersionedTables(spark, tempfile.mkdtemp(prefix="bf-")), T.tokens(spark, folder), T.snapshots(spark, folder), log, 5
    )
    _tokens_equal(streamed.toPandas(), batch.toPandas())


def test_streamed_rejects_equal_batch_rejects(spark):
    from launchsieve.streaming import jobs as streams

    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="land-rejects-")
    pairs, rejects = streams.land_pairs(spark, T.table_path(folder, "pair_responses"), root)
    batch = catalog.feed_rejects(spark, folder)
    key = ["response_id", "pos"]
    assert_same(rejects.toPandas(), batch.toPandas(), key)
    assert pairs.count() == catalog.land_pair_feed(spark, folder).count()
