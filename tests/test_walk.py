"""The walk over tokens, and how often a replay shuffles the observation log."""

import tempfile

import pytest
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.plans import ledger, replay, screening
from launchsieve.plans.history import Past
from launchsieve.sources.store import write_table
from launchsieve.streaming import jobs as streams

from .rows import frame, observation, token

START = 1_772_420_000


def _log(spark):
    """Twelve observations of each of three tokens, every one of them delivered twice."""
    rows = [
        observation(id=f"t{i}", seq=20 * i + n, observed_at=START + 5 * n, created_timestamp=START - 60) for i in range(3) for n in range(12)
    ]
    log = frame(spark, S.OBSERVATION_DDL, rows + rows).withColumn("arrived_at", F.timestamp_seconds("observed_at"))
    return replay.log_batches(log, 5)


def _stored(spark):
    return frame(spark, S.TOKEN_DDL, [token(id="t0"), token(id="old")]), frame(spark, S.SNAPSHOT_DDL, [])


@pytest.fixture
def small_frames(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "4")
    yield
    spark.conf.set(name, before)


def test_a_token_is_walked_once_in_order_however_its_rows_are_cut(spark, small_frames):
    rows = spark.range(40).select(F.concat(F.lit("t"), F.col("id") % 3).alias("id"), F.lit(0).alias("kind"), (-F.col("id")).alias("b"))
    walked = replay.walk_tokens(rows, lambda tid, held: [(tid, str(held["b"]))], "id string, seen string").collect()
    assert {r["id"]: r["seen"] for r in walked} == {f"t{i}": str(sorted(-n for n in range(40) if n % 3 == i)) for i in range(3)}
    assert len(walked) == 3


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_replay_shuffles_the_log_once(spark):
    log, (tokens, history) = _log(spark), _stored(spark)
    cal = replay.calendar_of(log)
    replayed, left = replay.replay(tokens, history, log, cal, 0)
    assert "hashpartitioning(seq" not in _plan(replayed) + _plan(left)
    assert left.count() == 36 and {r["id"] for r in replayed.collect()} == {"t0", "t1", "t2", "old"}


def test_only_repeated_observations_are_shuffled_whole(spark, monkeypatch):
    log = _log(spark).dropDuplicates(["seq"])
    log = log.unionByName(log.where("seq in (3, 25)")).unionByName(log.where("seq = 3"))
    shuffled, drop = [], type(log).dropDuplicates
    monkeypatch.setattr(type(log), "dropDuplicates", lambda df, *keys: shuffled.append(df.count()) or drop(df, *keys))
    found = [r["seq"] for r in replay.stored_rows(log).collect()]
    assert shuffled == [5]
    assert sorted(found) == [20 * i + n for i in range(3) for n in range(12)]


def test_accounts_take_the_stored_observations(spark):
    log, (tokens, history) = _log(spark), _stored(spark)
    cal = replay.calendar_of(log)
    stored = replay.stored_rows(log)
    given = ledger.batch_accounts(tokens, Past(None, history), log, cal, 1, admitted=stored).orderBy("batch_start").collect()
    assert given == ledger.batch_accounts(tokens, Past(None, history), log, cal, 1).orderBy("batch_start").collect()
    assert [(r["observed"], r["admitted"]) for r in given] == [(3, 3)] * 12


def test_only_picked_observations_are_joined(spark, monkeypatch):
    log, (tokens, history) = _log(spark), _stored(spark)
    cal, admitted = replay.calendar_of(log), replay.stored_rows(log)
    stored = []
    monkeypatch.setattr(screening, "write_table", lambda df, path: stored.append(write_table(df, path)) or stored[-1])
    new, nothing = replay.snapshots_of(admitted, 0), frame(spark, S.STAGING_DDL, [])
    _, staged = screening.screen_changes(tokens, nothing, Past(None, history), admitted, new, cal, 0)
    assert {r["id"] for r in staged.collect()} == {"t0", "t1", "t2"}
    assert [df.columns for df in stored] == [["snapshot"]] and stored[0].count() == 3


def test_landing_a_micro_batch_caches_nothing(spark, monkeypatch):
    log, (tokens, history) = _log(spark).drop("_b"), _stored(spark)
    source = tempfile.mkdtemp(prefix="observations-")
    log.write.mode("append").parquet(source)
    cached = []
    persist = type(log).persist
    monkeypatch.setattr(type(log), "persist", lambda df, *level: cached.append(df) or persist(df, *level))
    streamed, left = streams.ingest(spark, source, tokens, history, tempfile.mkdtemp(prefix="landing-"))
    assert not cached and left.count() == 36 and streamed.count() == 4
