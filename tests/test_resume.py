"""Streams and batch jobs that stop and go on."""

import tempfile

import pytest
from pyspark.sql import functions as F

from launchsieve import catalog
from launchsieve.functions.ordered import with_previous
from launchsieve.plans.history import HistoryLog
from launchsieve.sources import tables as T
from launchsieve.sources.store import Attempt, VersionedTables
from launchsieve.streaming import jobs as streams
from tests.compare import assert_same
from tests.conftest import data_dir


def test_stream_ingest_goes_on_with_more_input(spark):
    """The second run brings late rows and rows of the last window of the first."""
    folder = data_dir("sf0.001")
    rows = T.observations(spark, folder).where(F.col("arrived_at").isNotNull())
    rows = rows.where(F.col("seq") < 40).cache()  # all within the ten minutes that rows may be late
    later = F.col("seq") % 3 == 0
    tokens, history = T.tokens(spark, folder).limit(0), T.snapshots(spark, folder).limit(0)

    def run(path, root):
        found, scored = streams.ingest(spark, path, tokens, history, root)
        return sorted(r.id for r in found.select("id").collect()), scored.count()

    whole, parts, root = (tempfile.mkdtemp(prefix="resume-") for _ in range(3))
    rows.write.parquet(f"{whole}/in")
    rows.where(~later).write.parquet(f"{parts}/in")
    run(f"{parts}/in", root)
    rows.where(later).write.mode("append").parquet(f"{parts}/in")
    assert run(f"{parts}/in", root) == run(f"{whole}/in", tempfile.mkdtemp(prefix="resume-"))


def test_previous_value_of_null_keys_does_not_depend_on_chunks(spark):
    rows = spark.range(40).select(F.when(F.col("id") % 2 == 0, "a").alias("k"), "id")
    found = [
        {r.id: r.before for r in with_previous(rows, "k", ["id"], {"before": "id"}, chunks).collect()} for chunks in (1, 16)
    ]
    assert found[0] == found[1] == {i: i - 2 if i > 1 else None for i in range(40)}


def test_stopped_backfill_goes_on_from_its_last_commit(spark, monkeypatch):
    folder, root, commits, commit = data_dir("sf0.001"), tempfile.mkdtemp(prefix="resume-"), [], Attempt.commit

    def stop_at_third(attempt):
        if len(commits) == 2:
            raise KeyboardInterrupt
        commits.append(attempt)
        return commit(attempt)

    def run():
        return catalog.backfill_ingest(spark, folder, batch_seconds=1800, root=root, segment_batches=3)

    monkeypatch.setattr(Attempt, "commit", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        run()
    assert VersionedTables(spark, root).committed_versions() == [0, 1]
    monkeypatch.setattr(Attempt, "commit", commit)
    whole = catalog.backfill_ingest(spark, folder, batch_seconds=1800)
    assert_same(run().toPandas(), whole.toPandas(), ["id"])


def test_committed_batches_are_skipped_and_the_next_goes_on(spark):
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="resume-")
    catalog.screen_and_stage(spark, folder, root)
    store = VersionedTables(spark, root)
    first = HistoryLog(store).rows().count(), store.read("staging").count()
    files = store.read("staging").inputFiles()
    assert catalog.screen_and_stage(spark, folder, root).inputFiles() == files
    catalog.screen_and_stage(spark, folder, root, batch_id=1)
    assert store.committed_versions() == [0, 1, 2]
    assert HistoryLog(store).rows().count() > first[0] and store.read("staging").count() >= first[1]


def test_one_attempt_wins_a_version(spark):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="resume-"))
    one, two = store.attempt(0), store.attempt(0)
    one.write("t", spark.range(1))
    two.write("t", spark.range(2))
    assert two.commit() and not one.commit()
    assert store.read("t").count() == 2
