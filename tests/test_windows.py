"""Windows of the feed streams stay on disk once, whatever the restarts; versions appear at once or not at all.

All responses are made up for the tests.
"""

import datetime as dt
import json
import tempfile
import time

from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.config import HOME_CHAIN_ID
from launchsieve.operators import feed
from launchsieve.sources.store import MARKER, VersionedTables
from launchsieve.streaming import jobs as streams

START = dt.datetime(2026, 3, 2, tzinfo=dt.UTC)


def _responses(spark, rows):
    pair = lambda name: {"id": name, "chainId": HOME_CHAIN_ID, "mint_authority": False, "freeze_authority": False}
    values = [(n, START + dt.timedelta(seconds=at), json.dumps({"data": [pair(i) for i in ids]})) for n, at, ids in rows]
    return spark.createDataFrame(values, S.struct_of(S.RESPONSE_DDL))




def _windows(rows):
    return sorted((int(r["batch_start"].timestamp() - START.timestamp()), r["id"]) for r in rows)


def test_windows_are_delivered_once_with_and_without_new_input(spark):
    source, root = tempfile.mkdtemp(prefix="responses-"), tempfile.mkdtemp(prefix="windows-")
    _responses(spark, [(1, 0, "ab"), (2, 3, "ac"), (3, 40, "a"), (4, 44, "d")]).coalesce(1).write.mode("append").parquet(source)
    first = [(0, "a"), (0, "b"), (0, "c"), (40, "a"), (40, "d")]
    for _ in range(2):
        assert _windows(streams.feed_dedup(spark, source, root).collect()) == first
    time.sleep(1.1)
    # Response 5 comes for a window that the end of the first run closed.
    _responses(spark, [(5, 43, "e"), (6, 46, "a"), (7, 90, "f")]).coalesce(1).write.mode("append").parquet(source)
    both = [*first, (45, "a"), (90, "f")]
    for _ in range(2):
        assert _windows(streams.feed_dedup(spark, source, root).collect()) == both
    files = spark.read.option("recursiveFileLookup", "true").schema("batch_start timestamp, id string").parquet(f"{root}/windows")
    assert _windows(files.where("id is not null").collect()) == both


def test_exported_documents_are_on_disk_once(spark):
    source, root = tempfile.mkdtemp(prefix="responses-"), tempfile.mkdtemp(prefix="export-")
    _responses(spark, [(1, 0, "ab"), (2, 60, "c")]).coalesce(1).write.mode("append").parquet(source)
    for _ in range(3):
        assert streams.feed_export(spark, source, root).count() == 2
    files = spark.read.option("recursiveFileLookup", "true").schema("doc string").parquet(f"{root}/windows")
    assert files.where("doc is not null").count() == 2


def test_a_string_with_an_objects_text_is_no_pair(spark):
    body = json.dumps({"data": ['{"id":"c"}', {"id": "d"}, 7, None]})
    landed = feed.land_feed(spark.createDataFrame([(1, START, body)], S.struct_of(S.RESPONSE_DDL)))
    found = {r["pos"]: (r["id"], r["reason"]) for r in landed.collect()}
    assert found == {0: (None, "missing_id"), 1: ("d", None), 2: (None, "missing_id"), 3: (None, "missing_id")}
    last = feed.last_pair(spark.createDataFrame([(1, START, json.dumps({"data": [{"id": "d"}, '{"id":"c"}']}))], S.struct_of(S.RESPONSE_DDL)))
    assert [(r["pos"], r["id"]) for r in last.collect()] == [(1, None)]


def test_a_marker_half_written_by_another_writer_does_not_count(spark):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="marker-"))
    one, two = store.attempt(0), store.attempt(0)
    one.write("t", spark.range(1))
    two.write("t", spark.range(2))
    fs = store._fs
    draft = fs.fs.create(fs._Path(f"{store._vdir(0)}/.{MARKER}-unfinished"), False)
    assert not store.is_committed(0)
    assert one.commit() and not two.commit()
    draft.close()
    assert store.read("t").agg(F.count("*")).first()[0] == 1
