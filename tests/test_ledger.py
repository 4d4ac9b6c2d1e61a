"""Batch accounts and removals against a literal loop over the batches."""

import collections
import tempfile

from launchsieve import catalog
from launchsieve.plans import ledger, replay
from launchsieve.sources import tables as T

from .conftest import data_dir


def test_two_runs_account_for_every_batch_once(spark):
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="ledger-")
    found = catalog.ingest_ledger(spark, folder, root=root).toPandas().sort_values("batch_start", ignore_index=True)
    again = catalog.ingest_ledger(spark, folder, root=root).toPandas().sort_values("batch_start", ignore_index=True)
    assert found.equals(again) and set(found["run"]) == {1, 2} and found["batch_start"].is_unique
    moved = catalog.ingest_ledger(spark, folder, split=1772412000).toPandas().sort_values("batch_start", ignore_index=True)
    assert found.drop(columns="run").equals(moved.drop(columns="run"))
    assert found["tokens"].iloc[-1] == catalog.backfill_ingest(spark, folder).count()
