"""Scored history as an append-only log with deletion records.

Each version adds its new snapshots and the tokens whose earlier snapshots it
deletes, so a batch writes in proportion to its own rows. Beside them it keeps one row
of running scores per token, which covers every snapshot older than ``LATENESS`` when
the version was written. Later batches join only what is newer, and read the log
itself just for tokens with a snapshot that comes even later.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve.operators.scoring import running_scores
from launchsieve.sources.store import Attempt, VersionedTables

#: Seconds that an observation may take to arrive before its token's scores are built again from the log.
LATENESS = 600


class Past(NamedTuple):
    """The history that a batch meets: running scores through ``horizon`` (None: of nothing), and the snapshots after it."""

    settled: DataFrame | None
    recent: DataFrame
    horizon: int = 0

    def without(self, tokens: DataFrame) -> Past:
        """The same without the tokens of ``token_id``."""
        settled = None if self.settled is None else self.settled.join(tokens, "token_id", "left_anti")
        return self._replace(settled=settled, recent=self.recent.join(tokens, "token_id", "left_anti"))

    def of(self, tokens: DataFrame) -> Past:
        """The same of the tokens of ``token_id`` only."""
        settled = None if self.settled is None else self.settled.join(tokens, "token_id", "left_semi")
        return self._replace(settled=settled, recent=self.recent.join(tokens, "token_id", "left_semi"))

    def activity(self) -> DataFrame:
        """(token_id, n, latest) over all snapshots."""
        count = F.count(F.lit(1)).alias("n"), F.max("created_timestamp").alias("latest")
        recent = self.recent.groupBy("token_id").agg(*count)
        if self.settled is None:
            return recent
        both = recent.unionByName(self.settled.select("token_id", F.col("n_snapshots").alias("n"), "latest"))
        return both.groupBy("token_id").agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))


class HistoryLog:
    """Append-only history inside a set of versioned tables."""

    def __init__(self, store: VersionedTables):
        self._store = store

    def rows(self, version: int | None = None) -> DataFrame:
        """All snapshots that are left after a version, by default the newest."""
        version = self._store.latest() if version is None else version
        deleted = self._store.read_all("deleted", version).groupBy("token_id").agg(F.max("version").alias("_deleted"))
        added = self._store.read_all("added", version).withColumnRenamed("token_id", "_token")
        kept = added.join(deleted, F.col("_token") == F.col("token_id"), "left").where("_deleted is null or version >= _deleted")
        return kept.drop("token_id", "_deleted", "version").withColumnRenamed("_token", "token_id")

    def past(self, version: int, new: DataFrame) -> Past:
        """The history after a version as a batch with the snapshots ``new`` needs it."""
        horizon = self._store.read("horizon", version).first()[0]
        rows = self.rows(version)
        past = Past(self._store.read("scores", version), rows.where(F.col("created_timestamp") > horizon), horizon)
        late = new.where(F.col("created_timestamp") <= horizon).select("token_id").distinct()
        if late.isEmpty():
            return past
        old = rows.where(F.col("created_timestamp") <= horizon).join(late, "token_id", "left_semi")
        return past._replace(settled=past.settled.join(late, "token_id", "left_anti"), recent=past.recent.unionByName(old))

    def start(self, attempt: Attempt, version: int, history: DataFrame) -> None:
        """Write a first version from a whole history."""
        latest = history.agg(F.max("created_timestamp")).first()[0]
        self.append(attempt, version, Past(None, history.limit(0)), history, history.select("token_id").limit(0), 0 if latest is None else latest)

    def append(self, attempt: Attempt, version: int, past: Past, added: DataFrame, deleted: DataFrame, as_of: int) -> DataFrame:
        """Write a batch's snapshots, the tokens (token_id) whose earlier ones it deletes, and the scores that go with them.

        Returns the snapshots read back.
        """
        number = F.lit(version).cast("long").alias("version")
        added = attempt.write("added", added.select("*", number)).drop("version")
        deleted = attempt.write("deleted", deleted.select("token_id", number)).select("token_id")
        horizon = max(past.horizon, int(as_of) - LATENESS)
        left = past.without(deleted)
        settling = left.recent.select(added.columns).unionByName(added).where(F.col("created_timestamp") <= horizon)
        attempt.write("scores", running_scores(settling, left.settled))
        attempt.write("horizon", added.sparkSession.createDataFrame([(horizon,)], "horizon long"))
        return added
