"""The full screening cycle replayed batch by batch: ingest, classify, boost, stage.

Tokens affect each other only through the words that the picks of one batch
share, and a pick leaves the screen at once: every token in a top tier is staged in
the batch that puts it there. So the replay needs no job per batch:

1. A Python step walks each token through the events of the ingest replay
   and gives the token as the screen meets it after each batch that changes it.
2. Tiers are set on all of these rows at once; the first stageable row of each of a
   token's lives (from insertion to purge) is a pick.
3. Words are counted and matched among the picks of each batch.
"""

from __future__ import annotations

from bisect import bisect, bisect_left, bisect_right
from collections.abc import Callable
from itertools import groupby
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.config import DEFAULTS, PRIORITY_STAGED, PRIORITY_UNCLASSIFIED, Thresholds
from launchsieve.operators import tiers, words
from launchsieve.plans import replay
from launchsieve.plans.history import Past
from launchsieve.sources.store import run_folder, work_root, write_table

#: Rows of the walk besides those of the ingest replay: a stored token's scores, its settled running scores, one snapshot.
KIND_SCORES, KIND_SETTLED, KIND_SNAPSHOT = 3, 4, 5

#: Window start and shared words of a staged row; both are null on rows staged before the replay.
STAGED_COLUMNS = ["window_start", "shared_words", *S.STAGING_COLUMNS]

_SEEN_DDL = (
    "id string, life int, living boolean, k long, snapshot long, fdv double, weighted_avg_composite_score double, "
    "cumulative_composite_growth double, priority_level double, internal_update_timestamp long, touched long"
)


def _seen_fn(cal: replay.Calendar, t: Thresholds) -> Callable[[str, dict[str, list]], list[list]]:
    """Walks one token: a row of ``_SEEN_DDL`` after each batch that may change its tier.

    ``life`` counts insertions, ``living`` marks the life that lasts to the end, ``snapshot``
    names the observation that the fields come from (-1: the stored token), and
    ``touched`` is the life's last batch that updated or rescored the token.
    """
    events_of = replay._lifecycle_fn(cal, t, True, events=True)
    starts, rate, unclassified = cal.starts.tolist(), t.decay_per_hour / 3600, PRIORITY_UNCLASSIFIED
    kind_batch, kind_scores, kind_settled, kind_snapshot = replay.KIND_BATCH, KIND_SCORES, KIND_SETTLED, KIND_SNAPSHOT

    def known(v) -> float | None:
        return None if v is None or v != v else float(v)

    class Scores:
        """Decayed average and growth of the snapshots added so far, in any order of arrival."""

        def __init__(self):
            self.held, self.latest, self.weight, self.weighted, self.growth, self.any = [], None, 0.0, 0.0, 0.0, False

        def change(self, at: int, to: int) -> float:
            if at < 0 or to >= len(self.held):
                return 0.0
            before, after = self.held[at][2], self.held[to][2]
            return (after - before) / before * 100 if before and after is not None else 0.0

        def add(self, time: int, snapshot: int, score: float | None) -> None:
            at = bisect(self.held, (time, snapshot))
            self.growth -= self.change(at - 1, at)
            self.held.insert(at, (time, snapshot, score))
            self.growth += self.change(at - 1, at) + self.change(at, at + 1)
            if self.latest is None or time > self.latest:
                fade = 1.0 if self.latest is None else exp(-rate * (time - self.latest))
                self.weight, self.weighted, self.latest = self.weight * fade, self.weighted * fade, time
            w = exp(-rate * (self.latest - time))
            self.weight += w
            if score is not None:
                self.weighted, self.any = self.weighted + score * w, True

        def now(self) -> tuple[float, float]:
            return (self.weighted / self.weight if self.any else 0.1), self.growth

    def run(token_id: str, rows: dict[str, list]) -> list[list]:
        kind, b_col, obs_col, snapshot_col, score_col = (rows[c] for c in ("kind", "b", "max_obs", "snapshot", "score"))

        def of(wanted: int) -> range:
            return range(bisect_left(kind, wanted), bisect_right(kind, wanted))

        stored = of(kind_scores)
        batches = {int(b_col[i]): i for i in of(kind_batch)}
        arrived: dict = {}
        for i in of(kind_snapshot):
            batch = known(b_col[i])
            arrived.setdefault(None if batch is None else int(batch), []).append((int(obs_col[i]), int(snapshot_col[i]), known(score_col[i])))
        scores = Scores()
        for i in of(kind_settled):
            scores.held, scores.latest = [(int(obs_col[i]), int(snapshot_col[i]), known(score_col[i]))], int(obs_col[i])
            scores.weight, scores.any = float(rows["weight"][i]), known(rows["weighted"][i]) is not None
            scores.weighted, scores.growth = known(rows["weighted"][i]) or 0.0, known(rows["growth"][i]) or 0.0
        for row in arrived.get(None, ()):
            scores.add(*row)

        alive, life, touched, last, out = len(stored) > 0, 0, {}, -1, []
        average = growth = fdv = stamp = None
        priority = unclassified
        if alive:
            average, growth, priority = (known(rows[c][stored[0]]) for c in ("average", "growth", "priority"))
            fdv, stamp = known(rows["fdv"][0]), known(rows["stamp"][0])
        steps = [row[1:4] for row in events_of(token_id, rows)]
        if alive:
            steps.insert(0, ("stored", 0, 1))
        for k, group in groupby(steps, key=lambda step: step[1]):
            changed = False
            for event, _, end in group:
                changed |= event != "rescored"
                if event == "purged":
                    alive, scores = False, Scores()
                elif event == "rescored":
                    average, growth = scores.now()
                    touched[life] = end - 1
                elif event != "stored":
                    if event == "inserted":
                        alive, life, average, growth, priority = True, life + 1, None, None, unclassified
                    window = starts[k]
                    for row in arrived[window]:
                        scores.add(*row)
                    last, fdv, stamp = arrived[window][-1][1], known(rows["fdv"][batches[window]]), known(obs_col[batches[window]])
                    touched[life] = k
            if alive and changed:
                out.append([token_id, life, False, k, last, fdv, average, growth, priority, stamp, -1])
        for row in out:
            row[2], row[-1] = alive and row[1] == life, touched.get(row[1], -1)
        return out

    return run


def _screened_at_once() -> Column:
    """Stored tokens that the first screening stamps, by classifying or by staging them."""
    return tiers.classifiable() | F.coalesce(tiers.is_stageable(), F.lit(False))


def _walk_rows(tokens_df: DataFrame, past: Past, admitted: DataFrame, new: DataFrame) -> DataFrame:
    inputs = replay.lifecycle_inputs(tokens_df, past, admitted, stamped=_screened_at_once())
    kind = lambda n: F.lit(n).alias("kind")
    stored = tokens_df.select(
        "id", kind(KIND_SCORES), F.col("weighted_avg_composite_score").alias("average"),
        F.col("cumulative_composite_growth").alias("growth"), F.col("priority_level").alias("priority"),
    )
    snapshot = [
        F.col("token_id").alias("id"), kind(KIND_SNAPSHOT), F.col("created_timestamp").alias("max_obs"),
        F.col("id").alias("snapshot"), F.col("composite_score").alias("score"),
    ]
    rows = [stored, past.recent.select(*snapshot), new.select(*snapshot, F.col("_b").alias("b"))]
    if past.settled is not None:
        rows.append(past.settled.select(
            F.col("token_id").alias("id"), kind(KIND_SETTLED), F.col("latest").alias("max_obs"), F.col("last_id").alias("snapshot"),
            F.col("last_score").alias("score"), "weight", "weighted", "growth",
        ))
    for some in rows:
        inputs = inputs.unionByName(some, allowMissingColumns=True)
    # Without nulls the ids stay whole numbers on their way through pandas.
    return inputs.where("id is not null").withColumn("snapshot", F.coalesce("snapshot", F.lit(-1)))


def screen_changes(
    tokens_df: DataFrame,
    staged_ids: DataFrame,
    past: Past,
    admitted: DataFrame,
    new: DataFrame,
    cal: replay.Calendar,
    id_base: int,
    t: Thresholds = DEFAULTS,
) -> tuple[replay.Changes, DataFrame]:
    """What the full cycle does to the stored tables over all batches of a log, and the rows it stages.

    Arguments are those of ``replay.replay_changes``; ``id_base`` is what ``new`` was built
    with. The staged rows (``STAGED_COLUMNS``) hold each token as its batch staged it;
    tokens of ``staged_ids`` keep their earlier row. A task holds the snapshots of one token
    since the replayed span began, which the length of a segment bounds.
    """
    work_root(admitted.sparkSession)
    rows = _walk_rows(tokens_df, past, admitted, new)
    seen = replay.walk_tokens(rows, _seen_fn(cal, t), _SEEN_DDL, ("kind", "b", "max_obs", "snapshot"))
    times = replay.calendar_rows(admitted, cal)
    seen = seen.join(times, "k").withColumn("hit", tiers.classifiable())
    pick = F.struct("k", "_b", "as_of", "snapshot", *[c for c in S.TOKEN_COLUMNS if c not in S.OBSERVED_FIELDS])
    lives = tiers.classify(seen, F.col("as_of"), t).groupBy("id", "life", "living", "touched").agg(
        F.min(F.when(tiers.is_stageable(), pick)).alias("pick"), F.max(F.struct("k", "priority_level", "hit")).alias("end")
    ).checkpoint()

    fields = [c for c in S.OBSERVED_FIELDS if c != "id"]
    # Few observations are picked. Their ids come from a stored table, whose size Spark knows before it
    # plans the join, so the wide rows of all others are not shuffled.
    chosen = write_table(lives.where("pick.snapshot >= 0").select("pick.snapshot"), run_folder(admitted.sparkSession, "picked"))
    observed = admitted.select((F.col("seq") + id_base).alias("snapshot"), F.struct(*fields).alias("_new")).join(chosen, "snapshot", "left_semi")
    stored = tokens_df.select("id", F.struct(*fields).alias("_old"))
    picks = lives.where("pick is not null").select("id", "life", "pick.*").join(observed, "snapshot", "left").join(stored, "id", "left")
    source = F.when(F.col("snapshot") >= 0, F.col("_new")).otherwise(F.col("_old"))
    picks = picks.withColumn("_fields", source).select("life", "_b", "as_of", *[
        F.col(f"_fields.{c}").alias(c) if c in fields else F.col(c) for c in S.TOKEN_COLUMNS
    ]).checkpoint()
    shared = words.word_frequency(picks, t, by=("_b",)).groupBy("_b").agg(F.sort_array(F.collect_list("word")).alias("shared_words"))
    boosted = words.boost_common_words(picks, F.col("as_of"), t, by=("_b",)).withColumnRenamed("priority_level", "vip_priority_level")
    # A token that was purged and picked again keeps the row of its first pick.
    first = picks.groupBy("id").agg(F.min("life").alias("life"))
    staged = boosted.join(first, ["id", "life"], "left_semi").join(staged_ids.select("id"), "id", "left_anti").join(shared, "_b", "left")
    staged = staged.withColumn("window_start", F.timestamp_seconds("_b")).withColumn(
        "shared_words", F.coalesce("shared_words", F.array().cast("array<string>"))
    )

    changes = replay.replay_changes(tokens_df, past, admitted, new, cal, t, stamped=_screened_at_once())
    picked = F.col("pick").isNotNull()
    ends = lives.where("living").select(
        "id",
        F.when(picked, F.lit(PRIORITY_STAGED)).otherwise(F.col("end.priority_level")).alias("_priority"),
        # Later updates and rescores stamp a staged token; one still in a tier is stamped by every batch.
        F.when(picked, F.when(F.col("touched") <= F.col("pick.k"), F.col("pick.as_of")))
        .when(F.col("end.hit"), F.lit(int(cal.as_of[-1])))
        .alias("_stamp"),
    )
    tokens_now = changes.tokens.join(ends, "id").withColumns({
        "priority_level": F.col("_priority"),
        "internal_update_timestamp": F.coalesce("_stamp", "internal_update_timestamp"),
    })
    return changes._replace(tokens=tokens_now.select(*S.TOKEN_COLUMNS)), staged.select(*STAGED_COLUMNS)
