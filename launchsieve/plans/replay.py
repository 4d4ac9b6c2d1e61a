"""Replay of an observation log batch by batch through the ingest job, in one distributed pass.

Applying the ingest job to thousands of small batches one after another would
start thousands of Spark jobs. The job's effect on one token depends only on
that token's own rows and on the sequence of batch times (``as_of`` is the
largest observation time seen so far), so the replay works per token instead:

1. Every batch is summarised per token (one partial aggregation per
   (token, batch)), so a token's input is bounded by the number of batches it
   appears in, however many rows it has.
2. A Python step walks each token through the batches in order,
   applying upsert, purge and the rescore's eligibility test, including the
   batches in which the token has no rows, by binary search over the batch
   calendar. It returns only the token's lifecycle: whether it survives, from
   which batch its surviving history starts, the last batch that rescored it
   and its final update stamp.
3. Final scores, the token table and the history are then rebuilt with
   joins and aggregations from that lifecycle.

The batch calendar (one row per non-empty batch) is the only data that
reaches the driver; its size is bounded by the time span divided by the
batch width, and is checked. A longer log is replayed in consecutive segments
whose state is committed one after another, which also lets a stopped
replay resume from its last committed segment.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.config import DEFAULTS, Thresholds
from launchsieve.operators import admission, scoring
from launchsieve.plans.batch_jobs import slim_history_rows
from launchsieve.plans.history import HistoryLog, Past
from launchsieve.sources.store import VersionedTables, run_folder, work_root, write_table

# Largest number of batches replayed in one segment (about 11.6 days of 5-second
# batches). It bounds both the calendar shipped to every task (16 bytes per
# batch) and the walk input of any one token (one row per batch it appears in).
MAX_SEGMENT_BATCHES = 200_000

LIFECYCLE_DDL = (
    "id string, alive boolean, purged_ever boolean, in_initial boolean, start_b bigint, "
    "last_elig_b bigint, elig_as_of bigint, stamp bigint"
)
_SUMMARY_DDL = (
    "id string, kind int, b bigint, n bigint, max_obs bigint, created bigint, fdv double, "
    "cur double, price double, repeated boolean, stamp bigint"
)
#: What happens to a token: event, batches from_b to to_b (indexes of the calendar, to_b excluded), history rows it held then, and for a purge the rules that were true and the last price.
EVENT_DDL = (
    "id string, event string, from_b bigint, to_b bigint, n bigint, small boolean, never_updated boolean, "
    "illiquid boolean, expired boolean, price double"
)
KIND_TOKEN, KIND_HISTORY, KIND_BATCH = 0, 1, 2


@dataclass(frozen=True)
class Calendar:
    """Non-empty batches in time order and the evaluation time of each."""

    starts: np.ndarray
    as_of: np.ndarray

    @property
    def size(self) -> int:
        return len(self.starts)


def batch_of(ts_seconds, seconds: int):
    """Epoch-aligned batch start (epoch seconds) of a time in epoch seconds."""
    return (F.floor(ts_seconds / F.lit(seconds)) * F.lit(seconds)).cast("long")


def calendar_of(log: DataFrame, carry: int | None = None) -> Calendar:
    """Batch starts and running maximum observation time, collected after a size check."""
    per_batch = log.groupBy("_b").agg(F.max("observed_at").alias("_m"))
    pdf = per_batch.limit(MAX_SEGMENT_BATCHES + 1).toPandas()
    if len(pdf) > MAX_SEGMENT_BATCHES:
        raise ValueError("more batches than one segment holds; replay the log in segments")
    pdf = pdf.sort_values("_b")
    starts = pdf["_b"].to_numpy(dtype="int64")
    maxima = pdf["_m"].to_numpy(dtype="float64")
    if carry is not None:
        maxima = np.concatenate([[float(carry)], maxima])
        running = np.fmax.accumulate(maxima)[1:]
    else:
        running = np.fmax.accumulate(maxima) if len(maxima) else maxima
    return Calendar(starts, running.astype("int64"))


def calendar_rows(log: DataFrame, cal: Calendar) -> DataFrame:
    """The calendar as a table: index ``k``, batch start ``_b`` and ``as_of``."""
    rows = [(k, int(b), int(a)) for k, (b, a) in enumerate(zip(cal.starts, cal.as_of, strict=True))]
    return log.sparkSession.createDataFrame(rows, "k long, _b long, as_of long")


def _lifecycle_fn(cal: Calendar, t: Thresholds, purging: bool, events: bool = False) -> Callable[[str, dict[str, list]], list[tuple]]:
    """The per-token walk; it closes over plain numbers and lists only, so tasks need no package.

    Gives one row of ``LIFECYCLE_DDL`` per token or, with ``events``, rows of ``EVENT_DDL``.
    """
    starts, as_of = cal.starts.tolist(), cal.as_of.tolist()
    last_index = cal.size - 1
    min_liquidity_ratio, small_fdv, small_age = t.min_liquidity_ratio, t.small_fdv, t.small_age
    unseen_age, max_age = t.unseen_age, t.max_age
    min_snapshots, fresh_seconds = t.min_snapshots, t.fresh_seconds
    kind_history, kind_batch = KIND_HISTORY, KIND_BATCH

    def first_at_least(value: float, lo: int) -> int | None:
        j = max(bisect_left(as_of, value), lo)
        return j if j <= last_index else None

    def num(v) -> float | None:
        return None if v is None or v != v else float(v)

    def run(tid: str, rows: dict[str, list]) -> list[tuple]:
        kind, b_col, n_col, obs_col, stamp_col = rows["kind"], rows["b"], rows["n"], rows["max_obs"], rows["stamp"]
        created_col, fdv_col, cur_col, price_col, repeated_col = (rows[c] for c in ("created", "fdv", "cur", "price", "repeated"))
        log: list[tuple] = []
        # Rows come by kind, the stored token first, and batches in time order.
        hist, first_batch, end_batch = bisect_left(kind, kind_history), bisect_left(kind, kind_batch), bisect_right(kind, kind_batch)
        stored, known = hist > 0, first_batch > hist

        st = {
            "alive": stored,
            "purged_ever": False,
            "in_initial": stored,
            "start": None,
            "elig": None,
            "stamp": None,
            "n": int(n_col[hist]) if known else 0,
            "latest": num(obs_col[hist]) if known else None,
            "created": None,
            "fdv": None,
            "cur": None,
            "price": None,
        }
        if stored:
            st["created"], st["fdv"], st["cur"] = num(created_col[0]), num(fdv_col[0]), num(cur_col[0])
            st["price"] = num(price_col[0])
            stamp = num(stamp_col[0])
            st["stamp"] = None if stamp is None else int(stamp)
        # A screening that follows each batch stamps some stored tokens the first time.
        stamped_at_first = stored and bool(repeated_col[0])

        def illiquid() -> bool:
            f, c = st["fdv"], st["cur"]
            return f is not None and c is not None and f != 0 and c / f < min_liquidity_ratio

        def rules_at(k: int) -> tuple[bool, bool, bool, bool]:
            created = st["created"]
            age = -1 if created is None else as_of[k] - created
            known = created is not None
            return (
                known and st["fdv"] is not None and st["fdv"] < small_fdv and age >= small_age,
                known and st["stamp"] is None and age >= unseen_age,
                illiquid(),
                known and age >= max_age,
            )

        def note(event: str, first: int, end: int) -> None:
            if events:
                log.append((tid, event, first, end, st["n"], None, None, None, None, None))

        def kill(k: int) -> None:
            if events:
                log.append((tid, "purged", k, k + 1, st["n"], *map(bool, rules_at(k)), st["price"]))
            st.update(alive=False, purged_ever=True, in_initial=False, start=None, elig=None, n=0, latest=None)

        def eligible_until() -> int:
            """Index one past the last batch at which the token is fresh enough to rescore."""
            if st["n"] < min_snapshots or st["latest"] is None:
                return -1
            return bisect_left(as_of, st["latest"] + fresh_seconds)

        def gap(a: int, b: int) -> None:
            if not st["alive"] or a > b:
                return
            e_end = min(eligible_until(), b + 1)
            refresh_first = a if e_end > a or (stamped_at_first and st["in_initial"]) else None
            purge_at = None
            if purging:
                cands = []
                if illiquid():
                    cands.append(a)
                created = st["created"]
                if created is not None:
                    if st["fdv"] is not None and st["fdv"] < small_fdv:
                        cands.append(first_at_least(created + small_age, a))
                    cands.append(first_at_least(created + max_age, a))
                    if st["stamp"] is None:
                        j = first_at_least(created + unseen_age, a)
                        if j is not None and (refresh_first is None or j <= refresh_first):
                            cands.append(j)
                cands = [c for c in cands if c is not None and c <= b]
                purge_at = min(cands) if cands else None
            stop = e_end if purge_at is None else min(e_end, purge_at)
            if stop > a:
                note("rescored", a, stop)
                st["elig"] = stop - 1
                st["stamp"] = as_of[stop - 1]
            if purge_at is not None:
                kill(purge_at)

        pos = 0
        for i in range(first_batch, end_batch):
            b = int(b_col[i])
            k = bisect_left(starts, b)
            gap(pos, k - 1)
            max_obs = int(obs_col[i])
            note("updated" if st["alive"] else "inserted", k, k + 1)
            if st["alive"]:
                st["stamp"] = max_obs
            else:
                st.update(alive=True, in_initial=False, start=b, elig=None)
                st["stamp"] = max_obs if bool(repeated_col[i]) else None
            st.update(created=num(created_col[i]), fdv=num(fdv_col[i]), cur=num(cur_col[i]), price=num(price_col[i]))
            st["n"] += int(n_col[i])
            st["latest"] = float(max_obs) if st["latest"] is None else max(st["latest"], float(max_obs))
            if purging and any(rules_at(k)):
                kill(k)
            elif eligible_until() > k:
                note("rescored", k, k + 1)
                st["elig"] = k
                st["stamp"] = as_of[k]
            pos = k + 1
        gap(pos, last_index)
        if events:
            return log
        elig = st["elig"]
        rescored = (None, None) if elig is None else (starts[elig], as_of[elig])
        return [(tid, st["alive"], st["purged_ever"], st["in_initial"], st["start"], *rescored, st["stamp"])]

    return run


def lifecycles(
    tokens_df: DataFrame,
    past: Past,
    admitted: DataFrame,
    cal: Calendar,
    t: Thresholds = DEFAULTS,
    purging: bool = True,
    fdv: str = "fdv",
    stamped: Column | None = None,
) -> DataFrame:
    """Per token id: survival, surviving-history start, last rescore batch and final stamp."""
    return walk_tokens(lifecycle_inputs(tokens_df, past, admitted, fdv, stamped), _lifecycle_fn(cal, t, purging), LIFECYCLE_DDL)


def token_events(tokens_df: DataFrame, past: Past, admitted: DataFrame, cal: Calendar, t: Thresholds = DEFAULTS) -> DataFrame:
    """Every insert, update, purge and rescore that a full replay of the batches does (``EVENT_DDL``)."""
    return walk_tokens(lifecycle_inputs(tokens_df, past, admitted), _lifecycle_fn(cal, t, True, events=True), EVENT_DDL)


def walk_tokens(
    rows: DataFrame, walk: Callable[[str, dict[str, list]], list[tuple]], ddl: str, order: tuple[str, ...] = ("kind", "b")
) -> DataFrame:
    """Apply ``walk`` to each token's id and rows, given as one list per column in ``order``; it returns rows of ``ddl``.

    A task goes through its tokens in sorted batches of rows, so a token costs its own
    rows and no data frame.
    """
    # The walk is Python work per row, so the width is fixed explicitly: adaptive coalescing sizes
    # partitions by bytes and would fold a small input into one Python task.
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    names, out = [c for c in rows.columns if c != "id"], [field.split()[0] for field in ddl.split(", ")]

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token, held = None, {}
        for frame in frames:
            ids, values, done = frame["id"].to_numpy(dtype=object), {c: frame[c].tolist() for c in names}, []
            changes = (np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist()
            for first, end in pairwise([0, *changes, len(ids)] if len(ids) else []):
                if ids[first] == token:
                    for c in names:
                        held[c] += values[c][first:end]
                    continue
                if token is not None:
                    done += walk(token, held)
                token, held = ids[first], {c: values[c][first:end] for c in names}
            yield pd.DataFrame(done, columns=out)
        if token is not None:
            yield pd.DataFrame(walk(token, held), columns=out)

    return rows.repartition(width, "id").sortWithinPartitions("id", *order).mapInPandas(run, ddl)


def lifecycle_inputs(
    tokens_df: DataFrame, past: Past, admitted: DataFrame, fdv: str = "fdv", stamped: Column | None = None
) -> DataFrame:
    """The walk's input: one row per stored token, per history token and per (token, batch).

    ``stamped`` tells which stored tokens a screening after the first batch stamps.
    """
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    has_fields = "created_timestamp" in tokens_df.columns
    token_rows = tokens_df.select(
        "id",
        F.lit(KIND_TOKEN).alias("kind"),
        null_long.alias("b"),
        null_long.alias("n"),
        null_long.alias("max_obs"),
        (F.col("created_timestamp") if has_fields else null_long).cast("long").alias("created"),
        F.col(fdv).cast("double").alias("fdv"),
        F.col("cur_liq_usd").cast("double").alias("cur"),
        (F.col("price_usd") if "price_usd" in tokens_df.columns else null_double).alias("price"),
        (F.lit(False) if stamped is None else F.coalesce(stamped, F.lit(False))).alias("repeated"),
        F.col("internal_update_timestamp").cast("long").alias("stamp"),
    )
    history_rows = past.activity().select(
        F.col("token_id").alias("id"),
        F.lit(KIND_HISTORY).alias("kind"),
        null_long.alias("b"),
        "n",
        F.col("latest").alias("max_obs"),
        null_long.alias("created"),
        null_double.alias("fdv"),
        null_double.alias("cur"),
        null_double.alias("price"),
        F.lit(None).cast("boolean").alias("repeated"),
        null_long.alias("stamp"),
    )
    order = F.struct(F.col("observed_at"), F.col("seq"))
    price = F.col("price_usd") if "price_usd" in admitted.columns else null_double
    last = F.max_by(F.struct("created_timestamp", F.col(fdv).alias("fdv"), "cur_liq_usd", price.alias("price")), order)
    batch_rows = admitted.groupBy("id", "_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("observed_at").alias("max_obs"),
        last.alias("_last"),
        (F.min("seq") < F.max("seq")).alias("repeated"),
    ).select(
        "id",
        F.lit(KIND_BATCH).alias("kind"),
        F.col("_b").alias("b"),
        "n",
        "max_obs",
        F.col("_last.created_timestamp").cast("long").alias("created"),
        F.col("_last.fdv").alias("fdv"),
        F.col("_last.cur_liq_usd").alias("cur"),
        F.col("_last.price").alias("price"),
        "repeated",
        null_long.alias("stamp"),
    )
    return token_rows.unionByName(history_rows).unionByName(batch_rows).filter(F.col("id").isNotNull())


class Changes(NamedTuple):
    """What a run of batches does to the stored tables."""

    tokens: DataFrame  # the new token table
    added: DataFrame  # new snapshots that are left at the end
    deleted: DataFrame  # tokens (token_id) whose earlier snapshots are gone


def replay(
    tokens_df: DataFrame,
    history: DataFrame,
    log: DataFrame,
    cal: Calendar,
    id_base: int,
    t: Thresholds = DEFAULTS,
    slim: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Token table and history after applying every batch of ``log`` in order to a whole history."""
    admitted = stored_rows(log, t, slim)
    new = snapshots_of(admitted, id_base, slim)
    changes = replay_changes(tokens_df, Past(None, history), admitted, new, cal, t, slim)
    left = history.select(*changes.added.columns).join(changes.deleted, "token_id", "left_anti")
    return changes.tokens, left.select(*changes.added.columns).unionByName(changes.added)


def admitted_rows(log: DataFrame, t: Thresholds = DEFAULTS, slim: bool = False) -> DataFrame:
    """The observations of a log that pass its gate, each once."""
    once = _each_once(log)
    return admission.admit_slim(once, t) if slim else admission.admit(once, t)


def _each_once(log: DataFrame) -> DataFrame:
    """One row per ``seq``; only rows whose ``seq`` repeats are shuffled with all their columns."""
    repeated = log.groupBy(F.col("seq").alias("_seq")).count().where("count > 1").select("_seq")
    # Stored, so that Spark knows how few there are before it plans the joins.
    repeated = write_table(repeated, run_folder(log.sparkSession, "repeated"))
    same = F.col("seq").eqNullSafe(F.col("_seq"))
    return log.join(repeated, same, "left_anti").unionByName(log.join(repeated, same, "left_semi").dropDuplicates(["seq"]))


def stored_rows(log: DataFrame, t: Thresholds = DEFAULTS, slim: bool = False) -> DataFrame:
    """``admitted_rows`` written to the shared work root, since every step of a replay reads them."""
    return write_table(admitted_rows(log, t, slim), run_folder(log.sparkSession, "admitted"))


def snapshots_of(admitted: DataFrame, id_base: int, slim: bool = False) -> DataFrame:
    """History rows of admitted observations, each with its batch ``_b``."""
    if slim:
        return slim_history_rows(admitted, id_base, carry=("_b",))
    return scoring.build_snapshots(admitted, id_base, carry=("_b",)).select(*S.SNAPSHOT_COLUMNS, "_b")


def replay_changes(
    tokens_df: DataFrame,
    past: Past,
    admitted: DataFrame,
    new_rows: DataFrame,
    cal: Calendar,
    t: Thresholds = DEFAULTS,
    slim: bool = False,
    stamped: Column | None = None,
) -> Changes:
    """What applying every batch of a log in order does to the token table and the history.

    ``admitted`` are the log's ``admitted_rows``, with ``_b``, the batch start of each row in
    epoch seconds, and ``new_rows`` their ``snapshots_of``. Full logs go
    through upsert, history, purge and rescore; slim logs through slim upsert,
    four-column history and rescore, with no purge. ``stamped`` as in
    ``lifecycle_inputs``.
    """
    if slim:
        fields, columns, fdv = S.SLIM_FIELDS, S.SLIM_TOKEN_COLUMNS, "marketCap"
    else:
        fields, columns, fdv = S.OBSERVED_FIELDS, S.TOKEN_COLUMNS, "fdv"
    life = lifecycles(tokens_df, past, admitted, cal, t, purging=not slim, fdv=fdv, stamped=stamped)
    work_root(admitted.sparkSession)
    life = life.checkpoint()
    alive = life.filter("alive")

    # history that survives: earlier rows of never-purged ids, new rows from each survivor's start
    purged = life.filter("purged_ever").select(F.col("id").alias("token_id"))
    starts = alive.select(F.col("id").alias("_sid"), "start_b", "last_elig_b")
    new_kept = new_rows.join(starts, F.col("token_id") == F.col("_sid")).filter(
        F.col("start_b").isNull() | (F.col("_b") >= F.col("start_b"))
    )

    # scores as of each survivor's last rescore batch
    scored = alive.filter(F.col("last_elig_b").isNotNull()).select(F.col("id").alias("token_id"))
    known = past.without(purged).of(scored)
    needed = [c for c in new_rows.columns if c != "_b"]
    at_rescore = new_kept.filter(F.col("_b") <= F.col("last_elig_b")).select(*needed)
    stats = scoring.score_stats(known.recent.select(*needed).unionByName(at_rescore), known.settled, t.decay_per_hour).select(
        F.col("token_id").alias("id"),
        F.coalesce(F.col("weighted_avg"), F.lit(0.1)).alias("_avg"),
        F.coalesce(F.col("growth"), F.lit(0.0)).alias("_growth"),
    )

    # fields from the latest row of each token's last batch
    order = F.struct(F.col("_b"), F.col("observed_at"), F.col("seq"))
    last_fields = admitted.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in fields if c != "id"]), order).alias("_new")
    )
    old = tokens_df.select(*columns).withColumn("_existed", F.lit(True))
    j = (
        alive.join(old, "id", "left")
        .join(last_fields, "id", "left")
        .join(stats, "id", "left")
    )
    observed = F.col("_new").isNotNull()
    rescored = F.col("last_elig_b").isNotNull()
    out = [F.col("id")]
    for c in columns[1:]:
        if c in fields:
            out.append(F.when(observed, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c))
        elif c == "priority_level":
            out.append(F.when(F.col("in_initial"), F.col(c)).otherwise(F.lit(0.0)).alias(c))
        elif c == "weighted_avg_composite_score":
            out.append(F.when(rescored, F.col("_avg")).when(F.col("in_initial"), F.col(c)).alias(c))
        elif c == "cumulative_composite_growth":
            out.append(F.when(rescored, F.col("_growth")).when(F.col("in_initial"), F.col(c)).alias(c))
        elif c == "internal_update_timestamp":
            out.append(F.col("stamp").cast("long").alias(c))
    return Changes(j.select(*out), new_kept.select(*needed), purged)


def log_batches(log: DataFrame, seconds: int, column: str = "arrived_at") -> DataFrame:
    """Tag each log row with the start (epoch seconds) of its epoch-aligned batch."""
    return log.withColumn("_b", batch_of(F.unix_seconds(F.col(column)), seconds))


def apply_log(
    store: VersionedTables,
    before: int,
    version: int,
    log: DataFrame,
    id_base: int,
    carry: int | None,
    t: Thresholds = DEFAULTS,
    slim: bool = False,
    extra: Callable[[Calendar, Past, DataFrame], dict[str, DataFrame]] = lambda cal, past, admitted: {},
    cycle: Callable[..., tuple[Changes, DataFrame]] | None = None,
) -> Calendar | None:
    """Apply the batches of ``log`` to the state of version ``before`` and commit the result as ``version``.

    The token table is written anew and the history only grows by what the log adds
    and deletes. ``carry`` is the latest observation time before the log, and ``extra``
    gives tables to commit along from the calendar, the history and the admitted rows. ``cycle`` takes the place of ``replay_changes`` and also
    gives the rows to append to table ``staged``. Returns the batches applied; without any, nothing is
    written and the result is None.
    """
    cal = calendar_of(log, carry)
    if not cal.size:
        return None
    history = HistoryLog(store)
    admitted = stored_rows(log, t, slim)
    new = snapshots_of(admitted, id_base, slim)
    past = history.past(before, new)
    attempt, tokens_df = store.attempt(version), store.read("tokens", before)
    if cycle is None:
        changes = replay_changes(tokens_df, past, admitted, new, cal, t, slim)
    else:
        changes, staged = cycle(tokens_df, store.read_all("staged", before), past, admitted, new, cal, id_base, t)
        attempt.write("staged", staged)
    history.append(attempt, version, past, changes.added, changes.deleted, int(cal.as_of[-1]))
    attempt.write("tokens", changes.tokens)
    for name, table in extra(cal, past, admitted).items():
        attempt.write(name, table)
    attempt.commit()
    return cal


def start_state(store: VersionedTables, tokens_df: DataFrame, history: DataFrame, extra: dict[str, DataFrame] | None = None) -> None:
    """Commit stored tables as version 0 unless there is one."""
    if store.latest() is not None:
        return
    attempt = store.attempt(0)
    HistoryLog(store).start(attempt, 0, history)
    for name, table in {"tokens": tokens_df, **(extra or {})}.items():
        attempt.write(name, table)
    attempt.commit()


def backfill(
    store: VersionedTables,
    tokens_df: DataFrame,
    history: DataFrame,
    log: DataFrame,
    batch_seconds: int,
    t: Thresholds = DEFAULTS,
    slim: bool = False,
    segment_batches: int = MAX_SEGMENT_BATCHES,
) -> tuple[DataFrame, DataFrame]:
    """Replay ``log`` (tagged with ``_b``) onto stored tables, segment by segment.

    Segments are fixed spans of ``segment_batches * batch_seconds`` seconds, so no
    segment's calendar can exceed ``segment_batches`` rows. Version 0 of ``store``
    holds the tables before the log and version k those after the k-th segment; a rerun
    skips committed segments and goes on after the last one.
    """
    start_state(store, tokens_df, history)
    span = log.agg(F.min("_b"), F.max("_b"), F.min("seq")).first()
    if span[0] is not None:
        first_b, last_b, low_seq = int(span[0]), int(span[1]), int(span[2])
        top = history.agg(F.max("id")).first()[0]
        id_base = 0 if top is None else max(0, int(top) - low_seq + 1)
        width = segment_batches * batch_seconds
        done = store.latest()
        carry = _latest_before(log, first_b + done * width) if done else None
        for segment in range(done, (last_b - first_b) // width + 1):
            lo = first_b + segment * width
            part = log.filter((F.col("_b") >= lo) & (F.col("_b") < lo + width))
            cal = apply_log(store, store.latest(), segment + 1, part, id_base, carry, t, slim)
            carry = carry if cal is None else int(cal.as_of[-1])
    return store.read("tokens"), HistoryLog(store).rows()


def _latest_before(log: DataFrame, end: int) -> int | None:
    return log.filter(F.col("_b") < end).agg(F.max("observed_at")).first()[0]
