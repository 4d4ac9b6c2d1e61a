"""Accounts of a replay: what each batch did, and what became of the tokens it removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchsieve.config import DEFAULTS, Thresholds
from launchsieve.functions.ordered import with_running_max
from launchsieve.operators import admission
from launchsieve.operators.state import JUNK_RULES
from launchsieve.plans.history import Past
from launchsieve.plans.replay import MAX_SEGMENT_BATCHES, Calendar, apply_log, calendar_rows, start_state, stored_rows, token_events
from launchsieve.sources.store import VersionedTables, run_folder, write_table

LEDGER_DDL = (
    "batch_start timestamp, run int, as_of bigint, observed bigint, admitted bigint, inserted bigint, updated bigint, "
    "purged bigint, rescored bigint, tokens bigint, history bigint"
)


def batch_accounts(
    tokens_df: DataFrame, past: Past, log: DataFrame, cal: Calendar, run: int, t: Thresholds = DEFAULTS, admitted: DataFrame | None = None
) -> DataFrame:
    """One row of ``LEDGER_DDL`` per batch of a cleaned log that is tagged with ``_b``.

    Events are first summed per batch, so the running totals go over at most one
    segment's batches. ``admitted`` are the log's ``replay.stored_rows``, if at hand.
    """
    admitted = stored_rows(log, t) if admitted is None else admitted
    events = write_table(token_events(tokens_df, past, admitted, cal, t), run_folder(log.sparkSession, "events"))
    one = lambda name: F.sum(F.when(F.col("event") == name, 1).otherwise(0)).alias(name)
    happened = events.groupBy(F.col("from_b").alias("k")).agg(
        one("inserted"), one("updated"), one("purged"), one("rescored"), F.sum(F.when(F.col("event") == "purged", F.col("n"))).alias("_deleted")
    )
    # A token stays rescored over a range of batches: it counts from the first and stops at the end.
    ended = events.where("event = 'rescored'").groupBy(F.col("to_b").alias("k")).agg(F.count(F.lit(1)).alias("_ended"))
    seen = admission.distinct_observations(log.select("seq", "_b")).groupBy("_b").agg(F.count(F.lit(1)).alias("observed"))
    kept = admitted.groupBy("_b").agg(F.count(F.lit(1)).alias("admitted"))
    joined = calendar_rows(log, cal).join(seen, "_b", "left").join(kept, "_b", "left").join(happened, "k", "left").join(ended, "k", "left")
    all_before = Window.partitionBy(F.lit(0)).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    held = past.activity().agg(F.sum("n")).first()[0] or 0
    return joined.select(
        F.timestamp_seconds("_b").alias("batch_start"),
        F.lit(run).cast("int").alias("run"),
        "as_of",
        *[value(c).alias(c) for c in ("observed", "admitted", "inserted", "updated", "purged")],
        F.sum(value("rescored") - value("_ended")).over(all_before).alias("rescored"),
        (F.lit(tokens_df.count()) + F.sum(value("inserted") - value("purged")).over(all_before)).alias("tokens"),
        (F.lit(held) + F.sum(value("admitted") - value("_deleted")).over(all_before)).alias("history"),
    )


def ingest_run(store: VersionedTables, log: DataFrame, run: int, id_base: int, seconds: int, t: Thresholds = DEFAULTS) -> None:
    """Ingest the batches of ``log`` that no earlier version has, each with its account in table ``ledger``."""
    while True:
        done = store.read_all("ledger").agg(F.max(F.unix_seconds("batch_start")), F.max("as_of")).first()
        left = log if done[0] is None else log.where(F.col("_b") > done[0])
        first = left.agg(F.min("_b")).first()[0]
        if first is None:
            return
        part, before = left.where(F.col("_b") < first + MAX_SEGMENT_BATCHES * seconds), store.latest()

        def account(cal: Calendar, past: Past, admitted: DataFrame, part=part, before=before) -> dict[str, DataFrame]:
            return {"ledger": batch_accounts(store.read("tokens", before), past, part, cal, run, t, admitted)}

        apply_log(store, before, before + 1, part, id_base, done[1], t, extra=account)


def start_ledger(store: VersionedTables, tokens_df: DataFrame, history: DataFrame) -> None:
    """Version 0 of a state with accounts."""
    start_state(store, tokens_df, history, {"ledger": tokens_df.sparkSession.createDataFrame([], LEDGER_DDL)})


def purge_regret(tokens_df: DataFrame, history: DataFrame, log: DataFrame, cal: Calendar, factor: float = 2, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per retention rule: removals, how many of the tokens are admitted again later, and how many then gain in price.

    A token gained if a later batch observes it, admitted or not, at ``factor`` times
    its last price or more. Both are looked up by a scan from the newest batch back.
    """
    distinct = admission.distinct_observations(log)
    admitted = admission.admit(distinct, t)
    removals = token_events(tokens_df, Past(None, history), admitted, cal, t).where("event = 'purged'")
    removals = removals.join(calendar_rows(log, cal).withColumnRenamed("k", "from_b"), "from_b")
    later = distinct.groupBy("id", "_b").agg(F.max("price_usd").alias("top"))
    nothing = F.lit(None).cast("double")
    batches = later.select("id", (-F.col("_b")).alias("back"), F.lit(1).alias("kind"), "top", nothing.alias("price"), *[F.lit(False).alias(r) for r in JUNK_RULES])
    asked = removals.select("id", (-F.col("_b")).alias("back"), F.lit(0).alias("kind"), nothing.alias("top"), "price", *JUNK_RULES)
    scanned = with_running_max(batches.unionByName(asked), "id", ["back", "kind"], "top", "later_top").where("kind = 0")
    last = admitted.groupBy("id").agg(F.max("_b").alias("_last"))
    known = scanned.join(last, "id", "left")
    came_back = F.coalesce(F.col("_last") > -F.col("back"), F.lit(False))
    gained = F.coalesce((F.col("price") > 0) & (F.col("later_top") >= factor * F.col("price")), F.lit(False))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("broken")) for r in JUNK_RULES])).alias("r")
    counted = known.select(rules, came_back.alias("came_back"), gained.alias("gained")).where("r.broken").groupBy("r.rule").agg(
        F.count(F.lit(1)).alias("removals"), F.count_if("came_back").alias("returned"), F.count_if("gained").alias("gained")
    )
    every = log.sparkSession.createDataFrame([(r,) for r in JUNK_RULES], "rule string")
    return every.join(counted, "rule", "left").na.fill(0)
