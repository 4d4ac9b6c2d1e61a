"""Whole jobs over one batch: ingest, shortlist, screening cycle, feed export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.config import DEFAULTS, Thresholds
from launchsieve.operators import admission, feed, scoring, state, tiers, words
from launchsieve.plans.history import HistoryLog
from launchsieve.sources.store import Attempt, VersionedTables, work_root


def snapshot_id_base(history: DataFrame, obs: DataFrame) -> int:
    """Offset that puts ``offset + seq`` above every existing history id.

    Two scalar aggregates; only these two numbers reach the driver.
    """
    top = history.agg(F.max("id")).first()[0]
    low = obs.agg(F.min("seq")).first()[0]
    if top is None or low is None:
        return 0
    return max(0, int(top) - int(low) + 1)


def ingest_batch(
    tokens_df: DataFrame,
    history: DataFrame,
    obs: DataFrame,
    as_of: int,
    t: Thresholds = DEFAULTS,
    id_base: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Admit one batch, upsert tokens, append history, purge junk, rescore.

    Purge and rescore run even when nothing is admitted. Returns the new token
    table and the new history (9 declared columns).
    """
    admitted = admission.admit(obs, t)
    if id_base is None:
        id_base = snapshot_id_base(history, admitted)
    # Upsert tolerates replayed rows (same seq) by construction; only the history needs one row per seq.
    # The upserted table (one row per token) feeds both the purge and the rescore, so it is
    # materialised once instead of recomputing the log aggregation for each.
    work_root(obs.sparkSession)
    upserted = state.upsert(tokens_df, admitted).checkpoint()
    distinct = admission.distinct_observations(admitted)
    new_rows = scoring.build_snapshots(distinct, id_base).select(*S.SNAPSHOT_COLUMNS)
    grown = history.select(*S.SNAPSHOT_COLUMNS).unionByName(new_rows)
    kept_tokens, kept_history = state.purge(upserted, grown, as_of, t)
    return state.refresh_scores(kept_tokens, kept_history, as_of, t), kept_history


def ingest_next(store: VersionedTables, version: int, obs: DataFrame, as_of: int, t: Thresholds = DEFAULTS) -> tuple[Attempt, DataFrame]:
    """``ingest_batch`` onto the version before ``version``, whose history grows by this batch only.

    Writes what the batch adds to the history and deletes from it, and returns the open
    attempt with the new token table, which is still to be written and committed.
    """
    before, history = store.latest(before=version), HistoryLog(store)
    admitted = admission.admit(obs, t)
    top = store.read_all("added", before).agg(F.max("id")).first()[0]
    low = admitted.agg(F.min("seq")).first()[0]
    id_base = 0 if top is None or low is None else max(0, int(top) - int(low) + 1)
    work_root(obs.sparkSession)
    upserted = state.upsert(store.read("tokens", before), admitted).checkpoint()
    junk = upserted.filter(state.is_junk(as_of, t)).select(F.col("id").alias("token_id"))
    built = scoring.build_snapshots(admission.distinct_observations(admitted), id_base).select(*S.SNAPSHOT_COLUMNS)
    attempt = store.attempt(version)
    past = history.past(before, built)
    added = history.append(attempt, version, past, built.join(junk, "token_id", "left_anti"), junk, as_of)
    left = past.without(junk)
    new = added.groupBy("token_id").agg(F.count(F.lit(1)).alias("n"), F.max("created_timestamp").alias("latest"))
    activity = left.activity().unionByName(new).groupBy("token_id").agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
    fresh = left.of(activity.filter(scoring.eligible(F.col("n"), F.col("latest"), as_of, t)).select("token_id"))
    rows = fresh.recent.select(added.columns).unionByName(added)
    stats = scoring.score_stats(rows, fresh.settled, t.decay_per_hour)
    return attempt, state.write_scores(upserted.filter(~state.is_junk(as_of, t)), stats, as_of, t)


def ingest_slim_batch(
    slim_tokens: DataFrame,
    slim_history: DataFrame,
    slim_obs: DataFrame,
    as_of: int,
    t: Thresholds = DEFAULTS,
    id_base: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Burn gate, slim upsert, four-column history, rescore; no purge.

    Slim records carry no price or baseline, so each new history row scores
    the fallback.
    """
    admitted = admission.admit_slim(slim_obs.dropDuplicates(["seq"]), t)
    if id_base is None:
        id_base = snapshot_id_base(slim_history, admitted)
    upserted = state.upsert_slim(slim_tokens, admitted)
    new_rows = slim_history_rows(admitted, id_base)
    grown = slim_history.select(*S.names_of(S.SLIM_SNAPSHOT_DDL)).unionByName(new_rows)
    return state.refresh_scores(upserted, grown, as_of, t), grown


def slim_history_rows(admitted: DataFrame, id_base: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Four-column history rows of admitted slim records, scored with fdv = marketCap."""
    as_full = admitted.select(
        "id",
        "seq",
        "observed_at",
        "volume",
        "buys_count",
        "sells_count",
        F.col("marketCap").alias("fdv"),
        "cur_liq_usd",
        *carry,
        *[F.lit(None).cast("double").alias(c) for c in ("price_usd", "init_liq_usd", "init_liq_token")],
    )
    return scoring.build_snapshots(as_full, id_base, carry).select(*S.names_of(S.SLIM_SNAPSHOT_DDL), *carry)


def shortlist(
    tokens_df: DataFrame, staging_df: DataFrame, as_of: int, t: Thresholds = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Classify, boost tokens sharing trending words, then stage the best."""
    classified = tiers.classify(tokens_df, as_of, t)
    boosted = words.boost_common_words(classified, as_of, t)
    return tiers.stage(boosted, staging_df, as_of)


def live_top_tiers(obs: DataFrame, as_of: int, t: Thresholds = DEFAULTS) -> DataFrame:
    """Tier 1 and 2 tokens after one batch into empty state, purge, score and classify."""
    spark = obs.sparkSession
    empty_tokens = spark.createDataFrame([], S.struct_of(S.TOKEN_DDL))
    empty_history = spark.createDataFrame([], S.struct_of(S.SNAPSHOT_DDL))
    tokens_df, _ = ingest_batch(empty_tokens, empty_history, obs, as_of, t, id_base=0)
    classified = tiers.classify(tokens_df, as_of, t)
    return (
        classified.filter(F.col("priority_level").isin(1.0, 2.0))
        .select(
            "id", "name", "priority_level", "weighted_avg_composite_score", "cumulative_composite_growth", "fdv"
        )
        .orderBy("priority_level", "id")
    )


def state_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per id in either table: inserted, deleted, updated (some column differs) or unchanged."""
    cols = [c for c in S.TOKEN_COLUMNS if c != "id"]
    b = before.select("id", F.struct(*cols).alias("_b"))
    a = after.select("id", F.struct(*cols).alias("_a"))
    j = b.join(a, "id", "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("inserted"))
        .when(F.col("_a").isNull(), F.lit("deleted"))
        .when(F.col("_a").eqNullSafe(F.col("_b")), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return j.select(
        "id",
        change.alias("change"),
        F.col("_b.priority_level").alias("old_priority"),
        F.col("_a.priority_level").alias("new_priority"),
    )


def priority_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tokens whose priority differs (null-safe) between two versions of the table."""
    b = before.select("id", "name", F.col("priority_level").alias("old_priority"))
    a = after.select("id", F.col("priority_level").alias("new_priority"))
    return b.join(a, "id").filter(~F.col("old_priority").eqNullSafe(F.col("new_priority")))


def feed_records(responses: DataFrame, t: Thresholds = DEFAULTS, filtered: bool = True) -> tuple[DataFrame, DataFrame]:
    """Landed, filtered, batched, first-arrival, normalised records, and the rejects."""
    landed = feed.land_feed(responses)
    pairs = feed.pairs_of(landed)
    if filtered:
        pairs = feed.discovery_filter(pairs)
    firsts = feed.dedup_first(feed.assign_batches(pairs, t.batch_seconds))
    return feed.normalize_pairs(firsts), feed.rejects_of(landed)


def feed_to_store(responses: DataFrame, t: Thresholds = DEFAULTS, filtered: bool = True) -> tuple[DataFrame, DataFrame]:
    """Store documents per batch chunk, and the rejects set aside on the way."""
    records, rejects = feed_records(responses, t, filtered)
    return feed.store_documents(records, t.max_rows_per_document), rejects


def slim_log(records: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Feed records as a slim record log with batch tags.

    ``observed_at`` is the fetch time in whole seconds; ``seq`` numbers the
    records in arrival order (fetched_at, response_id, pos), computed with a
    range-partitioned scan so no single task sees the whole feed.
    """
    from launchsieve.functions.ordered import with_position

    numbered = with_position(records.withColumn("_all", F.lit(0)), "_all", list(feed.ARRIVAL_ORDER), "seq")
    return numbered.select(
        *S.SLIM_FIELDS,
        F.unix_seconds("fetched_at").alias("observed_at"),
        "seq",
        F.unix_seconds("batch_start").cast("long").alias("_b"),
    )
