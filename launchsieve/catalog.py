"""Ready-to-run jobs over a folder of tables, one function per job.

Every function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that change
tables write their outputs as new versions under a fresh folder of the
session's shared work root (``spark.checkpoint.dir``) and return the written
result read back, so the returned frame has no lineage to recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.config import DEFAULT_AS_OF, DEFAULTS
from launchsieve.operators import admission, audit, curation, families, feed, insights, outcomes, scoring, state, tiers, words
from launchsieve.plans import batch_jobs as jobs
from launchsieve.plans import ledger, replay
from launchsieve.sources import tables as T
from launchsieve.sources.store import Attempt, VersionedTables, run_folder, write_table

DEDUP_COLUMNS = ["batch_start", "response_id", "fetched_at", "pos", *S.PAIR_FIELDS]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return T.conform(T.read_table(spark, folder, "pair_responses"), S.RESPONSE_DDL)


def _distinct_obs(spark: SparkSession, folder: str) -> DataFrame:
    return admission.distinct_observations(T.observations(spark, folder))


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return feed.pairs_of(feed.land_feed(_responses(spark, folder)))


# ---------------------------------------------------------------- feed


def land_pair_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed responses once; write typed pairs and quarantined rejects; return the pairs."""
    out = run_folder(spark, "land_pair_feed")
    landed = feed.land_feed(_responses(spark, folder)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("pair")).otherwise(F.lit("reject"))
    )
    landed.write.partitionBy("outcome").parquet(out)
    written = spark.read.parquet(out)
    return written.filter(F.col("outcome") == "pair").select(*feed.LANDED_COLUMNS)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined response bodies and id-less pair elements, with the reason for each."""
    return feed.rejects_of(feed.land_feed(_responses(spark, folder)))


def last_pair(spark: SparkSession, folder: str) -> DataFrame:
    return feed.last_pair(_responses(spark, folder))


def discovery_filter(spark: SparkSession, folder: str) -> DataFrame:
    return feed.discovery_filter(_pairs(spark, folder))


def normalize_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return feed.normalize_pairs(_pairs(spark, folder))


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    return feed.assign_batches(_pairs(spark, folder))


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedup_first(feed.assign_batches(_pairs(spark, folder))).select(*DEDUP_COLUMNS)


def batch_dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.batch_dedup_counts(feed.assign_batches(_pairs(spark, folder)))


def _write_documents(spark: SparkSession, job: str, docs: DataFrame, rejects: DataFrame | None) -> DataFrame:
    out = run_folder(spark, job)
    table = write_table(docs, f"{out}/documents_table")
    table.select("doc").write.text(f"{out}/documents")
    if rejects is not None:
        rejects.write.parquet(f"{out}/rejects")
    return table


def export_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Store documents of first-arrival records per batch, without the discovery filter."""
    docs, _ = jobs.feed_to_store(_responses(spark, folder), DEFAULTS, filtered=False)
    return _write_documents(spark, "export_batches", docs, None)


def feed_to_store(spark: SparkSession, folder: str) -> DataFrame:
    """Whole feed job: land, filter, batch, first arrivals, normalise, write documents and rejects."""
    docs, rejects = jobs.feed_to_store(_responses(spark, folder), DEFAULTS, filtered=True)
    return _write_documents(spark, "feed_to_store", docs, rejects)


# ---------------------------------------------------------------- admission and scoring


def admit(spark: SparkSession, folder: str) -> DataFrame:
    # Rows that share seq are copies, so rejecting first leaves fewer rows to shuffle.
    return admission.admit(T.observations(spark, folder)).dropDuplicates(["seq"])


def admission_rejects(spark: SparkSession, folder: str) -> DataFrame:
    rejects = admission.admission_rejects(_distinct_obs(spark, folder))
    return write_table(rejects, run_folder(spark, "admission_rejects"))


def admission_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many observations each admission rule rejects, alone or with others."""
    return admission.admission_rule_counts(_distinct_obs(spark, folder))


def admit_slim(spark: SparkSession, folder: str) -> DataFrame:
    return admission.admit_slim(T.slim_observations(spark, folder)).dropDuplicates(["seq"])


def observation_features(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.observation_features(_distinct_obs(spark, folder))


def composite_score(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.composite_score(_distinct_obs(spark, folder))


def build_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.build_snapshots(admit(spark, folder))


def blacklist_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    blacklist = T.conform(T.read_table(spark, folder, "blacklist"), S.BLACKLIST_DDL)
    return admission.blacklist_exclusion(_distinct_obs(spark, folder), blacklist)


# ---------------------------------------------------------------- token state


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    new = state.upsert(T.tokens(spark, folder), T.observations(spark, folder))
    store = VersionedTables(spark, run_folder(spark, "upsert"))
    store.commit(0, {"tokens": new})
    return store.read("tokens")


def upsert_slim(spark: SparkSession, folder: str) -> DataFrame:
    slim = T.slim_tokens_from(T.tokens(spark, folder))
    new = state.upsert_slim(slim, T.slim_observations(spark, folder))
    store = VersionedTables(spark, run_folder(spark, "upsert_slim"))
    store.commit(0, {"slim_tokens": new})
    return store.read("slim_tokens")


def junk_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return state.junk_tokens(T.tokens(spark, folder), DEFAULT_AS_OF)


def purge(spark: SparkSession, folder: str) -> DataFrame:
    kept_tokens, kept_history = state.purge(T.tokens(spark, folder), T.snapshots(spark, folder), DEFAULT_AS_OF)
    store = VersionedTables(spark, run_folder(spark, "purge"))
    store.commit(0, {"tokens": kept_tokens, "snapshots": kept_history})
    return store.read("tokens")


def delete_log_entries(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """New deletion-log rows for a purge at the evaluation time; the log is written with them appended.

    Version 0 under ``root`` holds the new entries, version 1 the whole appended log.
    """
    logs = T.conform(T.read_table(spark, folder, "delete_logs"), S.DELETE_LOG_DDL)
    entries = state.delete_log_entries(T.tokens(spark, folder), logs, DEFAULT_AS_OF)
    store = VersionedTables(spark, root or run_folder(spark, "delete_log_entries"))
    store.commit(0, {"entries": entries})
    written = store.read("entries")
    store.commit(1, {"delete_logs": logs.unionByName(written)})
    return written


def refresh_scores(spark: SparkSession, folder: str) -> DataFrame:
    new = state.refresh_scores(T.tokens(spark, folder), T.snapshots(spark, folder), DEFAULT_AS_OF)
    store = VersionedTables(spark, run_folder(spark, "refresh_scores"))
    store.commit(0, {"tokens": new})
    return store.read("tokens")


def snapshot_activity(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.snapshot_activity(T.snapshots(spark, folder), DEFAULT_AS_OF)


def decayed_average(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.decayed_average(T.snapshots(spark, folder), DEFAULT_AS_OF)


def score_changes(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_changes(T.snapshots(spark, folder))


def cumulative_growth(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.cumulative_growth(T.snapshots(spark, folder))


# ---------------------------------------------------------------- ingest jobs


def _ingest_into(
    spark: SparkSession, folder: str, store: VersionedTables, batch_id: int, extra: dict[str, DataFrame] | None = None
) -> tuple[Attempt, DataFrame]:
    """Ingest the folder's observations as batch ``batch_id``; the new token table is returned, not written yet.

    Version 0 holds the folder's tables and version k + 1 those after batch k.
    """
    replay.start_state(store, T.tokens(spark, folder), T.snapshots(spark, folder), extra)
    return jobs.ingest_next(store, batch_id + 1, T.observations(spark, folder), DEFAULT_AS_OF)


def ingest_batch(spark: SparkSession, folder: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """All observations as one batch onto the stored tables; tokens and history committed together.

    With a ``root``, the batch continues from the last batch committed there before
    ``batch_id`` (the first one from the folder's tables), and a batch id already
    committed is not run again. The history is a log to which each batch adds its rows.
    """
    store = VersionedTables(spark, root or run_folder(spark, "ingest_batch"))
    if not store.is_committed(batch_id + 1):
        attempt, new_tokens = _ingest_into(spark, folder, store, batch_id)
        attempt.write("tokens", new_tokens)
        attempt.commit()
    return store.read("tokens", batch_id + 1)


def state_changes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.state_changes(T.tokens(spark, folder), ingest_batch(spark, folder))


def ingest_slim_batch(spark: SparkSession, folder: str) -> DataFrame:
    snaps = T.snapshots(spark, folder).select(*S.names_of(S.SLIM_SNAPSHOT_DDL))
    new_tokens, new_history = jobs.ingest_slim_batch(
        T.slim_tokens_from(T.tokens(spark, folder)), snaps, T.slim_observations(spark, folder), DEFAULT_AS_OF
    )
    store = VersionedTables(spark, run_folder(spark, "ingest_slim_batch"))
    store.commit(0, {"history": new_history, "slim_tokens": new_tokens})
    return store.read("slim_tokens")


def live_top_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.live_top_tiers(T.observations(spark, folder), DEFAULT_AS_OF)


def backfill_ingest(
    spark: SparkSession,
    folder: str,
    batch_seconds: int = DEFAULTS.batch_seconds,
    root: str | None = None,
    segment_batches: int = replay.MAX_SEGMENT_BATCHES,
) -> DataFrame:
    """Replay the observation log in epoch-aligned arrival batches onto the stored tables.

    The state is committed after every ``segment_batches`` batches; a run stopped
    under a given ``root`` continues there from the last commit.
    """
    log = replay.log_batches(T.observations(spark, folder), batch_seconds)
    store = VersionedTables(spark, root or run_folder(spark, "backfill_ingest"))
    tokens_df, _ = replay.backfill(
        store, T.tokens(spark, folder), T.snapshots(spark, folder), log, batch_seconds, segment_batches=segment_batches
    )
    return tokens_df


def ingest_ledger(spark: SparkSession, folder: str, split: int = 1772415000, root: str | None = None) -> DataFrame:
    """Ingest the observation log in two runs, cut at arrival time ``split``, with one account row per batch.

    The second run starts from what the first committed; batches that are accounted for
    under ``root`` are not run again.
    """
    seconds = DEFAULTS.batch_seconds
    log = replay.log_batches(T.observations(spark, folder), seconds)
    history = T.snapshots(spark, folder)
    store = VersionedTables(spark, root or run_folder(spark, "ingest_ledger"))
    ledger.start_ledger(store, T.tokens(spark, folder), history)
    id_base = jobs.snapshot_id_base(history, log)
    for run, part in ((1, log.filter(F.col("_b") < split)), (2, log.filter(F.col("_b") >= split))):
        ledger.ingest_run(store, part, run, id_base, seconds)
    return store.read_all("ledger")


def purge_regret(spark: SparkSession, folder: str, factor: float = 2) -> DataFrame:
    """How often each retention rule removed a token that came back, or gained in price, over the whole log."""
    log = replay.log_batches(T.observations(spark, folder), DEFAULTS.batch_seconds)
    return ledger.purge_regret(T.tokens(spark, folder), T.snapshots(spark, folder), log, replay.calendar_of(log), factor)


def feed_to_slim_state(
    spark: SparkSession, folder: str, root: str | None = None, segment_batches: int = replay.MAX_SEGMENT_BATCHES
) -> DataFrame:
    """Feed records replayed batch by batch into the slim token table and four-column history.

    Commits and continues under ``root`` as ``backfill_ingest`` does.
    """
    records, rejects = jobs.feed_records(_responses(spark, folder))
    run = root or run_folder(spark, "feed_to_slim_state")
    VersionedTables(spark, f"{run}/rejects").commit(0, {"rejects": rejects})
    log = jobs.slim_log(records)
    slim = T.slim_tokens_from(T.tokens(spark, folder))
    hist = T.snapshots(spark, folder).select(*S.names_of(S.SLIM_SNAPSHOT_DDL))
    store = VersionedTables(spark, f"{run}/state")
    tokens_df, _ = replay.backfill(store, slim, hist, log, DEFAULTS.batch_seconds, slim=True, segment_batches=segment_batches)
    return tokens_df


# ---------------------------------------------------------------- tiers, words, staging


def token_classes(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.token_classes(T.tokens(spark, folder))


def _versioned(spark: SparkSession, job: str, tables: dict[str, DataFrame], result: str) -> DataFrame:
    store = VersionedTables(spark, run_folder(spark, job))
    store.commit(0, tables)
    return store.read(result)


def classify(spark: SparkSession, folder: str) -> DataFrame:
    return _versioned(spark, "classify", {"tokens": tiers.classify(T.tokens(spark, folder), DEFAULT_AS_OF)}, "tokens")


def _classified_boosted(spark: SparkSession, folder: str) -> DataFrame:
    classified = tiers.classify(T.tokens(spark, folder), DEFAULT_AS_OF)
    return words.boost_common_words(classified, DEFAULT_AS_OF)


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return _classified_boosted(spark, folder).groupBy("priority_level").agg(F.count(F.lit(1)).alias("n"))


def tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.priority_changes(T.tokens(spark, folder), _classified_boosted(spark, folder))


def staging_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.staging_candidates(T.tokens(spark, folder))


def stage(spark: SparkSession, folder: str) -> DataFrame:
    marked, new_staging = tiers.stage(T.tokens(spark, folder), T.staging(spark, folder), DEFAULT_AS_OF)
    return _versioned(spark, "stage", {"staging": new_staging, "tokens": marked}, "staging")


def shortlist(spark: SparkSession, folder: str) -> DataFrame:
    marked, new_staging = jobs.shortlist(T.tokens(spark, folder), T.staging(spark, folder), DEFAULT_AS_OF)
    return _versioned(spark, "shortlist", {"staging": new_staging, "tokens": marked}, "tokens")


def screen_and_stage(spark: SparkSession, folder: str, root: str | None = None, batch_id: int = 0) -> DataFrame:
    """Ingest one batch, then shortlist; token, history and staging tables committed together.

    Continues under ``root`` as ``ingest_batch`` does.
    """
    store = VersionedTables(spark, root or run_folder(spark, "screen_and_stage"))
    version = batch_id + 1
    if not store.is_committed(version):
        attempt, ingested = _ingest_into(spark, folder, store, batch_id, {"staging": T.staging(spark, folder)})
        staged = store.read("staging", store.latest(before=version))
        marked, new_staging = jobs.shortlist(attempt.write("ingested", ingested), staged, DEFAULT_AS_OF)
        attempt.write("staging", new_staging)
        attempt.write("tokens", marked)
        attempt.commit()
    return store.read("staging", version)


def curate_lists(spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Staged tokens with their risks; the golden and silver lists are written with the new ones appended."""
    blacklist = T.conform(T.read_table(spark, folder, "blacklist"), S.BLACKLIST_DDL)
    golden = T.conform(T.read_table(spark, folder, "golden_tokens"), S.GOLDEN_DDL, S.LIST_DEFAULTS)
    silver = T.conform(T.read_table(spark, folder, "silver_tokens"), S.SILVER_DDL, S.LIST_DEFAULTS)
    store = VersionedTables(spark, root or run_folder(spark, "curate_lists"))
    if not store.is_committed(0):
        attempt = store.attempt(0)
        checked = attempt.write("checked", curation.check_staged(T.staging(spark, folder), T.tokens(spark, folder), blacklist, as_of))
        for name, table in curation.extended_lists(checked, golden, silver).items():
            attempt.write(name, table)
        attempt.commit()
    return store.read("checked", 0)


def recheck_golden(
    spark: SparkSession, folder: str, as_of: int = DEFAULT_AS_OF, limit: float = 3.75, root: str | None = None
) -> DataFrame:
    """Golden rows that became risky and move to the silver list; both lists are written together."""
    blacklist = T.conform(T.read_table(spark, folder, "blacklist"), S.BLACKLIST_DDL)
    deletions = T.conform(T.read_table(spark, folder, "delete_logs"), S.DELETE_LOG_DDL)
    golden = T.conform(T.read_table(spark, folder, "golden_tokens"), S.GOLDEN_DDL, S.LIST_DEFAULTS)
    silver = T.conform(T.read_table(spark, folder, "silver_tokens"), S.SILVER_DDL, S.LIST_DEFAULTS)
    store = VersionedTables(spark, root or run_folder(spark, "recheck_golden"))
    if not store.is_committed(0):
        attempt = store.attempt(0)
        moved = attempt.write("moved", curation.recheck_golden(golden, silver, blacklist, deletions, as_of, limit))
        for name, table in curation.rechecked_lists(moved, golden, silver).items():
            attempt.write(name, table)
        attempt.commit()
    columns = S.names_of(S.SILVER_DDL)
    return store.read("moved", 0).select(*columns, "added")


def review_packets(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.review_packets(T.staging(spark, folder))


def name_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.name_words(T.tokens(spark, folder))


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_frequency(T.tokens(spark, folder))


def match_common_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.match_common_words(T.tokens(spark, folder))


def boost_common_words(spark: SparkSession, folder: str) -> DataFrame:
    boosted = words.boost_common_words(T.tokens(spark, folder), DEFAULT_AS_OF)
    return _versioned(spark, "boost_common_words", {"tokens": boosted}, "tokens")


def approx_word_counts(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all name-word occurrences, with their counts.

    Counts are exact (a partial aggregation per word); only the total number of
    occurrences reaches the driver, as one number.
    """
    counts = words.word_counts(T.observations(spark, folder))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(share * total)).select("word", F.col("n").alias("est"))


# ---------------------------------------------------------------- declared tables and audits


def _conform(spark: SparkSession, folder: str, table: str, ddl: str, defaults: dict | None, job: str) -> DataFrame:
    conformed = T.conform(T.read_table(spark, folder, table), ddl, defaults)
    return write_table(conformed, run_folder(spark, job))


def conform_token_state(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "token_state", S.TOKEN_DDL, S.TOKEN_DEFAULTS, "conform_token_state")


def conform_slim_tokens(spark: SparkSession, folder: str) -> DataFrame:
    slim = T.slim_tokens_from(T.read_table(spark, folder, "token_state"))
    return write_table(slim, run_folder(spark, "conform_slim_tokens"))


def conform_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "snapshots", S.SNAPSHOT_DDL, S.SNAPSHOT_DEFAULTS, "conform_snapshots")


def conform_staging(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "staging_tokens", S.STAGING_DDL, S.STAGING_DEFAULTS, "conform_staging")


def conform_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "blacklist", S.BLACKLIST_DDL, None, "conform_blacklist")


def conform_delete_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "delete_logs", S.DELETE_LOG_DDL, None, "conform_delete_logs")


def conform_golden(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "golden_tokens", S.GOLDEN_DDL, S.LIST_DEFAULTS, "conform_golden")


def conform_silver(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "silver_tokens", S.SILVER_DDL, S.LIST_DEFAULTS, "conform_silver")


def audit_constraints(spark: SparkSession, folder: str) -> DataFrame:
    raw = {name: T.read_table(spark, folder, name) for name in audit.TABLE_RULES}
    conformed = {name: T.conform(df, audit.TABLE_RULES[name][0]) for name, df in raw.items()}
    return audit.audit_constraints(conformed)


def orphan_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return audit.orphan_snapshots(T.snapshots(spark, folder), T.tokens(spark, folder))


# ---------------------------------------------------------------- monitoring


def recycled_links(spark: SparkSession, folder: str) -> DataFrame:
    return insights.recycled_links(T.tokens(spark, folder))


def copied_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return insights.copied_tokens(T.tokens(spark, folder))


def price_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return insights.price_drawdown(T.observations(spark, folder))


def link_families(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Families of tokens tied by links; the blacklist is written with the members of blocked families appended."""
    obs, blacklist = T.observations(spark, folder), T.conform(T.read_table(spark, folder, "blacklist"), S.BLACKLIST_DDL)
    store = VersionedTables(spark, root or run_folder(spark, "link_families"))
    if not store.is_committed(0):
        attempt = store.attempt(0)
        found = attempt.write("families", families.link_families(obs, blacklist))
        attempt.write("blacklist", blacklist.unionByName(families.suspects(found, obs, blacklist)))
        attempt.commit()
    return store.read("families", 0)


def score_backtest(spark: SparkSession, folder: str, horizon: int = 300) -> DataFrame:
    """Price change ``horizon`` seconds after each admitted observation, by score class."""
    return outcomes.score_backtest(T.observations(spark, folder), horizon)


def crash_survival(spark: SparkSession, folder: str, floor: float = 0.2, split: float = 50) -> DataFrame:
    """How long tokens last before their price falls to ``floor`` times its peak, by the top holders' share."""
    return outcomes.crash_survival(T.observations(spark, folder), floor, split)


def approx_active_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_active_tokens(T.observations(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_score_quantiles(T.snapshots(spark, folder))


# ---------------------------------------------------------------- streams


def stream_land_pairs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The feed landed as a stream; pass the same ``root`` to resume a stopped run."""
    from launchsieve.streaming import jobs as streams

    root = root or run_folder(spark, "stream_land_pairs")
    pairs, _ = streams.land_pairs(spark, T.table_path(folder, "pair_responses"), root)
    return pairs


def stream_feed_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from launchsieve.streaming import jobs as streams

    root = root or run_folder(spark, "stream_feed_dedup")
    return streams.feed_dedup(spark, T.table_path(folder, "pair_responses"), root)


def stream_feed_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from launchsieve.streaming import jobs as streams

    root = root or run_folder(spark, "stream_feed_export")
    return streams.feed_export(spark, T.table_path(folder, "pair_responses"), root)


def stream_snapshots(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from launchsieve.streaming import jobs as streams

    root = root or run_folder(spark, "stream_snapshots")
    return streams.snapshots(spark, T.table_path(folder, "observations"), root)


def stream_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from launchsieve.streaming import jobs as streams

    root = root or run_folder(spark, "stream_ingest")
    tokens_df, _ = streams.ingest(
        spark, T.table_path(folder, "observations"), T.tokens(spark, folder), T.snapshots(spark, folder), root
    )
    return tokens_df


def _screened(spark: SparkSession, folder: str, root: str) -> DataFrame:
    from launchsieve.streaming import jobs as streams

    stored = T.tokens(spark, folder), T.snapshots(spark, folder)
    streams.ingest(spark, T.table_path(folder, "observations"), *stored, root, staging=T.staging(spark, folder))
    return streams.staged_rows(spark, root)


def stream_screen(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The staging table after each closed window was ingested, classified, boosted and staged; ``root`` resumes a stopped run."""
    return _screened(spark, folder, root or run_folder(spark, "stream_screen")).select(*S.STAGING_COLUMNS)


def stream_screen_windows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The tokens that each window of ``stream_screen`` stages, with the words trending in it."""
    return _screened(spark, folder, root or run_folder(spark, "stream_screen_windows")).where("window_start is not null")


def stream_liquidity_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Tokens whose liquidity halves within five minutes, from the observation stream; ``root`` resumes a stopped run."""
    from launchsieve.streaming import alerts

    root = root or run_folder(spark, "stream_liquidity_alerts")
    return alerts.stream_liquidity_alerts(spark, T.table_path(folder, "observations"), root)
