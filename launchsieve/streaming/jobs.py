"""Streaming versions of the feed and ingest jobs.

Each job reads its table as a file stream, keeps its progress in a checkpoint
under the run folder and writes through an exactly-once sink (the file sink's
commit log, or ``foreachBatch`` writes keyed by batch id), so a job that is
stopped and restarted on the same folder neither loses nor repeats rows.
Tests drive the streams with ``availableNow``.

Windows close when the watermark passes them. Windows still open when the
input ends are closed by a final step that computes them from the same input
with the batch operators, so the final result covers every window once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.config import DEFAULTS, Thresholds
from launchsieve.operators import admission, feed, scoring
from launchsieve.plans import replay, screening
from launchsieve.plans.history import HistoryLog, Past
from launchsieve.sources.store import VersionedTables, _Fs, attempt_path, write_table


def _run(query) -> None:
    query.awaitTermination()


def _file_stream(spark: SparkSession, path: str, ddl: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a table that is one file or a folder of files."""
    reader = spark.readStream.schema(S.struct_of(ddl))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not _Fs(spark, path).is_dir(path):
        # A file stream watches a folder; a one-character glob class selects exactly this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def responses_stream(spark: SparkSession, path: str) -> DataFrame:
    return _file_stream(spark, path, S.RESPONSE_DDL)


def land_pairs(spark: SparkSession, responses_path: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Land the feed as a stream into pair and reject tables; returns both, read back.

    One parse per body; the file sink records every committed micro-batch,
    so a restart continues after the last one.
    """
    landed = feed.land_feed(responses_stream(spark, responses_path)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("pair")).otherwise(F.lit("reject"))
    )
    query = (
        landed.writeStream.format("parquet")
        .option("path", f"{root}/landed")
        .option("checkpointLocation", f"{root}/checkpoint")
        .partitionBy("outcome")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    out = spark.read.parquet(f"{root}/landed")
    return (
        out.filter(F.col("outcome") == "pair").select(*feed.LANDED_COLUMNS),
        out.filter(F.col("outcome") == "reject").select(*feed.REJECT_COLUMNS),
    )


def _first_arrivals_stream(pairs: DataFrame, seconds: int, delay: str) -> DataFrame:
    others = [c for c in feed.LANDED_COLUMNS if c != "id"]
    first = F.min_by(F.struct(*others), F.struct(*[F.col(c) for c in feed.ARRIVAL_ORDER]))
    return (
        pairs.withWatermark("fetched_at", delay)
        .groupBy(F.window("fetched_at", f"{seconds} seconds").alias("_w"), "id")
        .agg(first.alias("_first"))
        .select(F.col("_w.start").alias("batch_start"), "id", "_first.*")
    )


class WindowLog:
    """Rows of closed windows, each window on disk once however often the job is stopped and run.

    A micro-batch is a version under twice its id, and the end of a run is the
    version after its last micro-batch. Each version keeps the start of the latest
    window that was closed by then; what the stream gives for such a window later
    was late and is dropped, and a version that exists is not written again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = VersionedTables(spark, root)

    def _closed(self, version: int) -> int | None:
        """Epoch microseconds of the latest closed window before a version."""
        before = self._log.latest(before=version)
        return None if before is None else self._log.read("closed", before).first()[0]

    def _deliver(self, version: int, rows: Callable[[int | None], DataFrame], last: Callable[[DataFrame], DataFrame]) -> None:
        if self._log.is_committed(version):
            return
        closed = self._closed(version)
        attempt = self._log.attempt(version)
        written = attempt.write("rows", rows(closed))
        latest = last(written).agg(F.max(F.unix_micros("batch_start"))).first()[0]
        latest = max((c for c in (closed, latest) if c is not None), default=None)
        attempt.write("closed", self._spark.createDataFrame([(latest,)], "through bigint"))
        attempt.commit()

    def micro_batch(self, rows: DataFrame, batch_id: int, finish: Callable[[DataFrame], DataFrame]) -> None:
        """Deliver the windows that the watermark closed in a micro-batch."""
        rows = rows.persist()  # a second evaluation would run the stream's state again
        self._deliver(2 * batch_id, lambda closed: finish(_after(rows, closed)), lambda written: written)
        rows.unpersist()

    def end_of_input(self, pairs: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> None:
        """Deliver the windows of ``pairs``, all of the input, that are still open."""
        done = self._log.latest()
        version = 1 if done is None else done + 1 - done % 2
        if done is None or done % 2 == 0:
            self._deliver(version, lambda closed: finish(feed.dedup_first(_after(pairs, closed))), lambda _: pairs)

    def rows(self) -> DataFrame:
        return self._log.read_all("rows")


def _after(batched: DataFrame, closed: int | None) -> DataFrame:
    return batched if closed is None else batched.filter(F.unix_micros("batch_start") > closed)


def _deliver_windows(
    spark: SparkSession,
    responses_path: str,
    root: str,
    delay: str,
    t: Thresholds,
    keep: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """First arrivals of every closed window through ``finish``; the end of the input closes all windows."""
    windows = WindowLog(spark, f"{root}/windows")
    pairs = keep(feed.pairs_of(feed.land_feed(responses_stream(spark, responses_path))))
    query = (
        _first_arrivals_stream(pairs, t.batch_seconds, delay)
        .writeStream.outputMode("append")
        .foreachBatch(lambda rows, batch_id: windows.micro_batch(rows, batch_id, finish))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    landed = feed.land_feed(spark.read.schema(S.struct_of(S.RESPONSE_DDL)).parquet(responses_path))
    windows.end_of_input(feed.assign_batches(keep(feed.pairs_of(landed)), t.batch_seconds), finish)
    return windows.rows()


def feed_dedup(
    spark: SparkSession, responses_path: str, root: str, delay: str = "10 seconds", t: Thresholds = DEFAULTS
) -> DataFrame:
    """First arrival per id in each window, delivered once per window as the watermark closes it."""
    cols = ["batch_start", *feed.LANDED_COLUMNS]
    return _deliver_windows(spark, responses_path, root, delay, t, lambda pairs: pairs, lambda firsts: firsts.select(*cols))


def feed_export(
    spark: SparkSession, responses_path: str, root: str, delay: str = "10 seconds", t: Thresholds = DEFAULTS
) -> DataFrame:
    """Store documents per closed window, each written once; rejects quarantined."""
    rejects_query = (
        feed.rejects_of(feed.land_feed(responses_stream(spark, responses_path)))
        .writeStream.format("parquet")
        .option("path", f"{root}/rejects")
        .option("checkpointLocation", f"{root}/checkpoint_rejects")
        .trigger(availableNow=True)
        .start()
    )
    _run(rejects_query)

    def documents(firsts: DataFrame) -> DataFrame:
        return feed.store_documents(feed.normalize_pairs(firsts), t.max_rows_per_document)

    return _deliver_windows(spark, responses_path, root, delay, t, feed.discovery_filter, documents)


def observations_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    from launchsieve.sources.tables import clean_doubles

    return clean_doubles(_file_stream(spark, path, S.OBSERVATION_DDL, files_per_trigger))


def snapshots(
    spark: SparkSession, observations_path: str, root: str, delay: str = "10 minutes", t: Thresholds = DEFAULTS
) -> DataFrame:
    """History rows appended as observations stream in, once per seq.

    Replays share seq and arrival time, so deduplicating on both under a
    watermark on arrival time keeps the dedup state bounded.
    """
    obs = observations_stream(spark, observations_path)
    distinct = obs.withWatermark("arrived_at", delay).dropDuplicates(["seq", "arrived_at"])
    rows = scoring.build_snapshots(admission.admit(distinct, t))
    query = (
        rows.writeStream.format("parquet")
        .option("path", f"{root}/history")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(f"{root}/history")


def ingest(
    spark: SparkSession,
    observations_path: str,
    tokens_df: DataFrame,
    history: DataFrame,
    root: str,
    delay_seconds: int = 600,
    t: Thresholds = DEFAULTS,
    files_per_trigger: int | None = None,
    staging: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply the ingest job to each closed arrival window of the observation stream.

    Each micro-batch lands its rows under its batch id, then applies every window that
    the watermark (latest arrival minus ``delay_seconds``) has closed, in window order,
    to the last committed state, and commits token table, history and progress together
    as the next version; with no window to close it writes none. The history grows by
    what the windows add and delete. A micro-batch that is run again finds its windows
    applied and leaves the state alone. When the input ends, the windows still open are applied to a copy of the
    state's last version: the resumable state only advances with the watermark, so a
    later run with more input still finds its windows open.

    With ``staging``, each window's ingest is followed by classifying, boosting and staging;
    ``staged_rows`` then reads the staging table from ``root``.
    """
    store = VersionedTables(spark, f"{root}/state")
    seconds = t.batch_seconds
    top = history.agg(F.max("id")).first()[0]
    id_base = 0 if top is None else int(top) + 1
    cycle, start = None, {"progress": _progress(spark, None, None)}
    if staging is not None:
        nothing = F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("array<string>").alias("shared_words")
        cycle, start["staged"] = screening.screen_changes, staging.select(*nothing, *S.STAGING_COLUMNS)
    replay.start_state(store, tokens_df, history, start)

    def open_windows() -> tuple[DataFrame | None, int | None, Row]:
        """Landed rows that are not applied yet, the latest arrival and the progress."""
        prog = store.read("progress").first()
        applied = prog["applied_through"]
        # One summary row per landed micro-batch: micro-batches whose latest window is already
        # applied are pruned by partition, so each step reads only rows it may still need.
        landed = spark.read.parquet(f"{root}/landed")
        max_arrival = landed.agg(F.max("max_arrival")).first()[0]
        waiting = landed if applied is None else landed.filter(F.col("max_b") > applied)
        first = waiting.agg(F.min("batch")).first()[0]
        if first is None:
            return None, max_arrival, prog
        rows = spark.read.parquet(f"{root}/pending").filter(F.col("batch") >= first).drop("batch", "attempt")
        return (rows if applied is None else rows.filter(F.col("_b") > applied)), max_arrival, prog

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch id lands a second attempt; its rows repeat seq values, which every
        # step downstream treats as one observation.
        landed = write_table(replay.log_batches(batch, seconds), attempt_path(f"{root}/pending/batch={batch_id}"))
        summary = landed.agg(F.max("_b").alias("max_b"), F.max(F.unix_seconds("arrived_at")).alias("max_arrival"))
        summary.write.parquet(attempt_path(f"{root}/landed/batch={batch_id}"))
        rows, max_arrival, prog = open_windows()
        if rows is None or max_arrival is None:
            return
        closed = rows.filter(F.col("_b") + seconds <= max_arrival - delay_seconds)
        first, last = closed.agg(F.min("_b"), F.max("_b")).first()
        as_of, width = prog["as_of"], replay.MAX_SEGMENT_BATCHES * seconds

        def progress(cal: replay.Calendar, _: Past, __: DataFrame) -> dict[str, DataFrame]:
            return {"progress": _progress(spark, int(cal.starts[-1]), int(cal.as_of[-1]))}

        for start in [] if first is None else range(first, last + 1, width):
            part = closed.filter((F.col("_b") >= start) & (F.col("_b") < start + width))
            before = store.latest()
            cal = replay.apply_log(store, before, before + 1, part, id_base, as_of, t, extra=progress, cycle=cycle)
            as_of = as_of if cal is None else int(cal.as_of[-1])

    query = (
        observations_stream(spark, observations_path, files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    last, log = store.latest(), HistoryLog(store)
    rows = open_windows()[0] if _Fs(spark, root).exists(f"{root}/landed") else None
    if rows is None:
        return store.read("tokens", last), log.rows(last)
    carry = store.read("progress", last).first()["as_of"]
    admitted = replay.stored_rows(rows, t)
    new = replay.snapshots_of(admitted, id_base)
    cal = replay.calendar_of(rows, carry)
    results = VersionedTables(spark, f"{root}/result")
    done = results.latest()
    attempt = results.attempt(0 if done is None else done + 1)
    if cycle is None:
        changes = replay.replay_changes(store.read("tokens", last), log.past(last, new), admitted, new, cal, t)
    else:
        changes, staged = cycle(store.read("tokens", last), store.read_all("staged", last), log.past(last, new), admitted, new, cal, id_base, t)
        attempt.write("staged", staged)
    tokens_now, added, deleted = (attempt.write(name, getattr(changes, name)) for name in changes._fields)
    attempt.commit()
    left = log.rows(last).join(deleted, "token_id", "left_anti").select(*added.columns)
    return tokens_now, left.unionByName(added)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every staged token after an ``ingest`` with staging, with its window and that window's shared words.

    Rows of windows that the watermark has closed are written once, with their window's
    state; those of windows still open belong to the newest run's result.
    """
    rows, results = VersionedTables(spark, f"{root}/state").read_all("staged"), VersionedTables(spark, f"{root}/result")
    return rows if results.latest() is None else rows.unionByName(results.read("staged"))


def _progress(spark: SparkSession, applied_through: int | None, as_of: int | None) -> DataFrame:
    return spark.createDataFrame([(applied_through, as_of)], "applied_through bigint, as_of bigint")
