"""Live alerts on tokens whose pool liquidity collapses within minutes.

A row can only be judged once no earlier row of its token may still arrive, so rows
wait in the token's state until the watermark has passed them; an event-time timer
wakes tokens that get no new rows. State keeps the waiting rows, the judged ones that
still count for a peak, and whether the last judged row was low.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from launchsieve.functions.ordered import with_previous
from launchsieve.sources.tables import clean_doubles
from launchsieve.streaming.jobs import observations_stream

ALERT_DDL = "seq bigint, id string, observed_at bigint, peak double, cur_liq_usd double"


def _known_liquidity(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("cur_liq_usd") >= 0).select("seq", "id", "observed_at", "cur_liq_usd")


def liquidity_alerts(obs: DataFrame, keep: float = 0.5, span: int = 300) -> DataFrame:
    """Rows of a whole table at which a token's liquidity first is ``keep`` times its peak of the last ``span`` seconds or less.

    ``obs`` has NaN as null. A row's window of time lies in its own slice of ``span``
    seconds and the one before; each slice also gets the rows of the one before, so a
    much traded token is judged in many small groups.
    """
    rows = _known_liquidity(obs.dropDuplicates(["seq"]))
    own = F.floor(F.col("observed_at") / span)
    sliced = rows.withColumn("_own", own).withColumn("_slice", F.explode(F.array(own, own + 1)))
    earlier = F.max("cur_liq_usd").over(Window.partitionBy("id", "_slice").orderBy("observed_at").rangeBetween(-span, -1))
    second = Window.partitionBy("id", "_slice", "observed_at").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = sliced.withColumn("peak", F.greatest(earlier, F.max("cur_liq_usd").over(second))).where("_own = _slice").drop("_own", "_slice")
    low = peaks.withColumn("_low", (F.col("peak") > 0) & (F.col("cur_liq_usd") <= keep * F.col("peak")))
    judged = with_previous(low, "id", ["observed_at", "seq"], {"_low_before": "_low"})
    return judged.where("_low and not coalesce(_low_before, false)").select("seq", "id", "observed_at", "peak", "cur_liq_usd")


def _judge(keep: float, span: int) -> Callable:
    """The step of one token; it closes over plain numbers only, so tasks need no package."""
    kind = np.dtype([("at", "<i8"), ("seq", "<i8"), ("liquidity", "<f8")])
    columns = ["seq", "id", "observed_at", "peak", "cur_liq_usd"]

    def run(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        waiting, judged, low = state.get if state.exists else (b"", b"", False)
        waiting, judged = np.frombuffer(waiting, kind), np.frombuffer(judged, kind)
        parts = [waiting]
        for frame in frames:
            part = np.zeros(len(frame), kind)
            part["at"], part["seq"], part["liquidity"] = frame["observed_at"], frame["seq"], frame["cur_liq_usd"]
            parts.append(part)
        rows = np.unique(np.concatenate(parts))  # in order of time and seq; replayed rows are equal
        mark = state.getCurrentWatermarkMs() // 1000
        due, waiting = rows[rows["at"] <= mark], rows[rows["at"] > mark]

        peaks: deque = deque()  # rows of the window that no later one exceeds, highest first

        def push(at: int, liquidity: float) -> None:
            while peaks and peaks[-1][1] <= liquidity:
                peaks.pop()
            peaks.append((at, liquidity))

        for at, _, liquidity in judged.tolist():
            push(at, liquidity)
        alerts = []
        for at, seq, liquidity in due.tolist():
            push(at, liquidity)
            while peaks[0][0] < at - span:
                peaks.popleft()
            peak, before = peaks[0][1], low
            low = peak > 0 and liquidity <= keep * peak
            if low and not before:
                alerts.append((seq, key[0], at, peak, liquidity))
        judged = np.concatenate([judged, due])
        judged = judged[judged["at"] >= mark - span]
        state.update((waiting.tobytes(), judged.tobytes(), bool(low)))
        if len(waiting):
            state.setTimeoutTimestamp(int(waiting["at"][0]) * 1000)
        yield pd.DataFrame(alerts, columns=columns)

    return run


def stream_liquidity_alerts(
    spark: SparkSession,
    observations_path: str,
    root: str,
    keep: float = 0.5,
    span: int = 300,
    delay: str = "10 minutes",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each alert once to ``<root>/alerts`` as the watermark passes it; returns all alerts of the input.

    What the watermark has not passed when the input ends is judged from the whole
    table and returned, but not appended: a later run with more input may still find
    earlier rows for it, and no appended alert is ever withdrawn.
    """
    obs = observations_stream(spark, observations_path, files_per_trigger)
    timed = _known_liquidity(obs).withColumn("_time", F.timestamp_seconds("observed_at")).withWatermark("_time", delay)
    alerts = timed.groupBy("id").applyInPandasWithState(
        _judge(keep, span), ALERT_DDL, "waiting binary, judged binary, low boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    query = (
        alerts.writeStream.format("parquet")
        .option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    appended = spark.read.schema(ALERT_DDL).parquet(f"{root}/alerts")
    table = clean_doubles(spark.read.schema(obs.schema).parquet(observations_path))
    return appended.unionByName(liquidity_alerts(table, keep, span).join(appended, "seq", "left_anti"))
