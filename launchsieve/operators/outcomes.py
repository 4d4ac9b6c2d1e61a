"""What became of tokens after they were scored or launched: later prices and crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchsieve.config import DEFAULTS, Thresholds
from launchsieve.functions.ordered import median_per_key, with_running_max
from launchsieve.operators import admission
from launchsieve.operators.scoring import build_snapshots
from launchsieve.sources.store import work_root


def _priced(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("price_usd") > 0)


def later_prices(starts: DataFrame, obs: DataFrame, horizon: int) -> DataFrame:
    """``starts`` (id, seq, observed_at, price_usd, ...) with ``outcome``: the first price from ``horizon`` to twice that later, or null.

    Starts wait at their horizon among the prices, and one scan from the newest row
    back carries the nearest price to each: rows and starts of a much traded token are
    cut into chunks, and no pairs are formed.
    """
    next_ = F.struct((-F.col("observed_at")).alias("back"), (-F.col("seq")).alias("seq"), "price_usd")
    prices = _priced(obs).select("id", (-F.col("observed_at")).alias("_back"), F.lit(0).alias("_start"), next_.alias("_next"))
    nothing = F.lit(None).cast(prices.schema["_next"].dataType)
    asked = starts.select("*", (-(F.col("observed_at") + horizon)).alias("_back"), F.lit(1).alias("_start"), nothing.alias("_next"))
    scanned = with_running_max(prices.unionByName(asked, allowMissingColumns=True), "id", ["_back", "_start"], "_next", "_found")
    in_time = -F.col("_found.back") <= F.col("observed_at") + 2 * horizon
    return scanned.where("_start = 1").select(*starts.columns, F.when(in_time, F.col("_found.price_usd")).alias("outcome"))


def score_backtest(obs: DataFrame, horizon: int = 300, t: Thresholds = DEFAULTS) -> DataFrame:
    """Price change after each admitted observation, by the class of its stored score.

    ``obs`` has NaN as null; rows with equal seq count once.
    """
    distinct = admission.distinct_observations(obs)
    admitted = _priced(admission.admit(distinct, t))
    score = F.round("composite_score", 9)
    classes = F.when(score >= t.score_high, 3).when(score >= t.score_mid, 2).otherwise(1).alias("score_class")
    scored = build_snapshots(admitted, carry=("price_usd",)).select(
        F.col("token_id").alias("id"), "seq", F.col("created_timestamp").alias("observed_at"), "price_usd", classes
    )
    work_root(obs.sparkSession)
    change = ((F.col("outcome") / F.col("price_usd") - 1) * 100).alias("change")
    changes = later_prices(scored, distinct, horizon).select("score_class", change).checkpoint()
    known = F.count("change")
    stats = changes.groupBy("score_class").agg(
        F.count(F.lit(1)).alias("starts"),
        known.alias("outcomes"),
        F.avg("change").alias("mean_change"),
        F.when(known > 0, F.count_if(F.col("change") > 0) / known).alias("share_up"),
    )
    medians = median_per_key(changes, "score_class", "change").withColumnRenamed("median", "median_change")
    return stats.join(medians, "score_class", "left").select("score_class", "starts", "outcomes", "mean_change", "median_change", "share_up")


def crash_times(obs: DataFrame, floor: float = 0.2, split: float = 50) -> DataFrame:
    """Per priced token its holders group, the seconds it was watched and whether it crashed at their end.

    A token crashes at the first price of ``floor`` times its highest one so far or less.
    """
    order = F.struct("observed_at", "seq")
    rows = _priced(admission.distinct_observations(obs)).select("id", "observed_at", "seq", "price_usd", "top_holders_perc")
    peaks = with_running_max(rows, "id", ["observed_at", "seq"], "price_usd", "_peak")
    tokens = peaks.groupBy("id").agg(
        F.min(order)["observed_at"].alias("_first"),
        F.min_by(F.struct("top_holders_perc"), order)["top_holders_perc"].alias("_share"),
        F.max("observed_at").alias("_last"),
        F.min(F.when(F.col("price_usd") <= floor * F.col("_peak"), F.col("observed_at"))).alias("_crash"),
    )
    holders = F.when(F.col("_share") >= split, "high").when(F.col("_share") < split, "low").otherwise("unknown")
    return tokens.select(
        "id", holders.alias("holders"), (F.coalesce("_crash", "_last") - F.col("_first")).alias("t"), F.col("_crash").isNotNull().alias("crashed")
    )


def crash_survival(obs: DataFrame, floor: float = 0.2, split: float = 50) -> DataFrame:
    """Share of tokens that outlast each crash time, by holders group: the product of 1 - crashes / at_risk so far.

    Tokens are counted per second first, so the running totals go over at most one
    row for each second that the observations span.
    """
    times = crash_times(obs, floor, split).groupBy("holders", "t").agg(F.count(F.lit(1)).alias("_ended"), F.count_if("crashed").alias("crashes"))
    by_time = Window.partitionBy("holders").orderBy("t")
    onwards = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = times.withColumn("at_risk", F.sum("_ended").over(onwards)).where("crashes > 0")
    survival = F.product(1 - F.col("crashes") / F.col("at_risk")).over(so_far)
    return at_risk.select("holders", "t", "at_risk", "crashes", survival.alias("survival"))
