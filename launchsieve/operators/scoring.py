"""Per-observation features and score, history rows, and per-token history aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve.config import DEFAULTS, Thresholds
from launchsieve.functions import sql as _sql
from launchsieve.functions.columns import ratio_or_zero
from launchsieve.functions.ordered import with_previous

FEATURES = ("liquidity_growth", "volume_to_fdv_ratio", "buy_sell_ratio", "fdv_growth", "price_momentum")
# Values stored in the history when a feature or the score is unknown.
FEATURE_FALLBACKS = {
    "liquidity_growth": 0.1,
    "volume_to_fdv_ratio": 0.1,
    "buy_sell_ratio": 1.0,
    "fdv_growth": 0.1,
    "price_momentum": 0.1,
}
SCORE_FALLBACK = 0.1
HISTORY_ORDER = ("created_timestamp", "id")


def feature_columns() -> list[Column]:
    """The five zero-guarded ratios: 0 when a divisor or baseline is 0, null on a null input."""
    init_usd, init_token = F.col("init_liq_usd"), F.col("init_liq_token")
    baseline_zero = (init_usd == 0) | (init_token == 0)
    momentum = F.when(baseline_zero, F.lit(0.0)).otherwise(
        F.try_divide(F.col("price_usd"), F.try_divide(init_usd, init_token))
    )
    return [
        ratio_or_zero("cur_liq_usd", "init_liq_usd").alias("liquidity_growth"),
        ratio_or_zero("volume", "fdv").alias("volume_to_fdv_ratio"),
        ratio_or_zero("buys_count", "sells_count").alias("buy_sell_ratio"),
        ratio_or_zero("fdv", "init_liq_usd").alias("fdv_growth"),
        momentum.alias("price_momentum"),
    ]


def score_of(lg: Column, vf: Column, bs: Column, fg: Column, pm: Column) -> Column:
    """Weighted composite score of raw features.

    Four capped terms (no lower cap) and one band test; a null in any capped
    term makes the score null, a null buy/sell ratio only loses its band term.
    """
    a = F.when(lg > 2, F.lit(1.0)).otherwise(lg / 2)
    b = F.when(vf > 0.1, F.lit(1.0)).otherwise(vf / 0.1)
    c = F.when(bs.between(1.2, 3), F.lit(1.0)).otherwise(F.lit(0.0))
    d = F.when(fg > 10, F.lit(1.0)).otherwise(fg / 10)
    e = F.when(pm > 1, F.lit(1.0)).otherwise(pm)
    return F.lit(0.25) * a + F.lit(0.25) * b + F.lit(0.15) * c + F.lit(0.20) * d + F.lit(0.15) * e


def observation_features(obs: DataFrame) -> DataFrame:
    """seq, id, observed_at and the five raw features of every observation."""
    return obs.select("seq", "id", "observed_at", *feature_columns())


def with_score(features: DataFrame) -> DataFrame:
    """Add the raw composite score to a frame of features."""
    return features.withColumn("composite_score", score_of(*[F.col(f) for f in FEATURES]))


def composite_score(obs: DataFrame) -> DataFrame:
    """seq, id, observed_at and the raw composite score of every observation."""
    return with_score(observation_features(obs)).select("seq", "id", "observed_at", "composite_score")


def build_snapshots(admitted: DataFrame, id_base: int | Column = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """One history row per admitted observation, unknown values stored as fallbacks.

    The history id is ``id_base + seq``; callers pass a base above every
    existing history id and below every new one, so ids stay unique.
    """
    scored = with_score(admitted.select("seq", "id", "observed_at", *carry, *feature_columns()))
    base = id_base if isinstance(id_base, Column) else F.lit(id_base)
    return scored.select(
        (base + F.col("seq")).cast("long").alias("id"),
        F.col("id").alias("token_id"),
        *[F.coalesce(F.col(f), F.lit(FEATURE_FALLBACKS[f])).alias(f) for f in FEATURES],
        F.coalesce(F.col("composite_score"), F.lit(SCORE_FALLBACK)).alias("composite_score"),
        F.col("observed_at").cast("long").alias("created_timestamp"),
        F.col("seq"),
        *carry,
    )


def snapshot_activity(history: DataFrame, as_of: int, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per token: snapshot count, latest time and scoring eligibility at ``as_of``."""
    agg = history.groupBy("token_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.max("created_timestamp").alias("latest")
    )
    return agg.withColumn("eligible", eligible(F.col("n_snapshots"), F.col("latest"), as_of, t))


def eligible(n: Column, latest: Column, as_of: int | Column, t: Thresholds = DEFAULTS) -> Column:
    """At least the minimum number of snapshots, the latest strictly fresher than the limit."""
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.coalesce((n >= t.min_snapshots) & ((as_of - latest) < t.fresh_seconds), F.lit(False))


def _span_end(rate: float) -> Column:
    """End of the fixed span of time that a snapshot falls in.

    Weights are first summed against the end of a span short enough that none
    underflows, and the few sums per token are then moved to its latest snapshot.
    """
    span = max(1, int(50 * 3600 / rate)) if rate > 0 else 1 << 40
    return (F.floor(F.col("created_timestamp") / span) * span + span).cast("long")


def _decay(from_: Column, to: Column, rate: float) -> Column:
    return F.exp(F.lit(-rate) * (to - from_).cast("double") / F.lit(3600.0))


def _weight_sums(rate: float) -> list[Column]:
    w = _decay(F.col("created_timestamp"), F.col("_end"), rate)
    return [F.sum(w).alias("weight"), F.sum(F.col("composite_score") * w).alias("weighted")]


def _moved(name: str, rate: float) -> Column:
    """Sum of a token's span sums in ``_spans``, weighted as of its latest snapshot."""
    moved = F.transform("_spans", lambda s: s[name] * _decay(s["_end"], F.col("latest"), rate))
    # Null sums (no score known) are skipped, as an aggregate would.
    known = F.filter(moved, lambda v: v.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, v: total + v))


def decayed_average(history: DataFrame, as_of: int, rate: float = DEFAULTS.decay_per_hour) -> DataFrame:
    """Exponentially time-weighted mean score per token: sum(s*w) / sum(w).

    ``w = exp(-rate * age in hours at as_of)``; ``as_of`` cancels out of the ratio.
    """
    spans = history.withColumn("_end", _span_end(rate)).groupBy("token_id", "_end")
    sums = spans.agg(F.max("created_timestamp").alias("_latest"), *_weight_sums(rate))
    tokens = sums.groupBy("token_id").agg(
        F.max("_latest").alias("latest"), F.collect_list(F.struct("_end", "weight", "weighted")).alias("_spans")
    )
    return tokens.select("token_id", (_moved("weighted", rate) / _moved("weight", rate)).alias("weighted_avg"))


def _pct_change() -> Column:
    return F.when(
        F.col("prev_score") != 0,
        (F.col("composite_score") - F.col("prev_score")) / F.col("prev_score") * F.lit(100.0),
    )


def score_changes(history: DataFrame) -> DataFrame:
    """Previous score and percentage change of every snapshot, per token in (time, id) order."""
    base = history.select("id", "token_id", "created_timestamp", "composite_score")
    return with_previous(base, "token_id", list(HISTORY_ORDER), {"prev_score": "composite_score"}).select(
        "id", "token_id", "created_timestamp", "composite_score", "prev_score", _pct_change().alias("pct_change")
    )


def cumulative_growth(history: DataFrame) -> DataFrame:
    """Per token, the sum of step-to-step percentage score changes (null when none)."""
    return score_changes(history).groupBy("token_id").agg(F.sum("pct_change").alias("growth"))


def running_scores(
    history: DataFrame, before: DataFrame | None = None, rate: float = DEFAULTS.decay_per_hour
) -> DataFrame:
    """Per token what later snapshots need to know of all earlier ones.

    Gives token_id, n_snapshots, latest, last_id and last_score (of the latest
    snapshot), weight and weighted (sums of w and s*w with w = 1 at ``latest``) and
    growth. ``before`` holds such rows for snapshots that all precede those of
    ``history``; the result covers both, equal to a run over all snapshots, while only
    ``history`` is read and put in order.
    """
    columns = ["id", "token_id", "created_timestamp", "composite_score"]
    rows = history.select(*columns, F.lit(False).alias("_known"))
    if before is not None:
        last = [F.col("last_id").alias("id"), "token_id", F.col("latest").alias("created_timestamp"), F.col("last_score").alias("composite_score")]
        rows = rows.unionByName(before.select(*last, F.lit(True).alias("_known")))
    lagged = with_previous(rows, "token_id", list(HISTORY_ORDER), {"prev_score": "composite_score"})
    last = F.struct("created_timestamp", "id", "composite_score")
    sums = (
        lagged.where("not _known")
        .withColumn("pct_change", _pct_change())
        .withColumn("_end", _span_end(rate))
        .groupBy("token_id", "_end")
        .agg(F.count(F.lit(1)).alias("n_snapshots"), F.max(last).alias("_last"), F.sum("pct_change").alias("growth"), *_weight_sums(rate))
    )
    if before is not None:
        known = F.struct(F.col("latest").alias("created_timestamp"), F.col("last_id").alias("id"), F.col("last_score").alias("composite_score"))
        sums = sums.unionByName(
            before.select("token_id", F.col("latest").alias("_end"), "n_snapshots", known.alias("_last"), "growth", "weight", "weighted")
        )
    tokens = sums.groupBy("token_id").agg(
        F.sum("n_snapshots").alias("n_snapshots"),
        F.max("_last").alias("_last"),
        F.sum("growth").alias("growth"),
        F.collect_list(F.struct("_end", "weight", "weighted")).alias("_spans"),
    ).withColumn("latest", F.col("_last.created_timestamp"))
    return tokens.select(
        "token_id",
        "n_snapshots",
        "latest",
        F.col("_last.id").alias("last_id"),
        F.col("_last.composite_score").alias("last_score"),
        _moved("weight", rate).alias("weight"),
        _moved("weighted", rate).alias("weighted"),
        "growth",
    )


def score_stats(history: DataFrame, before: DataFrame | None = None, rate: float = DEFAULTS.decay_per_hour) -> DataFrame:
    """Count, latest time, decayed average and growth per token; ``before`` as in ``running_scores``."""
    average = (F.col("weighted") / F.col("weight")).alias("weighted_avg")
    return running_scores(history, before, rate).select("token_id", "n_snapshots", "latest", average, "growth")


# SQL stating the result: raw features, raw score, history rows, and per-token history aggregates.
OBSERVATION_FEATURES_SQL = f"""
WITH obs AS ({_sql.DISTINCT_OBSERVATIONS_SQL})
SELECT seq, id, observed_at, {_sql.FEATURES_SELECT_SQL} FROM obs
"""

COMPOSITE_SCORE_SQL = f"""
WITH f AS ({OBSERVATION_FEATURES_SQL})
SELECT seq, id, observed_at, {_sql.SCORE_OF_FEATURES_SQL} AS composite_score FROM f
"""

SNAPSHOT_ACTIVITY_SQL = f"""
SELECT token_id, count(*) AS n_snapshots, max(created_timestamp) AS latest,
       coalesce(count(*) >= 10 AND {_sql.AS_OF} - max(created_timestamp) < 60, false) AS eligible
FROM snapshots GROUP BY token_id
"""

DECAYED_AVERAGE_SQL = f"""
SELECT token_id,
       sum(composite_score * exp(-1e-1 * ({_sql.AS_OF} - created_timestamp) / 3600e0))
       / sum(exp(-1e-1 * ({_sql.AS_OF} - created_timestamp) / 3600e0)) AS weighted_avg
FROM snapshots GROUP BY token_id
"""

SCORE_CHANGES_SQL = """
SELECT id, token_id, created_timestamp, composite_score, prev_score,
       CASE WHEN prev_score <> 0 THEN (composite_score - prev_score) / prev_score * 100 END AS pct_change
FROM (
  SELECT id, token_id, created_timestamp, composite_score,
         lag(composite_score) OVER (PARTITION BY token_id ORDER BY created_timestamp, id) AS prev_score
  FROM snapshots)
"""

CUMULATIVE_GROWTH_SQL = f"""
SELECT token_id, sum(pct_change) AS growth FROM ({SCORE_CHANGES_SQL}) GROUP BY token_id
"""

BUILT_SNAPSHOTS_SQL = f"""
WITH obs AS ({_sql.DISTINCT_OBSERVATIONS_SQL}),
adm AS (SELECT * FROM obs WHERE NOT ({_sql.ANY_REJECT_SQL})),
f AS (SELECT seq, id, observed_at, {_sql.FEATURES_SELECT_SQL} FROM adm)
SELECT seq AS id, id AS token_id,
       coalesce(liquidity_growth, 1e-1) AS liquidity_growth,
       coalesce(volume_to_fdv_ratio, 1e-1) AS volume_to_fdv_ratio,
       coalesce(buy_sell_ratio, 1) AS buy_sell_ratio,
       coalesce(fdv_growth, 1e-1) AS fdv_growth,
       coalesce(price_momentum, 1e-1) AS price_momentum,
       coalesce({_sql.SCORE_OF_FEATURES_SQL}, 1e-1) AS composite_score,
       observed_at AS created_timestamp, seq
FROM f
"""
