"""Priority tiers, staging candidates and the staging move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.config import DEFAULTS, PRIORITY_STAGED, STAGEABLE_PRIORITIES, Thresholds


def classifiable() -> Column:
    """Scored tokens that are not staged; a null priority is skipped too."""
    p = F.col("priority_level")
    return (
        F.col("weighted_avg_composite_score").isNotNull()
        & F.col("cumulative_composite_growth").isNotNull()
        & p.isNotNull()
        & (p != PRIORITY_STAGED)
    )


def class_columns(t: Thresholds = DEFAULTS) -> list[Column]:
    """Score, growth and cap classes, points and tier.

    Averages are rounded to 9 places before the class test so that summation
    noise does not push a constant score under a threshold. The tier bands
    leave 8.5 and 11.5 points in tier 4, as the model defines.
    """
    avg = F.round(F.col("weighted_avg_composite_score"), 9)
    score = F.when(avg >= t.score_high, 3).when(avg >= t.score_mid, 2).otherwise(1)
    growth = F.when(F.col("cumulative_composite_growth") >= t.growth_high, 1).otherwise(0)
    fdv = F.col("fdv")
    cap = F.when(fdv >= t.cap_high, 3).when(fdv >= t.cap_mid, 2).otherwise(1)
    points = F.lit(3.0) * score + F.lit(0.5) * growth + F.lit(2.0) * cap
    tier = (
        F.when(points >= 12, 1)
        .when((points >= 9) & (points <= 11), 2)
        .when((points >= 6) & (points <= 8), 3)
        .otherwise(4)
    )
    return [
        score.cast("int").alias("score_class"),
        growth.cast("int").alias("growth_class"),
        cap.cast("int").alias("cap_class"),
        points.alias("points"),
        tier.cast("int").alias("tier"),
    ]


def token_classes(tokens_df: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Classes, points and tier of every classifiable token."""
    return tokens_df.filter(classifiable()).select("id", *class_columns(t))


def classify(tokens_df: DataFrame, as_of: int | Column, t: Thresholds = DEFAULTS) -> DataFrame:
    """Set priority tiers 1-4 on classifiable tokens (overwriting a boost) and stamp them.

    A projection only: the rule reads each row on its own, so nothing shuffles.
    """
    tier = class_columns(t)[-1]
    hit = classifiable()
    cols = []
    for c in tokens_df.columns:
        if c == "priority_level":
            cols.append(F.when(hit, tier.cast("double")).otherwise(F.col(c)).alias(c))
        elif c == "internal_update_timestamp":
            cols.append(F.when(hit, F.lit(as_of)).otherwise(F.col(c)).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return tokens_df.select(*cols)


def is_stageable(priority: str = "priority_level") -> Column:
    return F.col(priority).isin(list(STAGEABLE_PRIORITIES))


def staging_candidates(tokens_df: DataFrame) -> DataFrame:
    """Priorities 0.5, 1 and 2, best first, ties by id."""
    return tokens_df.filter(is_stageable()).orderBy("priority_level", "id")


def stage(tokens_df: DataFrame, staging_df: DataFrame, as_of: int) -> tuple[DataFrame, DataFrame]:
    """Copy candidates to staging and mark them staged.

    The copy holds the priority (as ``vip_priority_level``) and stamp from
    before the mark; an id already staged keeps its staging row. Candidates
    then get priority 5 and the stamp ``as_of``.
    """
    copies = (
        tokens_df.filter(is_stageable())
        .withColumnRenamed("priority_level", "vip_priority_level")
        .select(*S.STAGING_COLUMNS)
    )
    new_copies = copies.join(staging_df.select("id"), "id", "left_anti")
    new_staging = staging_df.select(*S.STAGING_COLUMNS).unionByName(new_copies)
    hit = is_stageable()
    cols = []
    for c in tokens_df.columns:
        if c == "priority_level":
            cols.append(F.when(hit, F.lit(PRIORITY_STAGED)).otherwise(F.col(c)).alias(c))
        elif c == "internal_update_timestamp":
            cols.append(F.when(hit, F.lit(as_of)).otherwise(F.col(c)).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return tokens_df.select(*cols), new_staging


def review_packets(staging_df: DataFrame) -> DataFrame:
    """Review sheet of staged tokens with the fields a reviewer reads, best first."""
    return staging_df.select(
        "id", "vip_priority_level", "symbol", "name", "twitter", "website", "telegram", "imgUrl", "medium", "reddit"
    ).orderBy("vip_priority_level", "id")


# SQL stating the result: classes and tiers, staging candidates, review sheet.
TOKEN_CLASSES_SQL = """
SELECT id, score_class, growth_class, cap_class, points,
       CASE WHEN points >= 12 THEN 1 WHEN points BETWEEN 9 AND 11 THEN 2
            WHEN points BETWEEN 6 AND 8 THEN 3 ELSE 4 END AS tier
FROM (
  SELECT id, score_class, growth_class, cap_class,
         3e0 * score_class + 5e-1 * growth_class + 2e0 * cap_class AS points
  FROM (
    SELECT id,
      CASE WHEN round(weighted_avg_composite_score, 9) >= 7e-1 THEN 3
           WHEN round(weighted_avg_composite_score, 9) >= 5e-1 THEN 2 ELSE 1 END AS score_class,
      CASE WHEN cumulative_composite_growth >= 100 THEN 1 ELSE 0 END AS growth_class,
      CASE WHEN fdv >= 20000 THEN 3 WHEN fdv >= 10000 THEN 2 ELSE 1 END AS cap_class
    FROM token_state
    WHERE weighted_avg_composite_score IS NOT NULL AND cumulative_composite_growth IS NOT NULL
      AND priority_level IS NOT NULL AND priority_level <> 5))
"""

STAGING_CANDIDATES_SQL = """
SELECT * FROM token_state WHERE priority_level IN (5e-1, 1, 2) ORDER BY priority_level, id
"""

REVIEW_PACKETS_SQL = """
SELECT id, vip_priority_level, symbol, name, twitter, website, telegram, imgUrl, medium, reddit
FROM staging_tokens ORDER BY vip_priority_level, id
"""

CLASSIFIED_TOKENS_SQL = """
WITH c AS (SELECT id, tier FROM (""" + TOKEN_CLASSES_SQL + """))
SELECT t.* REPLACE (
  CASE WHEN c.id IS NOT NULL THEN c.tier::DOUBLE ELSE t.priority_level END AS priority_level,
  CASE WHEN c.id IS NOT NULL THEN 1772420400 ELSE t.internal_update_timestamp END AS internal_update_timestamp)
FROM token_state t LEFT JOIN c ON c.id = t.id
"""

STAGED_SQL = """
SELECT * FROM staging_tokens
UNION ALL
SELECT * RENAME (priority_level AS vip_priority_level) FROM token_state
WHERE priority_level IN (5e-1, 1, 2) AND id NOT IN (SELECT id FROM staging_tokens WHERE id IS NOT NULL)
"""


def _tier_views() -> tuple[str, str]:
    from launchsieve.functions import sql
    from launchsieve.operators import words

    boosted = sql.over_table(CLASSIFIED_TOKENS_SQL, words.BOOSTED_TOKENS_SQL)
    distribution = f"SELECT priority_level, count(*) AS n FROM ({boosted}) GROUP BY priority_level"
    changes = f"""
SELECT b.id, b.name, b.priority_level AS old_priority, a.priority_level AS new_priority
FROM token_state b JOIN ({boosted}) a ON a.id = b.id
WHERE b.priority_level IS DISTINCT FROM a.priority_level
"""
    return distribution, changes


TIER_DISTRIBUTION_SQL, TIER_CHANGES_SQL = _tier_views()


def _live_top_tiers_sql() -> str:
    from launchsieve.functions import sql
    from launchsieve.operators import state

    empty_state = "SELECT * FROM token_state WHERE false"
    ingested = sql.over_table(empty_state, state.INGESTED_TOKENS_SQL)
    ingested = sql.over_table("SELECT * FROM snapshots WHERE false", ingested, "snapshots", "_history")
    classified = sql.over_table(ingested, CLASSIFIED_TOKENS_SQL, alias="_ingested")
    return f"""
SELECT id, name, priority_level, weighted_avg_composite_score, cumulative_composite_growth, fdv
FROM ({classified}) WHERE priority_level IN (1, 2) ORDER BY priority_level, id
"""


LIVE_TOP_TIERS_SQL = _live_top_tiers_sql()


def _shortlist_sql() -> tuple[str, str]:
    from launchsieve.functions import sql
    from launchsieve.operators import state, words

    def shortlisted(tokens_sql: str) -> tuple[str, str]:
        classified = sql.over_table(tokens_sql, CLASSIFIED_TOKENS_SQL, alias="_tokens")
        boosted = sql.over_table(classified, words.BOOSTED_TOKENS_SQL, alias="_classified")
        marked = f"""
SELECT * REPLACE (
  CASE WHEN priority_level IN (5e-1, 1, 2) THEN 5e0 ELSE priority_level END AS priority_level,
  CASE WHEN priority_level IN (5e-1, 1, 2) THEN 1772420400 ELSE internal_update_timestamp END
    AS internal_update_timestamp)
FROM ({boosted})"""
        staged = sql.over_table(boosted, STAGED_SQL, alias="_boosted")
        return marked, staged

    tokens_after, _ = shortlisted("SELECT * FROM token_state")
    _, staged_after_ingest = shortlisted(state.INGESTED_TOKENS_SQL)
    return tokens_after, staged_after_ingest


# The token table after a shortlist, and the staging table after ingest plus shortlist.
SHORTLISTED_TOKENS_SQL, SCREENED_STAGING_SQL = _shortlist_sql()
