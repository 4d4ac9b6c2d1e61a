"""Admission gate for observations and slim records, and blacklist exclusion.

A rule rejects only when it is definitely true: a rule whose inputs are
unknown does not reject, so null flags, burn, dex or address admit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve.config import DEFAULTS, Thresholds
from launchsieve.functions import sql as _sql
from launchsieve.functions.columns import is_true

RULE_NAMES = (
    "init_liq_usd_null",
    "init_liq_quote_null",
    "init_liq_token_null",
    "init_liq_timestamp_null",
    "ignored",
    "mint_authority",
    "freeze_authority",
    "lp_burned",
    "pump_off_dex6",
    "low_quote_dex6",
)


def distinct_observations(obs: DataFrame) -> DataFrame:
    """One row per observation: rows sharing a ``seq`` are replays of one observation."""
    return obs.dropDuplicates(["seq"])


def admission_rules(t: Thresholds = DEFAULTS) -> list[tuple[str, Column]]:
    """The ten reject rules, in order, each already null-safe."""
    dex = F.col("dex_i")
    pump = F.lower(F.col("tokenAddress")).endswith("pump")
    return [
        ("init_liq_usd_null", F.col("init_liq_usd").isNull()),
        ("init_liq_quote_null", F.col("init_liq_quote").isNull()),
        ("init_liq_token_null", F.col("init_liq_token").isNull()),
        ("init_liq_timestamp_null", F.col("init_liq_timestamp").isNull()),
        ("ignored", is_true(F.col("ignored"))),
        ("mint_authority", is_true(F.col("mint_authority"))),
        ("freeze_authority", is_true(F.col("freeze_authority"))),
        ("lp_burned", is_true(F.col("lp_burned_perc") < F.lit(t.min_burn_perc))),
        ("pump_off_dex6", is_true((dex != F.lit(t.home_dex)) & pump)),
        ("low_quote_dex6", is_true((dex == F.lit(t.home_dex)) & (F.col("init_liq_quote") < F.lit(t.min_dex_quote)))),
    ]


def rejected(t: Thresholds = DEFAULTS) -> Column:
    """True when any admission rule is true."""
    out = F.lit(False)
    for _, rule in admission_rules(t):
        out = out | rule
    return out


def admit(obs: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Observations that pass all ten rules (input is expected NaN-cleaned)."""
    return obs.filter(~rejected(t))


def admission_rejects(obs: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Rejected observations with the names of the rules they hit, in rule order."""
    names = F.array(*[F.when(rule, F.lit(name)) for name, rule in admission_rules(t)])
    hits = F.filter(names, lambda x: x.isNotNull())
    return obs.filter(rejected(t)).select("seq", "id", "observed_at", hits.alias("rules"))


def admission_rule_counts(obs: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Per rule: how many observations it rejects, and how many it alone rejects."""
    rules = admission_rules(t)
    hits = obs.select(*[rule.cast("int").alias(name) for name, rule in rules])
    total = sum((F.col(name) for name, _ in rules), F.lit(0))
    sums = hits.agg(
        *[F.sum(name).alias(f"n_{name}") for name, _ in rules],
        *[F.sum(F.when(total == 1, F.col(name)).otherwise(0)).alias(f"o_{name}") for name, _ in rules],
    )
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("rule_no"),
                    F.lit(name).alias("rule"),
                    F.coalesce(F.col(f"n_{name}"), F.lit(0)).cast("long").alias("rejected"),
                    F.coalesce(F.col(f"o_{name}"), F.lit(0)).cast("long").alias("only_rule"),
                )
                for i, (name, _) in enumerate(rules)
            ]
        )
    )
    return sums.select(per_rule.alias("r")).select("r.*")


def admit_slim(slim: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """Slim records whose burn is at least the minimum or unknown."""
    return slim.filter(~is_true(F.col("lp_burned_perc") < F.lit(t.min_burn_perc)))


def blacklist_exclusion(
    obs: DataFrame, blacklist: DataFrame, statuses: tuple[str, ...] = ("confirmed",)
) -> DataFrame:
    """Observations not blocked by a blacklist entry of one of ``statuses``.

    An entry blocks by mint (tokenAddress) or by pool address; both are anti
    joins on equality, so nulls never match.
    """
    if not statuses:
        return obs
    active = blacklist.filter(F.col("status").isin(list(statuses)))
    by_mint = active.select(F.col("tokenAddress").alias("_mint")).filter(F.col("_mint").isNotNull()).distinct()
    by_pool = active.select(F.col("adress").alias("_pool")).filter(F.col("_pool").isNotNull()).distinct()
    kept = obs.join(by_mint, obs["tokenAddress"] == by_mint["_mint"], "left_anti")
    return kept.join(by_pool, kept["address"] == by_pool["_pool"], "left_anti")


# SQL stating the result: admitted observations, rejected ones with their rule names, admitted slim records.
ADMITTED_OBSERVATIONS_SQL = f"""
WITH obs AS ({_sql.DISTINCT_OBSERVATIONS_SQL})
SELECT * FROM obs WHERE NOT ({_sql.ANY_REJECT_SQL})
"""

REJECTED_OBSERVATIONS_SQL = f"""
WITH obs AS ({_sql.DISTINCT_OBSERVATIONS_SQL})
SELECT seq, id, observed_at,
       list_filter([{", ".join(f"CASE WHEN {rule} THEN '{name}' END" for name, rule in _sql.REJECT_RULES_SQL)}],
                   lambda x: x IS NOT NULL) AS rules
FROM obs WHERE {_sql.ANY_REJECT_SQL}
"""

ADMITTED_SLIM_SQL = f"""
WITH obs AS ({_sql.DISTINCT_SLIM_OBSERVATIONS_SQL})
SELECT * FROM obs WHERE NOT coalesce(lp_burned_perc < 97, false)
"""

BLACKLIST_EXCLUDED_SQL = f"""
WITH obs AS ({_sql.DISTINCT_OBSERVATIONS_SQL}),
bl AS (SELECT * FROM blacklist WHERE status = 'confirmed')
SELECT * FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM bl WHERE bl.tokenAddress = o.tokenAddress)
  AND NOT EXISTS (SELECT 1 FROM bl WHERE bl.adress = o.address)
"""

RULE_COUNTS_SQL = f"""
WITH obs AS ({_sql.DISTINCT_OBSERVATIONS_SQL}),
hits AS (SELECT {", ".join(f"({rule})::INT AS r{i}" for i, (_, rule) in enumerate(_sql.REJECT_RULES_SQL))} FROM obs),
tot AS (SELECT *, {" + ".join(f"r{i}" for i in range(len(_sql.REJECT_RULES_SQL)))} AS n FROM hits)
{" UNION ALL ".join(
    f"SELECT {i + 1} AS rule_no, '{name}' AS rule, coalesce(sum(r{i}), 0)::BIGINT AS rejected, "
    f"coalesce(sum(CASE WHEN n = 1 THEN r{i} ELSE 0 END), 0)::BIGINT AS only_rule FROM tot"
    for i, (name, _) in enumerate(_sql.REJECT_RULES_SQL)
)}
"""
