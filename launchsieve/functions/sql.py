"""Shared pieces of the SQL that states, in plain SQL, what several jobs return.

The SQL is written for DuckDB over the tables registered as views under their
own names. Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from launchsieve import schemas as S
from launchsieve.config import DEFAULT_AS_OF, STOP_WORDS


def _nan_free(table: str, ddl: str) -> str:
    doubles = [f.name for f in S.struct_of(ddl).fields if f.dataType.typeName() == "double"]
    replaced = ", ".join(f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"' for c in doubles)
    return f"SELECT DISTINCT ON (seq) * REPLACE ({replaced}) FROM {table}"


# One row per observation (replays share seq), NaN read as null.
DISTINCT_OBSERVATIONS_SQL = _nan_free("observations", S.OBSERVATION_DDL)
DISTINCT_SLIM_OBSERVATIONS_SQL = _nan_free("slim_observations", S.SLIM_OBSERVATION_DDL)

AS_OF = str(DEFAULT_AS_OF)

# The ten admission rules, each true only when definitely true.
REJECT_RULES_SQL = [
    ("init_liq_usd_null", "init_liq_usd IS NULL"),
    ("init_liq_quote_null", "init_liq_quote IS NULL"),
    ("init_liq_token_null", "init_liq_token IS NULL"),
    ("init_liq_timestamp_null", "init_liq_timestamp IS NULL"),
    ("ignored", "coalesce(ignored, false)"),
    ("mint_authority", "coalesce(mint_authority, false)"),
    ("freeze_authority", "coalesce(freeze_authority, false)"),
    ("lp_burned", "coalesce(lp_burned_perc < 97, false)"),
    ("pump_off_dex6", "coalesce(dex_i <> 6 AND lower(tokenAddress) LIKE '%pump', false)"),
    ("low_quote_dex6", "coalesce(dex_i = 6 AND init_liq_quote < 60, false)"),
]
ANY_REJECT_SQL = " OR ".join(f"({rule})" for _, rule in REJECT_RULES_SQL)

FEATURES_SELECT_SQL = """
    CASE WHEN init_liq_usd = 0 THEN 0 ELSE cur_liq_usd / init_liq_usd END AS liquidity_growth,
    CASE WHEN fdv = 0 THEN 0 ELSE volume / fdv END AS volume_to_fdv_ratio,
    CASE WHEN sells_count = 0 THEN 0 ELSE buys_count::DOUBLE / sells_count END AS buy_sell_ratio,
    CASE WHEN init_liq_usd = 0 THEN 0 ELSE fdv / init_liq_usd END AS fdv_growth,
    CASE WHEN init_liq_usd = 0 OR init_liq_token = 0 THEN 0
         ELSE price_usd / (init_liq_usd / init_liq_token) END AS price_momentum"""

SCORE_OF_FEATURES_SQL = """
    25e-2 * CASE WHEN liquidity_growth > 2 THEN 1 ELSE liquidity_growth / 2 END
  + 25e-2 * CASE WHEN volume_to_fdv_ratio > 1e-1 THEN 1 ELSE volume_to_fdv_ratio / 1e-1 END
  + 15e-2 * CASE WHEN buy_sell_ratio BETWEEN 12e-1 AND 3 THEN 1 ELSE 0 END
  + 20e-2 * CASE WHEN fdv_growth > 10 THEN 1 ELSE fdv_growth / 10 END
  + 15e-2 * CASE WHEN price_momentum > 1 THEN 1 ELSE price_momentum END"""

STOP_WORDS_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)

# Words of tier 1 and 2 names, positions 1 to 5, lower-cased, with byte length.
NAME_WORDS_OF_SQL = """
SELECT id, pos, lower(words[pos]) AS word, strlen(lower(words[pos]))::INT AS nbytes
FROM (
  SELECT id, words, unnest(generate_series(1, least(len(words), 5)))::INT AS pos
  FROM (SELECT id, string_split(name, ' ') AS words FROM {source} WHERE name IS NOT NULL)
)"""


def conform_sql(table: str, ddl: str, renames: dict[str, str] | None = None) -> str:
    """Projection of a stored table onto a declared schema (all declared columns present)."""
    renames = renames or {}
    types = {"string": "VARCHAR", "double": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT", "boolean": "BOOLEAN"}
    cols = []
    for f in S.struct_of(ddl).fields:
        src = renames.get(f.name, f.name)
        cols.append(f'CAST("{src}" AS {types[f.dataType.simpleString()]}) AS "{f.name}"')
    return f"SELECT {', '.join(cols)} FROM {table}"


# Null-safe junk test of a token row at the default evaluation time.
JUNK_SQL = (
    f"coalesce(fdv < 10000 AND {AS_OF} - created_timestamp >= 3600, false)"
    f" OR coalesce(internal_update_timestamp IS NULL AND {AS_OF} - created_timestamp >= 300, false)"
    " OR coalesce(CASE WHEN fdv = 0 THEN NULL ELSE cur_liq_usd / fdv END < 3e-2, false)"
    f" OR coalesce({AS_OF} - created_timestamp >= 172800, false)"
)


def over_table(source_sql: str, statement: str, table: str = "token_state", alias: str = "_source") -> str:
    """A statement written over ``table``, run over the rows of ``source_sql`` instead."""
    body = statement.replace(table, alias).lstrip()
    if body.startswith("WITH"):
        return f"WITH {alias} AS ({source_sql}),\n" + body[len("WITH") :]
    return f"WITH {alias} AS ({source_sql})\n" + body
