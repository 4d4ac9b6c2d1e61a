"""Constraint audits of the declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchsieve import schemas as S

MAX_VARCHAR = 255

# Declared schema, key and required columns of every audited table.
TABLE_RULES = {
    "token_state": (S.TOKEN_DDL, "id", ()),
    "snapshots": (S.SNAPSHOT_DDL, "id", ("created_timestamp",)),
    "staging_tokens": (S.STAGING_DDL, "id", ()),
    "blacklist": (S.BLACKLIST_DDL, "id", ("status", "adress", "tokenAddress")),
    "delete_logs": (S.DELETE_LOG_DDL, "adress", ("cus", "delete_timestamp")),
    "golden_tokens": (S.GOLDEN_DDL, "id", ("migrated_timestamp",)),
    "silver_tokens": (S.SILVER_DDL, "id", ("migrated_timestamp", "risks")),
}
STATUS_DOMAIN = ("pending", "confirmed")
UNBOUNDED_TEXT = {("silver_tokens", "risks")}


def _row_checks(name: str, df: DataFrame) -> DataFrame:
    """Null key, required columns, enum and length checks of one table in a single scan."""
    ddl, key, required = TABLE_RULES[name]
    checks = [("null_key", key, F.count_if(F.col(key).isNull()))]
    checks += [("not_null", c, F.count_if(F.col(c).isNull())) for c in required]
    if name == "blacklist":
        bad = F.col("status").isNotNull() & ~F.col("status").isin(list(STATUS_DOMAIN))
        checks.append(("enum", "status", F.count_if(bad)))
    for field in S.struct_of(ddl).fields:
        if field.dataType.typeName() == "string" and (name, field.name) not in UNBOUNDED_TEXT:
            checks.append(("too_long", field.name, F.count_if(F.char_length(field.name) > MAX_VARCHAR)))
    counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(chk).alias("chk"), F.lit(col).alias("col"), F.col(f"c{i}").alias("violations"))
                for i, (chk, col, _) in enumerate(checks)
            ]
        )
    )
    return counts.select(stacked.alias("r")).select(F.lit(name).alias("tbl"), "r.*")


def _duplicate_keys(name: str, df: DataFrame) -> DataFrame:
    key = TABLE_RULES[name][1]
    groups = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations")).select(
        F.lit(name).alias("tbl"), F.lit("duplicate_key").alias("chk"), F.lit(key).alias("col"), "violations"
    )


def orphan_snapshots(history: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """History rows whose token_id is set and matches no token id."""
    ids = tokens_df.select(F.col("id").alias("_tid")).filter(F.col("_tid").isNotNull())
    return history.filter(F.col("token_id").isNotNull()).join(
        ids, history["token_id"] == ids["_tid"], "left_anti"
    )


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check, column) with its number of violating rows, zeros included."""
    parts = []
    for name in TABLE_RULES:
        df = tables[name]
        parts.append(_row_checks(name, df))
        parts.append(_duplicate_keys(name, df))
    orphans = orphan_snapshots(tables["snapshots"], tables["token_state"]).agg(
        F.count(F.lit(1)).alias("violations")
    )
    parts.append(
        orphans.select(
            F.lit("snapshots").alias("tbl"), F.lit("orphan").alias("chk"), F.lit("token_id").alias("col"), "violations"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tbl", "chk", "col", F.col("violations").cast("long"))


# SQL stating the result: history rows pointing at no token.
ORPHAN_SNAPSHOTS_SQL = """
SELECT * FROM snapshots s
WHERE token_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM token_state t WHERE t.id = s.token_id)
"""


def _audit_sql() -> str:
    parts = []
    for name, (ddl, key, required) in TABLE_RULES.items():
        checks = [("null_key", key, f'count_if("{key}" IS NULL)')]
        checks += [("not_null", c, f'count_if("{c}" IS NULL)') for c in required]
        if name == "blacklist":
            checks.append(("enum", "status", "count_if(status IS NOT NULL AND status NOT IN ('pending', 'confirmed'))"))
        for field in S.struct_of(ddl).fields:
            if field.dataType.typeName() == "string" and (name, field.name) not in UNBOUNDED_TEXT:
                checks.append(("too_long", field.name, f'count_if(length("{field.name}") > {MAX_VARCHAR})'))
        for chk, col, expr in checks:
            parts.append(f"SELECT '{name}' AS tbl, '{chk}' AS chk, '{col}' AS col, coalesce({expr}, 0)::BIGINT AS violations FROM {name}")
        parts.append(
            f"SELECT '{name}', 'duplicate_key', '{key}', coalesce(sum(n), 0)::BIGINT FROM "
            f'(SELECT count(*) AS n FROM {name} WHERE "{key}" IS NOT NULL GROUP BY "{key}" HAVING count(*) > 1)'
        )
    parts.append(
        "SELECT 'snapshots', 'orphan', 'token_id', count(*)::BIGINT FROM snapshots s "
        "WHERE token_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM token_state t WHERE t.id = s.token_id)"
    )
    return "\nUNION ALL\n".join(parts)


AUDIT_SQL = _audit_sql()
