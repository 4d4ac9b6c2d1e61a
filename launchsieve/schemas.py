"""Declared schemas of every table and record the screening model handles.

Schemas are DDL strings so that they read like the table declarations they come
from; ``struct_of`` turns one into a ``StructType``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 34 fields of a full observation, in declared order.
OBSERVED_FIELDS_DDL = (
    "id string, type string, volume double, buys_count int, sells_count int, address string, "
    "tokenAddress string, fdv double, price_usd double, name string, symbol string, "
    "created_timestamp bigint, open_timestamp bigint, init_liq_usd double, init_liq_quote double, "
    "init_liq_token double, init_liq_timestamp bigint, cur_liq_quote double, cur_liq_usd double, "
    "mint_authority boolean, freeze_authority boolean, lp_burned_perc double, top_holders_perc double, "
    "twitter string, website string, telegram string, medium string, reddit string, dex_i int, "
    "ignored boolean, fromPump boolean, fromMoonshot boolean, fromMemeDex string, imgUrl string"
)

DERIVED_DDL = (
    "weighted_avg_composite_score double, cumulative_composite_growth double, "
    "priority_level double, internal_update_timestamp bigint"
)

# Observation log rows: the 34 fields plus ingest time, arrival order and arrival time.
OBSERVATION_DDL = OBSERVED_FIELDS_DDL + ", observed_at bigint, seq bigint, arrived_at timestamp"

# Current token state: one row per token id.
TOKEN_DDL = OBSERVED_FIELDS_DDL + ", " + DERIVED_DDL

# Staging table: the token columns with the priority renamed.
STAGING_DDL = TOKEN_DDL.replace("priority_level double", "vip_priority_level double")

# The 14 fields the feed manager posts, in posting order.
SLIM_FIELDS_DDL = (
    "id string, volume double, buys_count int, sells_count int, address string, marketCap double, "
    "name string, symbol string, cur_liq_usd double, lp_burned_perc double, top_holders_perc double, "
    "twitter string, website string, created_timestamp bigint"
)
SLIM_OBSERVATION_DDL = SLIM_FIELDS_DDL + ", observed_at bigint, seq bigint"
SLIM_TOKEN_DDL = SLIM_FIELDS_DDL + ", " + DERIVED_DDL

SNAPSHOT_DDL = (
    "id bigint, token_id string, liquidity_growth double, volume_to_fdv_ratio double, "
    "buy_sell_ratio double, fdv_growth double, price_momentum double, composite_score double, "
    "created_timestamp bigint"
)
SLIM_SNAPSHOT_DDL = "id bigint, token_id string, composite_score double, created_timestamp bigint"

BLACKLIST_DDL = "id bigint, status string, adress string, tokenAddress string"
DELETE_LOG_DDL = "adress string, cus string, delete_timestamp bigint"
GOLDEN_DDL = (
    "id bigint, address string, holders int, top10HoldersSupplyPerc double, "
    "insiderWalletsSupplyPerc double, devHoldingSupplyPerc double, sniperWalletsCount int, "
    "marketCap double, name string, symbol string, twitter string, website string, imgUrl string, "
    "priority_level double, migrated_timestamp bigint"
)
SILVER_DDL = GOLDEN_DDL.replace("symbol string, ", "symbol string, risks string, ")

# A raw pair of the discovery feed, as it appears inside a response body.
LINKS_DDL = "struct<twitter:string,website:string>"
PAIR_DDL = (
    "id string, chainId bigint, address string, name string, symbol string, buys int, sells int, "
    "marketCapUSD double, liquidityUSD double, liquidityPoolBurnPercentage double, "
    "top10HoldersSupplyPerc double, links " + LINKS_DDL + ", poolCreationBlockTimestamp bigint, "
    "mint_authority boolean, freeze_authority boolean, volumeUSD5m double"
)
RESPONSE_DDL = "response_id bigint, fetched_at timestamp, body string"

# Declared defaults that fill a column only when it is absent from the input.
TOKEN_DEFAULTS = {"priority_level": 0.0}
SNAPSHOT_DEFAULTS = {
    c: 0.0
    for c in (
        "liquidity_growth",
        "volume_to_fdv_ratio",
        "buy_sell_ratio",
        "fdv_growth",
        "price_momentum",
        "composite_score",
    )
}
STAGING_DEFAULTS = {
    c: 1
    for c in (
        "volume",
        "buys_count",
        "sells_count",
        "fdv",
        "price_usd",
        "init_liq_usd",
        "init_liq_quote",
        "init_liq_token",
        "cur_liq_quote",
        "cur_liq_usd",
    )
} | {"vip_priority_level": 0.0}
LIST_DEFAULTS = {"priority_level": 0.0}


_ATOMS: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def _split_top(text: str, sep: str) -> list[str]:
    """Split on ``sep`` outside angle brackets."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == sep and depth == 0:
            parts.append(text[start:i])
            start = i + 1
    parts.append(text[start:])
    return [p.strip() for p in parts if p.strip()]


def _type_of(text: str) -> DataType:
    if text.startswith("struct<"):
        inner = text[len("struct<") : -1]
        fields = []
        for item in _split_top(inner, ","):
            name, typ = item.split(":", 1)
            fields.append(StructField(name.strip(), _type_of(typ.strip()), True))
        return StructType(fields)
    return _ATOMS[text]


def struct_of(ddl: str) -> StructType:
    """Turn a ``name type, ...`` column list into a StructType (all columns nullable).

    Parsed locally so that schemas are available before a session exists.
    """
    fields = []
    for item in _split_top(ddl, ","):
        name, typ = item.split(" ", 1)
        fields.append(StructField(name, _type_of(typ.strip()), True))
    return StructType(fields)


def names_of(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return struct_of(ddl).fieldNames()


OBSERVED_FIELDS = names_of(OBSERVED_FIELDS_DDL)
TOKEN_COLUMNS = names_of(TOKEN_DDL)
STAGING_COLUMNS = names_of(STAGING_DDL)
SLIM_FIELDS = names_of(SLIM_FIELDS_DDL)
SLIM_TOKEN_COLUMNS = names_of(SLIM_TOKEN_DDL)
SNAPSHOT_COLUMNS = names_of(SNAPSHOT_DDL)
PAIR_FIELDS = names_of(PAIR_DDL)
