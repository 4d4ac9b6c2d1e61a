"""Builders of small frames with declared schemas; unspecified columns are null.

All ids, addresses and values built here are made up for the tests.
"""

from __future__ import annotations

from launchsieve import schemas as S


def frame(spark, ddl: str, rows: list[dict]):
    schema = S.struct_of(ddl)
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def observation(**kw) -> dict:
    base = {
        "id": "tok",
        "init_liq_usd": 5000.0,
        "init_liq_quote": 80.0,
        "init_liq_token": 1_000_000.0,
        "init_liq_timestamp": 1_772_400_000,
        "cur_liq_usd": 15000.0,
        "volume": 12000.0,
        "fdv": 60000.0,
        "buys_count": 20,
        "sells_count": 10,
        "price_usd": 0.01,
        "lp_burned_perc": 100.0,
        "dex_i": 1,
        "tokenAddress": "mintA",
        "address": "poolA",
        "observed_at": 1_772_420_000,
        "seq": 1,
    }
    base.update(kw)
    return base


def token(**kw) -> dict:
    base = {"id": "tok", "priority_level": 0.0}
    base.update(kw)
    return base
