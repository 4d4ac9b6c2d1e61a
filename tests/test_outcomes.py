"""Families, later prices and crashes against plain Python over small and odd tables."""

import collections
import math
import statistics

from launchsieve import catalog
from launchsieve import schemas as S
from launchsieve.operators import admission, families, outcomes
from launchsieve.operators.scoring import build_snapshots
from launchsieve.sources import tables as T

from .conftest import data_dir
from .rows import frame, observation


def _observations(spark, scale):
    rows = {r["seq"]: r for r in T.observations(spark, data_dir(scale)).collect()}
    return list(rows.values())


def _close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_families_equal_union_find(spark):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    rows = _observations(spark, "odd")
    for r in rows:
        for kind in ("twitter", "website"):
            link = (r[kind] or "").strip().lower()
            if link:
                parent[root(("", r["id"]))] = root((kind, link))
    members = collections.defaultdict(set)
    for r in rows:
        members[root(("", r["id"]))].add(r["id"])
    black = [b for b in T.read_table(spark, data_dir("odd"), "blacklist").collect() if b["status"] == "confirmed"]
    pools, mints = {b["adress"] for b in black} - {None}, {b["tokenAddress"] for b in black} - {None}
    hit = {r["id"] for r in rows if r["address"] in pools or r["tokenAddress"] in mints}
    expected = {i: (min(m), len(m), bool(m & hit)) for m in members.values() if len(m) > 1 for i in m}
    assert {r["id"]: tuple(r[1:]) for r in catalog.link_families(spark, data_dir("odd")).collect()} == expected


def test_long_chains_and_new_blacklist_rows(spark):
    # Token k shares a twitter link with the next one, then a website with the one after it.
    n = 60
    rows = [
        observation(id=f"t{k:03}", seq=k, address=f"pool{k}", tokenAddress=f"mint{k}", twitter=f" X{(k + 1) // 2} " if k else None, website=f"w{k // 2}")
        for k in range(n)
    ]
    rows.append(observation(id="alone", seq=n, twitter="", website=None))
    obs = frame(spark, S.OBSERVATION_DDL, rows)
    blacklist = frame(spark, S.BLACKLIST_DDL, [{"id": 7, "status": "confirmed", "adress": "pool59"}, {"id": 9, "status": "rejected", "tokenAddress": "mint3"}])
    found = families.link_families(obs, blacklist).checkpoint()
    assert {tuple(r)[1:] for r in found.collect()} == {("t000", n, True)} and found.count() == n
    new = families.suspects(found, obs, blacklist).collect()
    assert sorted(r["id"] for r in new) == list(range(10, 10 + n - 2))
    assert {r["adress"] for r in new} == {f"pool{k}" for k in range(n)} - {"pool59", "pool3"}


def test_backtest_equals_a_plain_loop(spark):
    for scale, horizon in (("odd", 300), ("sf0.001", 20)):
        by_id = collections.defaultdict(list)
        for r in _observations(spark, scale):
            if r["price_usd"] is not None and r["price_usd"] > 0:
                by_id[r["id"]].append((r["observed_at"], r["seq"], r["price_usd"]))
        for prices in by_id.values():
            prices.sort()
        admitted = admission.admit(T.observations(spark, data_dir(scale)).dropDuplicates(["seq"]))
        changes = collections.defaultdict(list)
        for r in build_snapshots(admitted, carry=("price_usd",)).where("price_usd > 0").collect():
            score, at = round(r["composite_score"], 9), r["created_timestamp"]
            later = next((p for t, _, p in by_id[r["token_id"]] if at + horizon <= t), None)
            when = next((t for t, _, p in by_id[r["token_id"]] if at + horizon <= t), None)
            known = when is not None and when <= at + 2 * horizon
            changes[3 if score >= 0.7 else 2 if score >= 0.5 else 1].append((later / r["price_usd"] - 1) * 100 if known else None)
        found = {r["score_class"]: r for r in outcomes.score_backtest(T.observations(spark, data_dir(scale)), horizon).collect()}
        assert found.keys() == changes.keys()
        for score_class, all_changes in changes.items():
            got, known = found[score_class], [c for c in all_changes if c is not None]
            assert (got["starts"], got["outcomes"]) == (len(all_changes), len(known))
            assert _close(got["mean_change"], statistics.fmean(known) if known else None)
            assert _close(got["median_change"], statistics.median(known) if known else None)
            assert _close(got["share_up"], sum(c > 0 for c in known) / len(known) if known else None)


def test_survival_with_ties_and_censoring(spark):
    rows, seq = [], 0

    def token(name, share, prices):
        nonlocal seq
        for at, price in prices:
            seq += 1
            rows.append(observation(id=name, seq=seq, observed_at=1000 + at, price_usd=price, top_holders_perc=share))

    token("a", 60.0, [(0, 1.0), (10, 0.2)])
    token("b", 60.0, [(0, 1.0), (5, 4.0), (10, 0.7), (20, 9.0)])
    token("c", 50.0, [(0, 1.0), (10, 0.5)])  # watched until 10, when others crash
    token("d", 70.0, [(0, 1.0), (30, 0.1), (40, 0.01)])
    token("e", 49.9, [(0, 1.0), (3, 0.5)])
    token("f", None, [(0, 1.0), (4, 0.1)])
    found = outcomes.crash_survival(frame(spark, S.OBSERVATION_DDL, rows)).collect()
    got = {(r["holders"], r["t"]): (r["at_risk"], r["crashes"], round(r["survival"], 9)) for r in found}
    assert got == {("high", 10): (4, 2, 0.5), ("high", 30): (1, 1, 0.0), ("unknown", 4): (1, 1, 0.0)}
