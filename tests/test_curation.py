"""Risks of staged tokens against plain Python, and what the written lists hold."""

import re
import tempfile

from launchsieve import catalog
from launchsieve.sources import tables as T
from launchsieve.sources.store import VersionedTables

from .conftest import data_dir


def _keys(r):
    name = re.sub(r"\s+", " ", (r["name"] or "").strip(" \t\n\r\f\v")).lower()
    symbol = re.sub(r"^\$", "", (r["symbol"] or "").strip(" \t\n\r\f\v").lower())
    link = lambda kind: (r[kind] or "").strip(" \t\n\r\f\v").lower()
    return (name, symbol) if name and symbol else None, link("twitter") or None, link("website") or None


def test_staged_tokens_get_their_risks_and_lists(spark):
    folder, root = data_dir("sf0.01"), tempfile.mkdtemp(prefix="lists-")
    staged, tokens = T.staging(spark, folder).collect(), T.tokens(spark, folder).collect()
    users = [{}, {}, {}]
    for r in [*staged, *tokens]:
        for seen, key in zip(users, _keys(r), strict=True):
            seen.setdefault(key, set()).add(r["id"])
    confirmed = [b for b in T.read_table(spark, folder, "blacklist").collect() if b["status"] == "confirmed"]
    pools, mints = {b["adress"] for b in confirmed} - {None}, {b["tokenAddress"] for b in confirmed} - {None}
    expected = {}
    for r in staged:
        hits = [key is not None and users[k][key] != {r["id"]} for k, key in enumerate(_keys(r))]
        hits.append(r["address"] in pools or r["tokenAddress"] in mints)
        labels = ("copied name", "recycled twitter", "recycled website", "blacklisted")
        expected[r["id"]] = ", ".join(label for label, hit in zip(labels, hits, strict=True) if hit)
    found = catalog.curate_lists(spark, folder, root=root).collect()
    assert {r["id"]: r["risks"] for r in found} == expected and len(found) == len(staged)
    assert all((r["list"] == "golden") == (r["risks"] == "") for r in found) and len({r["list"] for r in found}) == 2

    store = VersionedTables(spark, root)
    old = {name: T.read_table(spark, folder, f"{name}_tokens").collect() for name in ("golden", "silver")}
    known = {r["address"] for rows in old.values() for r in rows} - {None}
    for name, before in old.items():
        rows = store.read(name).collect()
        assert len({r["id"] for r in rows}) == len(rows)
        ids = {r["id"] for r in before}
        assert ids <= {r["id"] for r in rows}
        added = [r for r in rows if r["id"] not in ids]
        assert not {r["address"] for r in added} & known
        assert {r["address"] for r in added} == {r["address"] for r in found if r["list"] == name} - known
        assert all(r["holders"] is None for r in added)


def test_golden_upkeep_writes_both_lists(spark):
    folder, root = data_dir("sf0.01"), tempfile.mkdtemp(prefix="upkeep-")
    moved = catalog.recheck_golden(spark, folder, root=root).collect()
    golden, silver = (T.read_table(spark, folder, f"{name}_tokens").count() for name in ("golden", "silver"))
    store = VersionedTables(spark, root)
    assert store.read("golden").count() == golden - len(moved)
    assert store.read("silver").count() == silver + sum(r["added"] for r in moved)
