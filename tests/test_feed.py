"""Feed landing, filtering, first-arrival dedup and store documents on small made-up bodies."""

import datetime as dt
import json

from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.functions import ordered
from launchsieve.operators import feed
from launchsieve.plans import batch_jobs as jobs

from .rows import frame

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def pair(pid, **kw):
    # Made-up pair records for the test; ids and addresses are not real.
    p = {
        "id": pid,
        "chainId": 1399811149,
        "address": f"pool-{pid}",
        "name": f"Name {pid}",
        "symbol": "SYM",
        "buys": 1,
        "sells": 2,
        "marketCapUSD": 1000.0,
        "liquidityUSD": 10.0,
        "liquidityPoolBurnPercentage": 100.0,
        "top10HoldersSupplyPerc": 5.0,
        "links": {"twitter": "https://t/x", "website": ""},
        "poolCreationBlockTimestamp": 1772409000,
        "mint_authority": False,
        "freeze_authority": False,
    }
    p.update(kw)
    return p


def responses(spark, bodies):
    rows = [
        {"response_id": i, "fetched_at": T0 + dt.timedelta(seconds=s), "body": b}
        for i, (s, b) in enumerate(bodies)
    ]
    return frame(spark, S.RESPONSE_DDL, rows)


def test_land_feed_sets_bad_bodies_aside(spark):
    no_links = pair("c")
    del no_links["links"]
    # Made-up response bodies for the test; some are deliberately broken.
    bodies = [
        (0, json.dumps({"data": [pair("a"), pair("b", name="Café")]})),
        (1, json.dumps({"data": [pair("b", name="Café")]}, ensure_ascii=False)),
        (2, '{"data": [{"id": "x"'),
        (3, "<html>error</html>"),
        (4, json.dumps({"error": "rate limited"})),
        (5, json.dumps({"data": []})),
        (6, json.dumps({"data": None})),
        (7, json.dumps({"data": [{"chainId": 1}, no_links]})),
    ]
    pairs, rejects = jobs.feed.read_pairs(responses(spark, bodies))
    got = {(r["response_id"], r["pos"]): r for r in pairs.collect()}
    assert sorted(got) == [(0, 0), (0, 1), (1, 0), (7, 1)]
    assert got[(0, 1)]["name"] == got[(1, 0)]["name"] == "Café"
    assert got[(7, 1)]["links"] is None
    assert got[(0, 0)]["links"]["website"] == ""
    reasons = {(r["response_id"], r["pos"]): r["reason"] for r in rejects.collect()}
    assert reasons == {
        (2, None): "malformed_body",
        (3, None): "malformed_body",
        (4, None): "no_data_field",
        (6, None): "null_data",
        (7, 0): "missing_id",
    }
    last = {r["response_id"]: r["pos"] for r in feed.last_pair(responses(spark, bodies)).collect()}
    assert last == {0: 1, 1: 0, 7: 1}


def test_each_element_and_the_end_of_a_body_are_judged(spark):
    good = json.dumps(pair("a"))
    # Made-up response bodies for the test; some are deliberately broken.
    bodies = [
        (0, f'{{"data": [{good}, 5]}}'),
        (1, '{"data": [1, 2]}'),
        (2, f'{{"data": [{good}]}} junk'),
        (3, f'{{"data": [{good}]}}, {{"data": []}}'),
        (4, f'[{{"data": [{good}]}}]'),
        (5, f' {{"data": [null, {good}]}}\n'),
        (6, '{"data": {"id": "a"}}'),
    ]
    pairs, rejects = feed.read_pairs(responses(spark, bodies))
    assert sorted((r.response_id, r.pos, r.id, r.buys) for r in pairs.collect()) == [(0, 0, "a", 1), (5, 1, "a", 1)]
    assert {(r.response_id, r.pos): r.reason for r in rejects.collect()} == {
        (0, 1): "missing_id",
        (1, 0): "missing_id",
        (1, 1): "missing_id",
        (2, None): "malformed_body",
        (3, None): "malformed_body",
        (4, None): "malformed_body",
        (5, 0): "missing_id",
        (6, None): "data_not_pair_array",
    }
    last = {r.response_id: (r.pos, r.id) for r in feed.last_pair(responses(spark, bodies)).collect()}
    assert last == {0: (1, None), 1: (1, None), 5: (1, "a")}


def test_discovery_filter_and_normalise(spark):
    bodies = [
        (
            0,
            json.dumps(
                {
                    "data": [
                        pair("a"),
                        pair("b", chainId=1),
                        pair("c", mint_authority=None),
                        pair("d", freeze_authority=True),
                        pair("e", liquidityUSD=None),
                    ]
                }
            ),
        )
    ]
    pairs, _ = feed.read_pairs(responses(spark, bodies))
    kept = sorted(r["id"] for r in feed.discovery_filter(pairs).collect())
    assert kept == ["a", "e"]
    bounded = sorted(r["id"] for r in feed.discovery_filter(pairs, liquidity_min=0.0).collect())
    assert bounded == ["a"]
    rec = feed.normalize_pairs(pairs.filter(F.col("id") == "a")).first()
    assert rec["website"] is None and rec["twitter"] == "https://t/x" and rec["volume"] is None
    assert rec["marketCap"] == 1000.0 and rec["created_timestamp"] == 1772409000


def test_batches_keep_first_arrival(spark):
    bodies = [
        (0, json.dumps({"data": [pair("a"), pair("b")]})),
        (3, json.dumps({"data": [pair("a", buys=99)]})),
        (5, json.dumps({"data": [pair("a", buys=7)]})),
        (6, json.dumps({"data": [pair("b")]})),
    ]
    pairs, _ = feed.read_pairs(responses(spark, bodies))
    batched = feed.assign_batches(pairs)
    firsts = {(r["batch_start"].second, r["id"]): r["buys"] for r in feed.dedup_first(batched).collect()}
    assert firsts == {(0, "a"): 1, (0, "b"): 1, (5, "a"): 7, (5, "b"): 1}
    counts = {r["batch_start"].second: (r["pairs"], r["kept"], r["dropped"]) for r in feed.batch_dedup_counts(batched).collect()}
    assert counts == {0: (3, 2, 1), 5: (2, 2, 0)}
    again = feed.dedup_first(feed.dedup_first(batched))
    assert again.count() == 4


def test_store_documents_chunk_in_arrival_order(spark):
    bodies = [(0, json.dumps({"data": [pair(f"p{i}") for i in range(7)]}))]
    docs, _ = jobs.feed_to_store(responses(spark, bodies), filtered=False)
    from launchsieve.config import Thresholds

    small, _ = jobs.feed_to_store(responses(spark, bodies), Thresholds(max_rows_per_document=3), filtered=False)
    chunks = sorted((r["chunk"], r["n_records"], r["doc"]) for r in small.collect())
    assert [(c, n) for c, n, _ in chunks] == [(0, 3), (1, 3), (2, 1)]
    ids = [t["id"] for _, _, d in chunks for t in json.loads(d)["tokens"]]
    assert ids == [f"p{i}" for i in range(7)]
    first = json.loads(chunks[0][2])["tokens"][0]
    assert list(first) == S.SLIM_FIELDS and first["volume"] is None and first["website"] is None
    assert docs.count() == 1


def test_ordered_scans_split_a_hot_key(spark):
    rows = [("hot", i, float(i % 7)) for i in range(500)] + [("cold", i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    lagged = ordered.with_previous(df, "k", ["t"], {"prev": "v"}, chunks=6).collect()
    by = {(r["k"], r["t"]): r["prev"] for r in lagged}
    assert by[("hot", 0)] is None and all(by[("hot", i)] == float((i - 1) % 7) for i in range(1, 500))
    assert by[("cold", 3)] == 2.0
    pos = ordered.with_position(df, "k", ["t"], "i", chunks=6).collect()
    assert all(r["i"] == r["t"] for r in pos)
    peak = ordered.with_running_max(df, "k", ["t"], "v", "m", chunks=6).collect()
    assert all(r["m"] == (min(r["t"], 6) if r["k"] == "hot" else r["t"]) for r in peak)
