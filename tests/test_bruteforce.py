"""Jobs without a SQL statement of their result, checked against plain Python over the same rows."""

import math
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from launchsieve import catalog
from launchsieve import schemas as S
from launchsieve.config import STOP_WORDS
from launchsieve.plans import batch_jobs as jobs
from launchsieve.sources import tables as T

from .compare import assert_same
from .conftest import data_dir

AS_OF = 1772420400


def _distinct_obs(spark, folder):
    pdf = T.observations(spark, folder).toPandas()
    return pdf.drop_duplicates("seq")


def test_price_drawdown_matches_python(spark):
    folder = data_dir("odd")
    pdf = _distinct_obs(spark, folder)
    pdf = pdf[pdf["price_usd"].notna() & (pdf["price_usd"] > 0)].sort_values(["id", "observed_at", "seq"])
    want = {}
    for tid, g in pdf.groupby("id"):
        peak, best, trough = -math.inf, 0.0, None
        for p, t in zip(g["price_usd"], g["observed_at"]):
            peak = max(peak, p)
            dd = 1 - p / peak
            if trough is None or dd > best:
                best, trough = dd, t
        want[tid] = (len(g), int(g["observed_at"].min()), int(g["observed_at"].max()), g["price_usd"].max(), best, int(trough), g["price_usd"].iloc[-1])
    got = {r["id"]: r for r in catalog.price_drawdown(spark, folder).collect()}
    assert set(got) == set(want)
    for tid, w in want.items():
        r = got[tid]
        assert (r["n_prices"], r["first_at"], r["last_at"]) == w[:3]
        assert math.isclose(r["peak_price"], w[3]) and math.isclose(r["max_drawdown"], w[4], abs_tol=1e-12)
        assert r["trough_at"] == w[5] and math.isclose(r["last_price"], w[6])


def test_blacklist_exclusion_matches_python(spark):
    folder = data_dir("odd")
    obs = _distinct_obs(spark, folder)
    bl = T.read_table(spark, folder, "blacklist").toPandas()
    active = bl[bl["status"] == "confirmed"]
    mints, pools = set(active["tokenAddress"].dropna()), set(active["adress"].dropna())
    keep = obs[~obs["tokenAddress"].isin(mints) & ~obs["address"].isin(pools)]
    got = catalog.blacklist_exclusion(spark, folder).select("seq").toPandas()
    assert sorted(got["seq"]) == sorted(keep["seq"])


def test_delete_log_entries_match_python(spark):
    folder = data_dir("odd")
    tokens = T.tokens(spark, folder).toPandas()
    logged = set(T.read_table(spark, folder, "delete_logs").toPandas()["adress"].dropna())
    causes = defaultdict(set)
    for r in tokens.itertuples(index=False):
        age = None if r.created_timestamp != r.created_timestamp else AS_OF - r.created_timestamp
        flags = {
            "small": r.fdv == r.fdv and age is not None and r.fdv < 10000 and age >= 3600,
            "never_updated": r.internal_update_timestamp != r.internal_update_timestamp and age is not None and age >= 300,
            "illiquid": r.fdv == r.fdv and r.fdv != 0 and r.cur_liq_usd == r.cur_liq_usd and r.cur_liq_usd / r.fdv < 0.03,
            "expired": age is not None and age >= 172800,
        }
        if any(flags.values()) and isinstance(r.address, str) and r.address not in logged:
            causes[r.address] |= {k for k, v in flags.items() if v}
    order = ["small", "never_updated", "illiquid", "expired"]
    want = {a: ",".join(k for k in order if k in c) for a, c in causes.items()}
    got = {r["adress"]: r["cus"] for r in catalog.delete_log_entries(spark, folder).collect()}
    assert got == want


def test_audit_counts_match_python(spark):
    folder = data_dir("odd")
    got = {(r["tbl"], r["chk"], r["col"]): r["violations"] for r in catalog.audit_constraints(spark, folder).collect()}
    snaps = T.read_table(spark, folder, "snapshots").toPandas()
    tokens = T.read_table(spark, folder, "token_state").toPandas()
    bl = T.read_table(spark, folder, "blacklist").toPandas()
    orphans = snaps[snaps["token_id"].notna() & ~snaps["token_id"].isin(set(tokens["id"]))]
    assert got[("snapshots", "orphan", "token_id")] == len(orphans)
    bad = bl["status"].notna() & ~bl["status"].isin(["pending", "confirmed"])
    assert got[("blacklist", "enum", "status")] == int(bad.sum())
    counts = Counter(tokens["id"].dropna())
    assert got[("token_state", "duplicate_key", "id")] == sum(n for n in counts.values() if n > 1)
    too_long = tokens["name"].dropna().map(len) > 255
    assert got[("token_state", "too_long", "name")] == int(too_long.sum())
    assert all(v >= 0 for v in got.values())


def _words(name):
    return [w.lower() for w in name.split(" ")[:5]]


def test_word_counts_are_exact(spark):
    folder = data_dir("sf0.01")
    obs = _distinct_obs(spark, folder)
    counts = Counter(
        w for n in obs["name"].dropna() for w in _words(n) if len(w.encode()) >= 3 and w not in STOP_WORDS
    )
    total = sum(counts.values())
    got = {r["word"]: r["est"] for r in catalog.approx_word_counts(spark, folder).collect()}
    assert all(w in got for w, c in counts.items() if c >= 0.001 * total)
    assert all(abs(got[w] - counts[w]) <= 0.0005 * total for w in got)


def test_sketches_within_bounds(spark):
    folder = data_dir("sf0.01")
    obs = _distinct_obs(spark, folder)
    exact = obs.assign(w=(obs["observed_at"] // 300) * 300).groupby("w")["id"].nunique().to_dict()
    est = {r["window_start"]: r["est_tokens"] for r in catalog.approx_active_tokens(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[w] - n) <= 0.05 * n for w, n in exact.items())
    scores = sorted(T.snapshots(spark, folder).toPandas()["composite_score"])
    n = len(scores)
    for r in catalog.approx_score_quantiles(spark, folder).collect():
        ranks = [i for i, s in enumerate(scores, 1) if s == r["value"]]
        assert ranks and any(abs(k - r["q"] * n) <= 0.01 * n for k in range(min(ranks) - 1, max(ranks) + 1))


def test_tier_views_add_up(spark):
    folder = data_dir("sf0.01")
    dist = catalog.tier_distribution(spark, folder)
    assert dist.agg(F.sum("n")).first()[0] == T.tokens(spark, folder).count()
    changes = catalog.tier_changes(spark, folder).toPandas()
    assert (changes["old_priority"].fillna(-1) != changes["new_priority"].fillna(-1)).all()
    sc = catalog.state_changes(spark, folder).toPandas()
    after = catalog.ingest_batch(spark, folder).count()
    before = T.tokens(spark, folder).count()
    kinds = Counter(sc["change"])
    assert before - kinds["deleted"] + kinds["inserted"] == after


def test_feed_to_slim_state_matches_batch_loop(spark):
    folder = data_dir("sf0.001")
    records, _ = jobs.feed_records(T.conform(T.read_table(spark, folder, "pair_responses"), S.RESPONSE_DDL))
    log = jobs.slim_log(records)
    slim = T.slim_tokens_from(T.tokens(spark, folder))
    hist = T.snapshots(spark, folder).select(*S.names_of(S.SLIM_SNAPSHOT_DDL))
    batches = sorted(r["_b"] for r in log.select("_b").distinct().collect())
    top = hist.agg(F.max("id")).first()[0]
    low = log.agg(F.min("seq")).first()[0]
    base = max(0, int(top) - int(low) + 1)
    work = tempfile.mkdtemp(prefix="slim-loop-")
    cur_t, cur_h, as_of = slim, hist, None
    for k, b in enumerate(batches):
        batch = log.filter(F.col("_b") == b).drop("_b")
        m = batch.agg(F.max("observed_at")).first()[0]
        as_of = m if as_of is None else max(as_of, m)
        nt, nh = jobs.ingest_slim_batch(cur_t, cur_h, batch, as_of, id_base=base)
        nh.write.parquet(f"{work}/h{k}")
        cur_h = spark.read.parquet(f"{work}/h{k}")
        nt.write.parquet(f"{work}/t{k}")
        cur_t = spark.read.parquet(f"{work}/t{k}")
    got = catalog.feed_to_slim_state(spark, folder).toPandas()
    assert_same(got, cur_t.toPandas()[S.SLIM_TOKEN_COLUMNS], ["id"])


def test_rule_counts_match_rejects(spark):
    folder = data_dir("odd")
    rejects = catalog.admission_rejects(spark, folder).toPandas()
    per_rule = Counter(r for rules in rejects["rules"] for r in rules)
    alone = Counter(rules[0] for rules in rejects["rules"] if len(rules) == 1)
    got = {r["rule"]: (r["rejected"], r["only_rule"]) for r in catalog.admission_rule_counts(spark, folder).collect()}
    assert len(got) == 10
    assert all(got[k] == (per_rule.get(k, 0), alone.get(k, 0)) for k in got)
    fr = catalog.feed_rejects(spark, folder).toPandas()
    assert set(fr["reason"]) <= {"malformed_body", "no_data_field", "null_data", "data_not_pair_array", "missing_id"}


def test_store_documents_round_trip(spark):
    import json

    folder = data_dir("sf0.01")
    docs = catalog.feed_to_store(spark, folder).collect()
    got = defaultdict(list)
    for r in sorted(docs, key=lambda r: (r["batch_start"], r["chunk"])):
        recs = json.loads(r["doc"])["tokens"]
        assert len(recs) == r["n_records"] <= 1000
        assert all(list(rec) == S.SLIM_FIELDS for rec in recs)
        got[r["batch_start"]].extend(recs)
    records, _ = jobs.feed_records(T.conform(T.read_table(spark, folder, "pair_responses"), S.RESPONSE_DDL))
    want = defaultdict(list)
    for r in records.orderBy("batch_start", "fetched_at", "response_id", "pos").collect():
        want[r["batch_start"]].append({f: r[f] for f in S.SLIM_FIELDS})
    assert set(got) == set(want)
    for b in want:
        assert [x["id"] for x in got[b]] == [x["id"] for x in want[b]]
        for a, e in zip(got[b], want[b]):
            for f in S.SLIM_FIELDS:
                if isinstance(e[f], float):
                    assert math.isclose(a[f], e[f], rel_tol=1e-12)
                else:
                    assert a[f] == e[f], (f, a[f], e[f])


def test_deletion_log_is_written_with_new_rows_appended(spark):
    from launchsieve.sources.store import VersionedTables

    folder = data_dir("odd")
    root = tempfile.mkdtemp(prefix="delete-log-")
    entries = catalog.delete_log_entries(spark, folder, root)
    log = VersionedTables(spark, root).read("delete_logs", 1)
    before = T.read_table(spark, folder, "delete_logs").count()
    assert log.count() == before + entries.count()
    assert log.join(entries.select("adress"), "adress").count() == entries.count()
