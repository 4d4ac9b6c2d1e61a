"""Hand-worked cases for every boundary and null rule of the screening model."""

import math

import pytest
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.operators import admission, scoring, tiers, words
from launchsieve.plans import batch_jobs as jobs

from .rows import frame, observation, token

AS_OF = 1_772_420_400


def obs_frame(spark, rows):
    return frame(spark, S.OBSERVATION_DDL, rows)


@pytest.mark.parametrize(
    "change, features, score",
    [
        ({}, (3, 0.2, 2, 12, 2), 1.0),
        (
            {"cur_liq_usd": 5000.0, "volume": 1250.0, "fdv": 25000.0, "buys_count": 10, "price_usd": 0.0025},
            (1, 0.05, 1, 5, 0.5),
            0.425,
        ),
        ({"buys_count": 12}, (3, 0.2, 1.2, 12, 2), 1.0),
        ({"sells_count": 0}, (3, 0.2, 0, 12, 2), 0.85),
        ({"buys_count": None}, (3, 0.2, 1, 12, 2), 0.85),
        ({"volume": None}, (3, 0.1, 2, 12, 2), 0.1),
        ({"volume": None, "fdv": 0.0}, (3, 0, 2, 0, 2), 0.55),
        ({"init_liq_usd": 0.0}, (0, 0.2, 2, 0, 0), 0.4),
    ],
)
def test_stored_features_and_score(spark, change, features, score):
    row = scoring.build_snapshots(obs_frame(spark, [observation(**change)])).first()
    got = [row[f] for f in scoring.FEATURES]
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, features)), got
    assert math.isclose(row["composite_score"], score, abs_tol=1e-12)


@pytest.mark.parametrize(
    "change, admitted",
    [
        ({"lp_burned_perc": 96.99}, False),
        ({"lp_burned_perc": 97.0}, True),
        ({"lp_burned_perc": None}, True),
        ({"mint_authority": None}, True),
        ({"init_liq_usd": None}, False),
        ({"tokenAddress": "xPUMP", "dex_i": 1}, False),
        ({"tokenAddress": "xPUMP", "dex_i": 6}, True),
        ({"tokenAddress": "xPUMP", "dex_i": None}, True),
        ({"dex_i": 6, "init_liq_quote": 59.9}, False),
        ({"dex_i": 6, "init_liq_quote": 60.0}, True),
        ({"ignored": True}, False),
        ({"freeze_authority": False}, True),
    ],
)
def test_admission(spark, change, admitted):
    df = obs_frame(spark, [observation(**change)])
    assert admission.admit(df).count() == (1 if admitted else 0)
    assert admission.admission_rejects(df).count() == (0 if admitted else 1)


def test_reject_rules_named_in_order(spark):
    df = obs_frame(spark, [observation(init_liq_usd=None, lp_burned_perc=10.0, mint_authority=True)])
    assert admission.admission_rejects(df).first()["rules"] == ["init_liq_usd_null", "mint_authority", "lp_burned"]


def _history(spark, token_id, scores_times):
    rows = [
        {"id": i + 1, "token_id": token_id, "composite_score": s, "created_timestamp": t}
        for i, (s, t) in enumerate(scores_times)
    ]
    return frame(spark, S.SNAPSHOT_DDL, rows)


@pytest.mark.parametrize("count, age, ok", [(9, 0, False), (10, 59, True), (10, 60, False)])
def test_eligibility(spark, count, age, ok):
    h = _history(spark, "t", [(0.5, AS_OF - age)] * count)
    assert scoring.snapshot_activity(h, AS_OF).first()["eligible"] is ok


def test_decayed_average_and_growth(spark):
    h = _history(spark, "t", [(0.2, AS_OF - 36000), (0.8, AS_OF)])
    assert math.isclose(scoring.decayed_average(h, AS_OF).first()["weighted_avg"], 0.638635, abs_tol=1e-6)
    g1 = _history(spark, "a", [(0.4, 1), (0.8, 2), (0.4, 3)])
    g2 = _history(spark, "b", [(0.0, 1), (0.5, 2), (0.25, 3)])
    assert math.isclose(scoring.cumulative_growth(g1).first()["growth"], 50.0)
    assert math.isclose(scoring.cumulative_growth(g2).first()["growth"], -50.0)


@pytest.mark.parametrize(
    "avg, fdv, growth, priority, tier",
    [
        (0.7, 9000.0, 99.0, 0.0, 2),
        (0.7, 9000.0, 100.0, 0.0, 4),
        (0.5, 9000.0, 99.0, 0.0, 3),
        (0.5, 9000.0, 100.0, 0.0, 4),
        (0.5, 20000.0, 0.0, 0.0, 1),
        (0.5, 20000.0, 0.0, 5.0, 5),
    ],
)
def test_tiers(spark, avg, fdv, growth, priority, tier):
    row = token(weighted_avg_composite_score=avg, fdv=fdv, cumulative_composite_growth=growth, priority_level=priority)
    out = tiers.classify(frame(spark, S.TOKEN_DDL, [row]), AS_OF).first()
    assert out["priority_level"] == tier


def test_stage_marks_and_copies(spark):
    prios = [0.0, 0.5, 1.0, 2.0, 3.0, 5.0]
    tokens_df = frame(spark, S.TOKEN_DDL, [token(id=f"t{i}", priority_level=p) for i, p in enumerate(prios)])
    empty = frame(spark, S.STAGING_DDL, [])
    marked, staged = tiers.stage(tokens_df, empty, AS_OF)
    after = [r["priority_level"] for r in marked.orderBy("id").collect()]
    assert after == [0.0, 5.0, 5.0, 5.0, 3.0, 5.0]
    assert sorted(r["vip_priority_level"] for r in staged.collect()) == [0.5, 1.0, 2.0]
    _, again = tiers.stage(marked, staged, AS_OF)
    assert again.count() == 3


def test_shared_words(spark):
    names = [
        ("Moon Cat", 1.0, 0.5),
        ("moon dog", 2.0, 0.5),
        ("Honeymoon", 2.0, 0.5),
        ("Moon Rock", 3.0, 3.0),
        ("The AI", 1.0, 1.0),
        ("the ai", 2.0, 2.0),
        ("Echo Echo", 1.0, 0.5),
        ("a b c d e cat", 1.0, 1.0),
        ("猫 one", 2.0, 0.5),
        ("猫 two", 2.0, 0.5),
    ]
    rows = [token(id=f"t{i}", name=n, priority_level=p) for i, (n, p, _) in enumerate(names)]
    tokens_df = frame(spark, S.TOKEN_DDL, rows)
    shared = {r["word"]: r["n"] for r in words.word_frequency(tokens_df).collect()}
    assert shared == {"moon": 2, "echo": 2, "猫": 2}
    boosted = {r["id"]: r["priority_level"] for r in words.boost_common_words(tokens_df, AS_OF).collect()}
    assert [boosted[f"t{i}"] for i in range(len(names))] == [e for _, _, e in names]


def test_name_words_keep_empty_positions(spark):
    tokens_df = frame(spark, S.TOKEN_DDL, [token(id="a", name=" Big  Dog"), token(id="b", name=None)])
    got = [(r["pos"], r["word"], r["nbytes"]) for r in words.name_words(tokens_df).orderBy("pos").collect()]
    assert got == [(1, "", 0), (2, "big", 3), (3, "", 0), (4, "dog", 3)]


def test_live_top_tiers_counts_on_small_tables(spark):
    from .conftest import data_dir
    from launchsieve.sources import tables as T

    obs = T.observations(spark, data_dir("sf0.001"))
    out = jobs.live_top_tiers(obs, AS_OF)
    assert out.filter(~F.col("priority_level").isin(1.0, 2.0)).count() == 0
    ids = [r["id"] for r in out.collect()]
    assert len(ids) == len(set(ids))
