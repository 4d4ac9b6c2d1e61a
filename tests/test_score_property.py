"""Features and score of random observations against a plain-Python statement of the rules."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from launchsieve import schemas as S
from launchsieve.operators import admission, scoring

from .rows import frame

values = st.one_of(st.none(), st.just(0.0), st.sampled_from([2.0, 0.1, 1.2, 3.0, 10.0, -1.0]), st.floats(-1e6, 1e6))
counts = st.one_of(st.none(), st.just(0), st.integers(0, 500))


def ratio(num, den):
    if den is not None and den == 0:
        return 0.0
    if num is None or den is None:
        return None
    return num / den


def expected(o):
    lg = ratio(o["cur_liq_usd"], o["init_liq_usd"])
    vf = ratio(o["volume"], o["fdv"])
    bs = ratio(None if o["buys_count"] is None else float(o["buys_count"]), o["sells_count"])
    fg = ratio(o["fdv"], o["init_liq_usd"])
    iu, it = o["init_liq_usd"], o["init_liq_token"]
    if (iu is not None and iu == 0) or (it is not None and it == 0):
        pm = 0.0
    elif o["price_usd"] is None or iu is None or it is None:
        pm = None
    else:
        pm = o["price_usd"] / (iu / it)
    if None in (lg, vf, fg, pm):
        score = None
    else:
        a = 1.0 if lg > 2 else lg / 2
        b = 1.0 if vf > 0.1 else vf / 0.1
        c = 1.0 if bs is not None and 1.2 <= bs <= 3 else 0.0
        d = 1.0 if fg > 10 else fg / 10
        e = 1.0 if pm > 1 else pm
        score = 0.25 * a + 0.25 * b + 0.15 * c + 0.20 * d + 0.15 * e
    return (lg, vf, bs, fg, pm), score


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


observation = st.fixed_dictionaries(
    {
        "cur_liq_usd": values,
        "init_liq_usd": values,
        "volume": values,
        "fdv": values,
        "buys_count": counts,
        "sells_count": counts,
        "price_usd": values,
        "init_liq_token": values,
    }
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=40))
def test_features_and_score(spark, rows):
    # Random observations, made up for the test.
    full = [dict(r, id=f"t{i}", seq=i, observed_at=0) for i, r in enumerate(rows)]
    df = frame(spark, S.OBSERVATION_DDL, full)
    got = {r["seq"]: r for r in scoring.with_score(scoring.observation_features(df)).collect()}
    for i, o in enumerate(full):
        feats, score = expected(o)
        r = got[i]
        assert all(close(r[f], x) for f, x in zip(scoring.FEATURES, feats)), (o, [r[f] for f in scoring.FEATURES], feats)
        assert close(r["composite_score"], score), (o, r["composite_score"], score)
    assert admission.admit(df).count() + admission.admission_rejects(df).count() == len(full)
