"""The history log gives the same tables and scores as a history that is written whole.

All tokens and observations are made up for the tests.
"""

import math
import random
import tempfile

from launchsieve import schemas as S
from launchsieve.operators import scoring
from launchsieve.plans import batch_jobs as jobs
from launchsieve.plans import replay
from launchsieve.plans.history import LATENESS, HistoryLog
from launchsieve.sources.store import VersionedTables

from .rows import frame, observation

NOW = 1_772_420_000


def _close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def _same(found, expected, key):
    found, expected = ({r[key]: r.asDict() for r in df.collect()} for df in (found, expected))
    assert found.keys() == expected.keys()
    for name, row in expected.items():
        assert all(_close(found[name][c], v) for c, v in row.items()), (name, found[name], row)


def test_running_scores_can_be_continued(spark):
    draw = random.Random(3)
    rows = [
        {"id": n, "token_id": draw.choice("abc") if n % 9 else None, "created_timestamp": draw.randrange(40) * 3_000_000, "composite_score": draw.choice([0.0, 0.1, 0.5, 0.9, None])}
        for n in range(300)
    ]
    rows += [{"id": 1000 + n, "token_id": "once", "created_timestamp": 60_000_000 * n, "composite_score": 0.5} for n in range(2)]
    history = frame(spark, S.SNAPSHOT_DDL, rows)
    parts = None
    for low in range(0, 120_000_000, 40_000_000):
        part = history.where(f"created_timestamp >= {low} and created_timestamp < {low + 40_000_000}")
        parts = scoring.running_scores(part, parts)
    _same(parts, scoring.running_scores(history), "token_id")


def _batches(spark):
    """Three batches: steady tokens, one that becomes illiquid and returns, and one observed long before it arrives."""
    out, seq = [], 0
    for batch in range(3):
        rows = []
        for second in range(0, 55, 5):
            at = NOW + batch * 700 + second
            for name in ("steady", "broken", "late"):
                seq += 1
                liquidity = 100.0 if name == "broken" and batch == 1 else 15000.0 + 100 * (seq % 7)
                seen = at - LATENESS - 400 if name == "late" and batch == 2 and second < 20 else at
                rows.append(observation(id=name, seq=seq, observed_at=seen, cur_liq_usd=liquidity, created_timestamp=NOW - 100, volume=100.0 * (seq % 13)))
        out.append((frame(spark, S.OBSERVATION_DDL, rows), NOW + batch * 700 + 54))
    return out


def test_batches_onto_the_log_equal_whole_histories(spark):
    tokens, history = frame(spark, S.TOKEN_DDL, []), frame(spark, S.SNAPSHOT_DDL, [])
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="history-"))
    replay.start_state(store, tokens, history)
    for n, (obs, as_of) in enumerate(_batches(spark)):
        attempt, new_tokens = jobs.ingest_next(store, n + 1, obs, as_of)
        attempt.write("tokens", new_tokens)
        assert attempt.commit()
        tokens, history = (df.checkpoint() for df in jobs.ingest_batch(tokens, history, obs, as_of))
        _same(store.read("tokens"), tokens, "id")
        left = HistoryLog(store).rows()
        assert sorted(map(tuple, left.select("token_id", "created_timestamp", "composite_score").collect())) == sorted(
            map(tuple, history.select("token_id", "created_timestamp", "composite_score").collect())
        )
        # A version holds this batch's snapshots only.
        assert store.read("added", n + 1).count() <= obs.count()
    assert history.where("token_id = 'broken'").count() == 11
