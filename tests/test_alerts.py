"""Liquidity alerts against a plain loop, for any micro-batches and restarts."""

import collections
import tempfile
import time

from pyspark.sql import functions as F

from launchsieve.sources import tables as T
from launchsieve.streaming import alerts

from .conftest import data_dir


def _expected(rows, keep, span):
    by_id, found = collections.defaultdict(list), set()
    for r in {r["seq"]: r for r in rows}.values():
        if r["cur_liq_usd"] is not None and r["cur_liq_usd"] >= 0:
            by_id[r["id"]].append((r["observed_at"], r["seq"], r["cur_liq_usd"]))
    for name, seen in by_id.items():
        seen.sort()
        before = False
        for k, (at, seq, liquidity) in enumerate(seen):
            peak = max(q for t, _, q in seen[max(0, k - 2000) : k + 1] if t >= at - span)
            low = peak > 0 and liquidity <= keep * peak
            if low and not before:
                found.add((seq, name, at, peak, liquidity))
            before = low
    return found


def test_alerts_do_not_depend_on_micro_batches_or_restarts(spark):
    folder, keep, span = data_dir("sf0.001"), 0.9, 300
    obs = T.read_table(spark, folder, "observations")
    expected = _expected(T.observations(spark, folder).collect(), keep, span)
    assert expected and {tuple(r) for r in alerts.liquidity_alerts(T.observations(spark, folder), keep, span).collect()} == expected

    source, root = tempfile.mkdtemp(prefix="observations-"), tempfile.mkdtemp(prefix="alerts-")
    appended = []
    for low, high in ((0, 1772413000), (1772413000, 1772416000), (1772416000, 1 << 40)):
        arrived = F.unix_seconds("arrived_at")
        obs.where((arrived >= low) & (arrived < high)).coalesce(1).write.mode("append").parquet(source)
        time.sleep(1.1)
        for _ in range(2):
            found = alerts.stream_liquidity_alerts(spark, source, root, keep, span).collect()
            assert len(found) == len({r["seq"] for r in found})
        kept = [tuple(r) for r in spark.read.parquet(f"{root}/alerts").collect()]
        assert len(kept) == len(set(kept)) and set(appended) <= set(kept)
        appended = kept
    assert {tuple(r) for r in found} == expected
    # All but the alerts of the last minutes were given by the stream itself, none of them withdrawn later.
    last = max(r["observed_at"] for r in T.observations(spark, folder).select("observed_at").collect())
    assert set(appended) == {e for e in expected if e[2] < last - 600} or set(appended) == {e for e in expected if e[2] <= last - 600}
