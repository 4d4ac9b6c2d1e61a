"""Laws the jobs promise: partitioning does not matter, reruns change nothing, outputs partition inputs."""

import math
import tempfile

from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.operators import admission, scoring, tiers
from launchsieve.plans import batch_jobs as jobs
from launchsieve.sources import tables as T

from .compare import assert_same
from .conftest import data_dir

AS_OF = 1772420400


def test_shortlist_twice_changes_nothing(spark):
    folder = data_dir("sf0.01")
    t1, s1 = jobs.shortlist(T.tokens(spark, folder), T.staging(spark, folder), AS_OF)
    work = tempfile.mkdtemp(prefix="shortlist-")
    t1.write.parquet(f"{work}/t")
    s1.write.parquet(f"{work}/s")
    t1, s1 = spark.read.parquet(f"{work}/t"), spark.read.parquet(f"{work}/s")
    t2, s2 = jobs.shortlist(t1, s1, AS_OF)
    assert_same(t2.toPandas(), t1.toPandas(), ["id"])
    assert s2.count() == s1.count()
    assert t1.filter(tiers.is_stageable()).count() == 0


def test_admission_partitions_distinct_observations(spark):
    obs = admission.distinct_observations(T.observations(spark, data_dir("odd")))
    kept = admission.admit(obs).select("seq")
    rejected = admission.admission_rejects(obs).select("seq")
    assert kept.count() + rejected.count() == obs.count()
    assert kept.join(rejected, "seq").count() == 0
    assert rejected.filter(F.size("rules") == 0).count() == 0


def test_decayed_average_bounds_and_shift(spark):
    history = T.snapshots(spark, data_dir("sf0.01"))
    avg = scoring.decayed_average(history, AS_OF)
    bounds = history.groupBy("token_id").agg(F.min("composite_score").alias("lo"), F.max("composite_score").alias("hi"))
    rows = avg.join(bounds, "token_id").collect()
    assert all(r["lo"] - 1e-9 <= r["weighted_avg"] <= r["hi"] + 1e-9 for r in rows)
    shifted = history.withColumn("created_timestamp", F.col("created_timestamp") + 86400)
    moved = {r["token_id"]: r["weighted_avg"] for r in scoring.decayed_average(shifted, AS_OF + 86400).collect()}
    assert all(math.isclose(moved[r["token_id"]], r["weighted_avg"], rel_tol=1e-9) for r in rows)


def test_conform_is_idempotent(spark):
    once = T.conform(T.read_table(spark, data_dir("odd"), "staging_tokens"), S.STAGING_DDL, S.STAGING_DEFAULTS)
    twice = T.conform(once, S.STAGING_DDL, S.STAGING_DEFAULTS)
    assert once.schema == twice.schema and once.columns == S.STAGING_COLUMNS
    assert_same(twice.toPandas(), once.toPandas(), ["id"])
