"""Physical plans stay JVM-side: no Python UDFs, no nested-loop joins, no window over all rows."""

import re

import pytest

from launchsieve.operators import admission, feed
from launchsieve.sources import tables as T

from .conftest import data_dir

AS_OF = 1772420400


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_admission_scan_is_pruned(spark):
    folder = data_dir("sf0.001")
    plan = plan_of(admission.admit_slim(T.slim_observations(spark, folder)).select("id"))
    assert "ReadSchema: struct<id:string,lp_burned_perc:double>" in plan
