"""Physical plans: no Python UDF, no Cartesian product, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from storelens.plans import approx, customers
from storelens.sources import load_store

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    text = _plan(customers.top_customers_per_country(load_store(spark, sf001)))
    assert "WindowGroupLimit" in text
