"""Analyses of lost customers, purchase gaps, genre shares and data quality, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from comparing import assert_same_rows, rows_of_spark
from golden import golden_store
from pyspark.sql import functions as F

from storelens.plans import customers, integrity
from storelens.plans.facts import cleaned


@pytest.fixture(scope="module")
def store(spark):
    return cleaned(golden_store(spark))


def test_deciles_cut_equal_spends_by_customer(spark, store):
    # 23 customers: ids up to 20 spend the same, 21 and 22 more, 23 has no total.
    totals = [(n, Decimal(5 if n <= 20 else n)) for n in range(1, 23)] + [(23, None)]
    rows = [(n, n, dt.datetime(2020, 1, 1), None, None, None, None, None, total) for n, total in totals]
    found = rows_of_spark(customers.customer_spend_deciles(spark.createDataFrame(rows, store.invoice.schema)))
    assert [r[1] for r in found] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert sum(r[2] for r in found) == 143
    assert (found[0][4], found[0][5], found[-1][4], found[-1][5]) == (5.0, 22.0, 0.0, 5.0)


def test_quality_report_counts_copies_and_conflicts(spark):
    store = golden_store(spark)
    people = store.customer
    moved = people.filter("customer_id = 2").withColumn("city", F.lit("Boston"))
    people = people.union(people.filter("customer_id = 1")).union(moved)
    found = {r[:3]: r[3] for r in rows_of_spark(integrity.store_quality_report(store.with_customer(people)))}
    assert Counter(issue for _, _, issue in found) == {"missing": 43, "repeated_key": 7, "conflicting_key": 7}
    assert found["store_customer", "customer_id", "repeated_key"] == 4
    assert found["store_customer", "customer_id", "conflicting_key"] == 2
    assert found["store_customer", "state", "missing"] == 2
    assert found["track", "album_id", "missing"] == 1
    assert found["genre", "genre_id", "repeated_key"] == 0
