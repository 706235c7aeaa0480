"""Customer identities, sales teams and royalties, on small made-up rows and against plain Python or SQL."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark
from golden import golden_store
from pyspark.sql import functions as F

from storelens.plans import identities, royalties, teams
from storelens.sources import load_store, new_output_folder
from storelens.sources.store import EMPLOYEE_SCHEMA


def with_contacts(store, contacts):
    """The store with emails and phones, given as {customer_id: (email, phone)}; all are made up."""
    rows = store.customer.sparkSession.createDataFrame(
        [(cid, *c) for cid, c in contacts.items()], "customer_id long, email string, phone string"
    )
    return store.with_customer(store.customer.drop("email", "phone").join(rows, "customer_id").select(store.customer.columns))


def test_people_match_plain_search(spark, sf001):
    store = load_store(spark, sf001)
    holders, contacts = defaultdict(set), defaultdict(set)
    for cid, email, phone in store.customer.select("customer_id", "email", "phone").collect():
        keys = {("e", (email or "").strip(" ").lower()), ("p", "".join(c for c in phone or "" if c in "0123456789"))}
        contacts[cid] |= {k for k in keys if k[1]}
        for key in contacts[cid]:
            holders[key].add(cid)
    person = {}
    for start in sorted(contacts):
        todo = [start]
        while todo:
            cid = todo.pop()
            if cid not in person:
                person[cid] = start
                todo += [other for key in contacts[cid] for other in holders[key]]
    assert dict(rows_of_spark(identities.match_customers(store.customer))) == person


def test_teams_reach_over_levels_and_loops(spark):
    store = golden_store(spark)
    # 3 and 4 have customers; 3 -> 2 -> 1, and 4 and 5 report to each other; 6 reports to nobody known.
    staff = [(1, "A", None, None), (2, "B", "Lead", 1), (3, "C", None, 2), (4, "D", None, 5), (5, "E", None, 4), (6, "F", None, 99)]
    got = rows_of_spark(teams.sales_team_revenue(store, spark.createDataFrame(staff, EMPLOYEE_SCHEMA)))
    want = [
        (1, "A", None, None, 0, 0.0, 3, 2, 10.5),
        (2, "B", "Lead", "A", 0, 0.0, 2, 2, 10.5),
        (3, "C", None, "B", 2, 10.5, 1, 2, 10.5),
        (4, "D", None, "E", 1, 4.0, 2, 1, 4.0),
        (5, "E", None, "D", 0, 0.0, 2, 1, 4.0),
        (6, "F", None, None, 0, 0.0, 1, 0, 0.0),
    ]
    assert_same_rows(got, want)


def test_long_chain_of_managers(spark):
    staff = spark.createDataFrame([(n, str(n), None, n - 1) for n in range(1, 41)], EMPLOYEE_SCHEMA)
    assert teams.team_members(staff).count() == 40 * 41 // 2


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (teams.sales_team_revenue_job, teams.SALES_TEAM_REVENUE_SQL),
        (royalties.composer_royalties_job, royalties.COMPOSER_ROYALTIES_SQL),
    ],
    ids=["sales_team_revenue", "composer_royalties"],
)
def test_rows_match_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_duck(duck(path), sql))


def test_royalties_are_split_and_replaced(spark):
    store = golden_store(spark)
    credits = F.when(F.col("track_id") == 1, "Moss / Fern, Moss").when(F.col("track_id") == 3, " , /").when(F.col("track_id") == 4, "AC/Fern")
    store = replace(store, track=store.track.withColumn("composer", credits))
    store = replace(store, invoice_line=store.invoice_line.union(store.invoice_line))  # every line sent twice
    out = new_output_folder(spark, "royalties")
    royalties.write_statements(store, out)
    rows = rows_of_spark(royalties.write_statements(store, out))
    january = [r[1:] for r in rows if r[0] == "2020-01"]
    want = [("Moss", 1, 2, 1.0), ("Fern", 2, 3, 1.5), ("AC", 1, 1, 0.5), (None, 2, 4, 6.5)]
    assert_same_rows(january, want)
    total = store.invoice_line.distinct().agg(F.sum(F.col("unit_price") * F.col("quantity"))).first()[0]
    assert Decimal(str(sum(r[4] for r in rows))) == total
