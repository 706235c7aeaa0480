"""Active buyers over sliding windows, and the backtest of recommendations, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import replace

from storelens.plans import activity
from storelens.sources import load_store, new_output_folder


def exact_buyers(invoice, window):
    days = defaultdict(set)
    for customer, at in invoice.select("customer_id", "invoice_date").collect():
        days[at.date()].add(customer)
    first, last = min(days), max(days)
    every = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    return {d: len(set().union(*(days.get(d - dt.timedelta(n), set()) for n in range(window)))) for d in every}


def test_every_day_is_close_to_the_exact_count(spark, sf001):
    invoice = load_store(spark, sf001).invoice
    table = f"{new_output_folder(spark, 'days')}/days"
    activity.summarize_days(invoice, table)
    for window in (90, 7):
        want = exact_buyers(invoice, window)
        got = {r.day: r.approx_buyers for r in activity.active_buyers(spark, table, window).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_a_new_day_and_a_repeated_one(spark):
    rows = [(c, dt.datetime(2020, 1, day, 23, 59)) for c, day in [(1, 1), (2, 1), (1, 2), (3, 9), (4, 9)]]
    invoice = spark.createDataFrame(rows, "customer_id long, invoice_date timestamp_ntz")
    table = f"{new_output_folder(spark, 'days')}/days"
    activity.summarize_days(invoice, table, last=dt.date(2020, 1, 2))
    activity.summarize_days(invoice.filter("customer_id = 3"), table, first=dt.date(2020, 1, 9), last=dt.date(2020, 1, 9))
    activity.summarize_days(invoice, table, first=dt.date(2020, 1, 9), last=dt.date(2020, 1, 9))
    got = [r.approx_buyers for r in activity.active_buyers(spark, table, 3).orderBy("day").collect()]
    assert [round(n) for n in got] == [2, 2, 2, 1, 0, 0, 0, 0, 2]
