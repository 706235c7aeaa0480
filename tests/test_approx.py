"""Approximate analyses stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest
from comparing import duck

from storelens.plans import approx


def test_monthly_buyers_within_five_percent(spark, sf001):
    got = dict(approx.approx_monthly_buyers_job(spark, sf001).collect())
    exact = dict(
        duck(sf001)
        .execute("SELECT strftime(invoice_date, '%Y-%m'), count(DISTINCT customer_id) FROM invoice GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_meet_rank_bound(spark, sf001):
    rows = approx.approx_invoice_total_quantiles_job(spark, sf001).collect()
    con = duck(sf001)
    assert rows
    for country, invoices, p50, p90 in rows:
        totals = sorted(
            float(t)
            for (t,) in con.execute(
                "SELECT total FROM invoice WHERE billing_country = ? AND total IS NOT NULL", [country]
            ).fetchall()
        )
        n = len(totals)
        assert invoices == n
        assert p50 <= p90
        for value, q in ((p50, 0.5), (p90, 0.9)):
            lo = sum(1 for t in totals if t < value)
            hi = sum(1 for t in totals if t <= value)
            # Some rank in [lo, hi] of the value lies within 0.01 * n of q * n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_tracks_bounds(spark, sf001):
    got = dict(approx.approx_top_tracks_job(spark, sf001).collect())
    con = duck(sf001)
    total = con.execute("SELECT count(*) FROM invoice_line").fetchone()[0]
    shares = dict(con.execute("SELECT track_id, count(*) FROM invoice_line GROUP BY 1").fetchall())
    for track, rows in shares.items():
        share = rows / total
        if share >= 0.01:
            assert got[track] == pytest.approx(share, abs=0.001)
        if share < 0.009:
            assert track not in got
