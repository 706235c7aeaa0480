"""Association rules, win-back offers, the sales mart and the revenue forecast."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark
from golden import golden_store
from pyspark.sql import functions as F

from storelens.operators import spread
from storelens.plans import baskets, campaigns, forecast
from storelens.plans.facts import cleaned
from storelens.sources import load_store


def plain_rules(sets, percent):
    """Rules from counts of all subsets of all baskets."""
    total = sum(sets.values())
    counts = Counter()
    for items, n in sets.items():
        for size in range(1, len(items) + 1):
            for part in combinations(sorted(items), size):
                counts[part] += n
    out = []
    for items, n in counts.items():
        if len(items) > 1 and 100 * n >= percent * total:
            for one in items:
                rest = tuple(x for x in items if x != one)
                confidence = n / counts[rest]
                out.append((rest, one, n, n / total, confidence, confidence / (counts[one,] / total)))
    return out


def found_rules(table, percent=1):
    return [(tuple(r.antecedent), *r[1:]) for r in baskets.association_rules(table, percent).collect()]


def test_rules_match_all_subsets(spark):
    # 200 baskets: two hold A, B, C and D together, which is exactly one in a hundred; one holds E and F.
    sets = {("A",): 90, ("A", "B"): 60, ("B", "C"): 40, ("A", "B", "C", "D"): 2, ("E", "F"): 1, ("C",): 7}
    table = spark.createDataFrame([(list(k), n) for k, n in sets.items()], "items array<string>, n long")
    rules = found_rules(table)
    assert ("A", "B", "C") in {r[0] for r in rules} and "E" not in {r[1] for r in rules}
    assert_same_rows(rules, plain_rules(sets, 1))
    assert found_rules(table.limit(0)) == []


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rules_of_stored_baskets_match_all_subsets(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = duck(path).execute("""
        SELECT DISTINCT i.invoice_id, g.name FROM invoice_line JOIN invoice i USING (invoice_id)
        JOIN track t USING (track_id) JOIN genre g USING (genre_id)""").fetchall()
    held = {}
    for invoice, genre in rows:
        held.setdefault(invoice, set()).add(genre)
    sets = Counter(tuple(sorted(x)) for x in held.values())
    small = Counter({k: n for k, n in sets.items() if len(k) <= 12})
    table = baskets.genre_baskets(load_store(spark, path))
    assert {tuple(r["items"]): r["n"] for r in table.collect()} == sets
    assert_same_rows(found_rules(table.filter(F.size("items") <= 12)), plain_rules(small, 1))


def test_offers_for_silent_customers(spark):
    store = cleaned(golden_store(spark))
    offers = {r[0]: r[2:] for r in rows_of_spark(campaigns.win_back_offers(store, dt.date(2020, 12, 31)))}
    # Customer 4 bought on 2020-10-01 and isn't silent; customer 5 never bought.
    assert set(offers) == {1, 2, 3}
    sold = duck_like_offers(store)
    assert offers == sold


def duck_like_offers(store):
    """The same offers, searching all albums for every customer."""
    invoices = {r.invoice_id: r.customer_id for r in store.invoice.collect()}
    tracks = {r.track_id: r for r in store.track.collect()}
    albums = {r.album_id: r for r in store.album.collect()}
    artists = {r.artist_id: r.name for r in store.artist.collect()}
    genres = {r.genre_id: r.name for r in store.genre.collect()}
    hits, likes, owned = Counter(), {}, {}
    for line in store.invoice_line.collect():
        customer, track = invoices[line.invoice_id], tracks[line.track_id]
        owned.setdefault(customer, set()).add(track.album_id)
        if track.album_id in albums and track.genre_id in genres:
            amount = line.unit_price * line.quantity
            hits[track.genre_id, track.album_id] += amount
            likes.setdefault(customer, Counter())[track.genre_id] += amount
    out = {}
    for customer in (1, 2, 3):
        genre = min(likes[customer], key=lambda g: (-likes[customer][g], g))
        left = [(-n, album) for (g, album), n in hits.items() if g == genre and album not in owned[customer]]
        album = albums[min(left)[1]] if left else None
        out[customer] = (genres[genre], *((album.album_id, album.title, artists.get(album.artist_id)) if album else (None,) * 3))
    return out


def test_offers_without_artist_or_album(spark):
    store = cleaned(golden_store(spark))
    nobody = replace(store, artist=store.artist.limit(0))
    assert all(r.artist_name is None for r in campaigns.win_back_offers(nobody, dt.date(2020, 12, 31)).collect())
    bare = replace(store, invoice_line=store.invoice_line.limit(0))
    rows = rows_of_spark(campaigns.win_back_offers(bare, dt.date(2020, 12, 31)))
    assert {r[0] for r in rows} == {1, 2, 3} and all(r[2:] == (None,) * 4 for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (campaigns.win_back_offers_job, campaigns.WIN_BACK_OFFERS_SQL),
        (baskets.next_genre_job, baskets.NEXT_GENRE_SQL),
    ],
)
def test_jobs_match_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(job(spark, path)), rows_of_duck(duck(path), sql))


def invoices(spark, months):
    """One invoice a month: rows of country, months from 2015-01 on, and total."""
    rows = [(i, 1, dt.datetime(2015 + m // 12, m % 12 + 1, 28), country, total) for i, (country, m, total) in enumerate(months)]
    ends = [(10**6, 1, dt.datetime(2015 + (last := max(m for _, m, _ in months)) // 12, last % 12 + 1, 1), None, None)]
    table = spark.createDataFrame(rows + ends, "invoice_id long, customer_id long, invoice_date timestamp_ntz, billing_country string, total double")
    return table.withColumn("invoice_date", F.last_day("invoice_date").cast("timestamp_ntz"))


def test_forecast_continues_growth_and_seasons(spark):
    value = lambda m: (100 + 2 * m) * (1.5 if m % 12 == 11 else 1.0)
    months = [("Peru" if m % 2 else " peru", m, value(m)) for m in range(60)] + [("Oman", 58, 10.0), ("Oman", 59, 10.0)]
    table = invoices(spark, months)
    rows = forecast.revenue_forecast(table).collect()
    own = {r.month: r.forecast for r in rows if r.billing_country and r.billing_country.strip().lower() == "peru"}
    assert sorted(own) == [dt.date(2020, m, 1) for m in range(1, 13)]
    for month, made in own.items():
        assert math.isclose(made, value(59 + month.month), rel_tol=0.12)
    new = [r for r in rows if r.billing_country == "Oman"]
    assert len(new) == 12 and all(r.months_known == 2 and 5 < r.forecast < 20 for r in new)
    assert forecast.revenue_forecast(table.limit(0)).isEmpty()
    one = forecast.revenue_forecast(invoices(spark, [("Peru", 3, 7.0)])).filter("billing_country = 'Peru'").collect()
    assert [r.forecast for r in one] == [7.0] * 12


def test_forecast_beats_the_year_before_on_a_hidden_year(spark, sf001):
    history = forecast.monthly_history(load_store(spark, sf001).invoice)
    off = forecast.backtest(history).agg(
        *(F.sum(F.abs(F.col(name) - F.col("revenue"))).alias(name) for name in ("forecast", "year_before"))
    ).first()
    print(off)
    assert off.forecast < 0.9 * off.year_before
