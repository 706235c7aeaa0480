"""A twelve-line store whose every analysis result was worked out by hand.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import SparkSession

from storelens.sources import Store
from storelens.sources.store import TABLES


def _d(x: str) -> Decimal:
    return Decimal(x)


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


PEOPLE = [
    (1, "Ann", "Lee", "USA", "CA", "Fresno"),
    (2, "Bo", "Kim", "USA", "NY", "Albany"),
    (3, "Cy", "Roy", "Canada", "ON", "Ottawa"),
    (4, "Di", "Fox", "France", None, "Lyon"),
    (5, "Ed", "Poe", "France", None, "Lyon"),
]
REPRESENTATIVES = {1: 3, 2: 3, 3: 4}
INVOICES = [
    (1, 1, "2020-01-10", "4.00"),
    (2, 1, "2020-03-11", "2.00"),
    (3, 2, "2020-01-20", "2.50"),
    (4, 2, "2020-05-01", "1.00"),
    (5, 2, "2020-06-30", "1.00"),
    (6, 3, "2020-01-15", "3.00"),
    (7, 3, "2020-02-14", "1.00"),
    (8, 4, "2020-10-01", "3.00"),
]
LINES = [
    (1, 1, "1.00", 1),
    (1, 3, "2.00", 1),
    (1, 4, "1.00", 1),
    (2, 2, "1.00", 2),
    (3, 3, "2.00", 1),
    (3, 5, "0.50", 1),
    (4, 1, "1.00", 1),
    (5, 6, "1.00", 1),
    (6, 1, "1.00", 1),
    (6, 3, "2.00", 1),
    (7, 5, "0.50", 2),
    (8, 4, "1.00", 3),
]


def golden_store(spark: SparkSession) -> Store:
    def frame(attr, rows):
        return spark.createDataFrame(rows, TABLES[attr][1])

    where = {p[0]: p for p in PEOPLE}
    customers = [
        (cid, first, last, None, None, city, state, country, None, None, None, None, REPRESENTATIVES.get(cid))
        for cid, first, last, country, state, city in PEOPLE
    ]
    invoices = [
        (iid, cid, _ts(day), None, where[cid][5], where[cid][4], where[cid][3], None, _d(total))
        for iid, cid, day, total in INVOICES
    ]
    lines = [(n, iid, tid, _d(price), qty) for n, (iid, tid, price, qty) in enumerate(LINES, 1)]
    tracks = [
        (1, "Intro", 1, 1, 1),
        (2, "Intro", 1, 1, 1),
        (3, "Blue", 2, 1, 2),
        (4, "Glow", 3, 2, 3),
        (5, "Reed", 4, 1, 4),
        (6, "Loose", None, 1, 1),
    ]
    return Store(
        genre=frame("genre", [(1, "Rock"), (2, "Jazz"), (3, "Pop"), (4, "Folk")]),
        artist=frame("artist", [(1, "Ash"), (2, "Birch"), (3, "Cedar")]),
        album=frame("album", [(1, "Dawn", 1), (2, "Hits", 2), (3, "Hits", 3), (4, "Zenith", 3)]),
        track=frame(
            "track",
            [(t, name, album, media, genre, None, 1000, 100, _d("1.00")) for t, name, album, media, genre in tracks],
        ),
        customer=frame("customer", customers),
        invoice=frame("invoice", invoices),
        invoice_line=frame("invoice_line", lines),
    )


def untidy_store(spark: SparkSession) -> Store:
    """The same store with what real feeds bring.

    A line that was sent twice; two equal rows of a line without its invoice; an
    invoice of an unknown customer with no total, no lines and its country in small
    letters; and an invoice without lines.
    """
    store = golden_store(spark)
    lines = [(12, 8, 4, _d("1.00"), 3), *[(13, 77, 1, _d("1.00"), 1)] * 2]
    invoices = [
        (9, 9, _ts("2020-10-05"), None, None, None, "usa", None, None),
        (10, 4, _ts("2020-11-02"), None, "Lyon", None, "France", None, _d("1.50")),
    ]
    return replace(
        store,
        invoice=store.invoice.unionByName(spark.createDataFrame(invoices, TABLES["invoice"][1])),
        invoice_line=store.invoice_line.unionByName(spark.createDataFrame(lines, TABLES["invoice_line"][1])),
    )
