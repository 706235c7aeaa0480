"""Loading with declared schemas, counting, snapshots and the cleaning job."""

from __future__ import annotations

import dataclasses
import os
import tempfile

import pytest
from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark

from storelens.plans.cleaning import CLEAN_CUSTOMERS_SQL, clean_customers
from storelens.plans.integrity import ingest_invoice_lines
from storelens.sources import SchemaMismatch, load_store, read_table, store_row_counts
from storelens.sources.store import GENRE_SCHEMA, TABLES


def test_row_counts(spark, sf001):
    got = dict(rows_of_spark(store_row_counts(load_store(spark, sf001))))
    con = duck(sf001)
    for attr, (name, _) in TABLES.items():
        assert got[name] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
    assert len(got) == 7


def test_missing_table_and_wrong_type_fail(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception):
        read_table(spark, folder, "genre", GENRE_SCHEMA)
    # A genre table whose id is stored as text.
    spark.createDataFrame([("1", "Rock")], "genre_id string, name string").write.parquet(
        os.path.join(folder, "genre.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "genre", GENRE_SCHEMA)


def test_clean_customers_writes_and_reruns(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = load_store(spark, odd_dir).customer
    first = clean_customers(raw, os.path.join(out, "a"))
    want = rows_of_duck(duck(odd_dir), CLEAN_CUSTOMERS_SQL)
    assert_same_rows(rows_of_spark(first), want)
    assert os.path.isdir(os.path.join(out, "a", "null_profile"))
    assert os.path.isdir(os.path.join(out, "a", "duplicate_keys"))
    again = clean_customers(first, os.path.join(out, "b"))
    assert_same_rows(rows_of_spark(again), want)
    assert raw.count() == duck(odd_dir).execute("SELECT count(*) FROM store_customer").fetchone()[0]


def test_ingest_quarantines_invalid_lines(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = load_store(spark, odd_dir)
    # Made-up bad lines: unknown invoice, unknown track, zero quantity, negative price.
    bad = spark.createDataFrame(
        [(-1, -5, 1, 1.0, 1), (-2, 1, -7, 1.0, 1), (-3, 1, 1, 1.0, 0), (-4, 1, 1, -1.0, 1)],
        "invoice_line_id long, invoice_id long, track_id long, unit_price double, quantity int",
    ).selectExpr(
        "invoice_line_id", "invoice_id", "track_id", "cast(unit_price as decimal(18,2)) unit_price", "quantity"
    )
    lines = store.invoice_line.unionByName(bad)
    accepted = ingest_invoice_lines(dataclasses.replace(store, invoice_line=lines), out)
    assert accepted.filter("invoice_line_id < 0").count() == 0
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).filter("invoice_line_id < 0")
    rules = dict(rows_of_spark(quarantine.select("invoice_line_id", "failed_rules")))
    assert rules[-1] == "unknown_invoice"
    assert rules[-2] == "unknown_track"
    assert rules[-3] == "quantity_below_1"
    assert rules[-4] == "negative_unit_price"
