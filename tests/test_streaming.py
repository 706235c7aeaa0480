"""Streaming jobs: a feed arriving in parts, a restart between parts, and a rerun."""

from __future__ import annotations

import os
import tempfile

import pytest
from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F
from storelens.sources import load_store
from storelens.sources.store import INVOICE_LINE_SCHEMA
from storelens.streaming import jobs, silences


def _split_feed(df, folder, parts, key):
    """Write `df` as `parts` files arrival by arrival, in order of `key`, under `folder`."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    locations = []
    for i in range(parts):
        chunk = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        location = os.path.join(folder, f"stage-{i}")
        chunk.coalesce(1).write.parquet(location)
        locations.append(location)
    return locations


def _arrive(location, feed_dir, i):
    name = [f for f in os.listdir(location) if f.endswith(".parquet")][0]
    os.link(os.path.join(location, name), os.path.join(feed_dir, f"part-{i:03d}.parquet"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_customer_last_purchase_ignores_arrival_order(spark, sf001, scratch):
    store = load_store(spark, sf001)
    # Later invoices arrive first: the last part by id is fed before the others.
    stages = _split_feed(store.invoice, os.path.join(scratch, "stages"), 2, "invoice_id")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out = os.path.join(scratch, "out")
    _arrive(stages[1], feed, 0)
    jobs.run_customer_last_purchase(spark, feed, out)
    _arrive(stages[0], feed, 1)
    got = rows_of_spark(jobs.run_customer_last_purchase(spark, feed, out))
    want = rows_of_duck(duck(sf001), jobs.STREAM_CUSTOMER_LAST_PURCHASE_SQL)
    assert_same_rows(got, want)


def test_silences_are_written_once_across_restarts(spark, sf001, scratch):
    # A third of the invoices arrive up to 90 days late.
    late = F.when(F.col("invoice_id") % 3 == 0, F.col("invoice_id") % 91).otherwise(0)
    arrival = F.unix_date(F.date_add(F.to_date("invoice_date"), late.cast("int")))
    invoices = load_store(spark, sf001).invoice.withColumn("arrival", arrival)
    stages = _split_feed(invoices, os.path.join(scratch, "stages"), 6, "arrival")
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(feed)
    for i, stage in enumerate(stages):
        _arrive(stage, feed, i)
        if i % 2:
            found = silences.run_silent_customers(spark, feed, out, files_per_batch=1)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(sf001), silences.STREAM_SILENT_CUSTOMERS_SQL))


def test_dedup_keeps_no_ids_in_memory_and_finds_copies_of_earlier_batches(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    lines = spark.range(20).selectExpr("id", "id % 3", "id % 5", "CAST(0.99 AS DECIMAL(18,2))", "1").toDF(*INVOICE_LINE_SCHEMA.fieldNames())
    lines.filter("invoice_line_id < 12").write.parquet(feed)
    jobs.run_invoice_line_dedup(spark, feed, out)
    lines.filter("invoice_line_id >= 8").unionAll(lines).write.mode("append").parquet(feed)
    got = jobs.run_invoice_line_dedup(spark, feed, out, files_per_batch=1)
    assert_same_rows(rows_of_spark(got), rows_of_spark(lines))
    assert not os.path.exists(os.path.join(out, "checkpoint", "state"))
