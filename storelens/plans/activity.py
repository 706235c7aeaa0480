"""Active buyers over sliding windows, from stored summaries of single days.

Each day's distinct customers are kept as a sketch of at most a few kilobytes. Sketches
merge without reading invoices again, so a new day costs one day's invoices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from storelens.sources import load_store, new_output_folder

# 2^14 registers: a standard error of about 0.8%.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "day DATE, buyers BINARY, summarized_at TIMESTAMP"


def summarize_days(invoice: DataFrame, table: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Add one summary for each day with invoices, from `first` to `last` (both included).

    The limits reach the scan as filters on invoice_date. A day may be summarized again,
    for example after late invoices: readers take its newest summary.
    """
    if first is not None:
        invoice = invoice.filter(F.col("invoice_date") >= F.lit(first).cast("timestamp_ntz"))
    if last is not None:
        invoice = invoice.filter(F.col("invoice_date") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
    days = invoice.filter(F.col("invoice_date").isNotNull()).groupBy(F.to_date("invoice_date").alias("day"))
    summaries = days.agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    summaries.withColumn("summarized_at", F.current_timestamp()).write.mode("append").parquet(table)


def _union(window: WindowSpec) -> Column:
    """The union of a window's sketches; NULL if it has none, as Spark's empty sketch has another size."""
    return F.when(F.count("buyers").over(window) > 0, F.hll_union_agg("buyers").over(window))


def active_buyers(spark: SparkSession, table: str, window: int = 90) -> DataFrame:
    """For every day from the first summary to the last, customers who bought in the `window` days up to it.

    Days are cut into blocks as long as the window. Every window is then the end of one
    block and the start of the next, and running unions from both sides of each block give
    all of these: two unions a day, whatever the window's length.
    """
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(table)
    stored = summaries.groupBy("day").agg(F.max_by("buyers", "summarized_at").alias("buyers"))
    span = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter(F.col("first").isNotNull())
    calendar = span.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    block = F.floor(F.datediff("day", "first") / window)
    days = calendar.select("day", block.alias("block")).join(stored, "day", "left")
    so_far = Window.partitionBy("block").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy("block").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    starts = days.select("day", _union(so_far).alias("start"))
    # The end of a block that begins on a day belongs to the window that closes window - 1 days later.
    ends = days.select(F.date_add("day", window - 1).alias("day"), _union(from_here).alias("end"))
    both = F.coalesce(F.hll_union("start", "end"), "start", "end")
    return starts.join(ends, "day", "left").select(
        "day", F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("double").alias("approx_buyers")
    )


def active_buyers_90_days_job(spark: SparkSession, path: str) -> DataFrame:
    """Summarize every day of a store folder and report the buyers of the last 90 days for each."""
    table = f"{new_output_folder(spark, 'active_buyers')}/days"
    summarize_days(load_store(spark, path).invoice, table)
    return active_buyers(spark, table)
