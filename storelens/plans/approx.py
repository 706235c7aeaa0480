"""Approximate analyses with stated error bounds.

Distinct buyers per month with HyperLogLog++ sketches, invoice-total quantiles
per country with Greenwald-Khanna summaries, and the tracks holding at least
one percent of all lines. All run as ordinary aggregations whose per-task
partial states (sketches, summaries, counts) are small and merge after the
shuffle, so their cost does not depend on how a key is distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import month_key
from storelens.sources import load_store

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000, well inside 0.01 * n.
QUANTILE_ACCURACY = 10000


def approx_monthly_buyers(invoice: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct customers with an invoice, per month 'yyyy-MM'."""
    return invoice.groupBy(month_key().alias("month_year")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")
    )


def approx_monthly_buyers_job(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct buyers per month."""
    return approx_monthly_buyers(load_store(spark, path).invoice)


def approx_invoice_total_quantiles(invoice: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per billing country: invoices, and approximate median and 90th percentile of totals."""
    rows = invoice.filter(F.col("billing_country").isNotNull() & F.col("total").isNotNull())
    quantiles = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9], accuracy)
    return (
        rows.groupBy("billing_country")
        .agg(F.count(F.lit(1)).alias("invoices"), quantiles.alias("_q"))
        .select("billing_country", "invoices", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_invoice_total_quantiles_job(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile of invoice totals per billing country."""
    return approx_invoice_total_quantiles(load_store(spark, path).invoice)


def heavy_tracks(invoice_line: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Tracks whose share of all line rows is at least `min_share`, with that share.

    Counts are exact (partial per task, merged per track), so the share is within
    any error bound; the total row count is a scalar subquery evaluated once, not
    a join.
    """
    total = invoice_line.agg(F.count(F.lit(1)).cast("double")).scalar()
    per_track = invoice_line.groupBy("track_id").agg(F.count(F.lit(1)).alias("_rows"))
    share = F.col("_rows") / total
    return per_track.select("track_id", share.alias("approx_share")).filter(
        F.col("approx_share") >= min_share
    )


def approx_top_tracks_job(spark: SparkSession, path: str) -> DataFrame:
    """Tracks on at least one percent of all invoice lines."""
    return heavy_tracks(load_store(spark, path).invoice_line)
