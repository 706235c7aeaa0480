"""Customers who fall silent, reported from the invoice feed once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources import new_output_folder
from storelens.sources.store import INVOICE_SCHEMA
from storelens.streaming.jobs import feed_of, run_to_end, table_feed

SILENCE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_invoice_at", T.TimestampNTZType()),
        T.StructField("last_invoice_at", T.TimestampNTZType()),
        T.StructField("invoices", T.LongType()),
    ]
)


def run_silent_customers(
    spark: SparkSession,
    invoices: str,
    out_dir: str,
    months: int = 3,
    late_days: int = 90,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write a row for every run of purchases that `months` calendar months of silence ended.

    A session holds a customer's invoices for as long as each comes at most `months` after
    the one before, by calendar date. It is written when the feed is more than `late_days`
    past the end of the silence. Until then a late invoice can still extend it or join two
    sessions, so rows up to `late_days` late are never lost. State holds open sessions
    only. The file sink commits each batch's files in its log, so a restart neither loses
    a silence nor writes one twice.
    """
    # Dates become midnights in UTC and silences hours, so clock changes don't shift a border.
    # Sessions that touch are joined, so a session ends at noon of the last day that still counts.
    date = F.to_date("invoice_date")
    silence = F.datediff(F.add_months(date, months), date) * 24 + 12
    feed = feed_of(spark, invoices, INVOICE_SCHEMA, files_per_batch).select(
        "customer_id",
        "invoice_date",
        F.timestamp_seconds(F.unix_date(date) * 86400).alias("day"),
        F.concat(silence.cast("string"), F.lit(" hours")).alias("silence"),
    )
    sessions = (
        feed.withWatermark("day", f"{late_days * 24} hours")
        .groupBy("customer_id", F.session_window("day", F.col("silence")))
        .agg(
            F.min("invoice_date").alias("first_invoice_at"),
            F.max("invoice_date").alias("last_invoice_at"),
            F.count(F.lit(1)).alias("invoices"),
        )
        .drop("session_window")
    )
    query = (
        sessions.writeStream.format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(SILENCE_SCHEMA).parquet(f"{out_dir}/table")


def stream_silent_customers(spark: SparkSession, path: str) -> DataFrame:
    """Silences of over three months found in the store's invoice feed."""
    return run_silent_customers(spark, table_feed(path, "invoice"), new_output_folder(spark, "stream_silent_customers"))


STREAM_SILENT_CUSTOMERS_SQL = """
WITH gaps AS (SELECT *, lag(invoice_date) OVER w AS before FROM invoice WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)),
runs AS (SELECT *, count(*) FILTER (CAST(invoice_date AS DATE) > CAST(before AS DATE) + INTERVAL 3 MONTH)
                   OVER (PARTITION BY customer_id ORDER BY invoice_date) AS run FROM gaps)
SELECT customer_id, min(invoice_date) AS first_invoice_at, max(invoice_date) AS last_invoice_at, count(*) AS invoices
FROM runs GROUP BY customer_id, run
HAVING CAST(max(invoice_date) AS DATE) + INTERVAL 3 MONTH + INTERVAL 90 DAY
       < (SELECT CAST(max(invoice_date) AS DATE) FROM invoice)
"""
