"""Streaming jobs over the invoice and invoice-line feeds.

Each job reads a table folder as a file stream (new files are new arrivals),
keeps its progress in a checkpoint folder and its result in a written table,
both under one output folder. Running a job again with the same output folder
resumes where it stopped: processed files are not read again and a batch that
was cut short is replayed into the same place.

`run_*` functions take the feed location and the output folder and return the
current result read back from the written table. The `*_job` functions of
(spark, path) run a job over a store folder into a fresh folder under the
shared folder, until everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import amount, line_amount, month_key
from storelens.operators.spread import lookup, spread
from storelens.plans.facts import track_labels
from storelens.sources import load_store, new_output_folder, table_path
from storelens.sources.store import INVOICE_LINE_SCHEMA, INVOICE_SCHEMA
from storelens.streaming.sinks import batch_writer, latest_rows, read_batches


def table_feed(path: str, name: str) -> str:
    """The stream location of one store table, whether stored as one file or a folder.

    A file stream needs a folder or a glob; the one-character class in the last
    letter turns the exact table path into a glob that matches only that path.
    """
    exact = table_path(path, name)
    return f"{exact[:-1]}[{exact[-1]}]"


def feed_of(spark: SparkSession, location: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """A stream of the files at `location`, at most `files_per_batch` of them at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def run_to_end(query) -> None:
    """Wait until a query has read everything available; raise what made it fail."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# monthly sales

MONTHLY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("month_year", T.StringType()),
        T.StructField("total_revenue", T.DecimalType(38, 2)),
        T.StructField("number_of_invoice", T.LongType()),
    ]
)


def run_monthly_sales(
    spark: SparkSession, invoices: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Monthly invoice revenue and counts, maintained from the invoice feed.

    A row counts in the month of its invoice_date however late it arrives. The
    state is one row per month, so no watermark is needed to bound it and no
    late row is ever dropped. In update mode each batch writes the months it
    changed; the table's current value is the latest row per month.
    """
    feed = feed_of(spark, invoices, INVOICE_SCHEMA, files_per_batch)
    monthly = feed.groupBy(month_key().alias("month_year")).agg(
        amount(F.sum("total")).alias("total_revenue"),
        F.count(F.lit(1)).alias("number_of_invoice"),
    )
    query = (
        monthly.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out_dir}/table"))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return latest_rows(spark, f"{out_dir}/table", MONTHLY_SALES_SCHEMA, ["month_year"])


def stream_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    """Monthly sales maintained from the store's invoice feed."""
    return run_monthly_sales(spark, table_feed(path, "invoice"), new_output_folder(spark, "stream_monthly_sales"))


# ---------------------------------------------------------------------------
# customer last purchase

LAST_PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("last_invoice_at", T.TimestampNTZType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("last_total", T.DecimalType(18, 2)),
    ]
)


def run_customer_last_purchase(
    spark: SparkSession, invoices: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Each customer's latest invoice time, its total, and invoice count, kept current.

    The latest invoice is max(struct(invoice_date, invoice_id, total)), so arrival
    order does not matter and same-time invoices go to the larger id. State is
    one row per customer.
    """
    feed = feed_of(spark, invoices, INVOICE_SCHEMA, files_per_batch)
    latest = F.max(F.struct("invoice_date", "invoice_id", "total")).alias("_last")
    per_customer = (
        feed.groupBy("customer_id")
        .agg(latest, F.count(F.lit(1)).alias("invoices"))
        .select(
            "customer_id",
            F.col("_last.invoice_date").alias("last_invoice_at"),
            "invoices",
            F.col("_last.total").alias("last_total"),
        )
    )
    query = (
        per_customer.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{out_dir}/table"))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return latest_rows(spark, f"{out_dir}/table", LAST_PURCHASE_SCHEMA, ["customer_id"])


def stream_customer_last_purchase(spark: SparkSession, path: str) -> DataFrame:
    """Per-customer latest purchase maintained from the store's invoice feed."""
    return run_customer_last_purchase(
        spark, table_feed(path, "invoice"), new_output_folder(spark, "stream_customer_last_purchase")
    )


# ---------------------------------------------------------------------------
# genre sales by country

GENRE_SALES_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("billing_country", T.StringType()),
        T.StructField("genre_name", T.StringType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("line_revenue", T.DecimalType(38, 2)),
        T.StructField("units", T.LongType()),
    ]
)


def genre_sales_from_partials(partials: DataFrame) -> DataFrame:
    """Roll (country, genre, invoice) partial sums up to (country, genre) sales.

    An invoice whose lines arrived in several batches appears in several partial
    rows; summing per (country, genre, invoice) first makes the invoice count a
    plain count of distinct invoices.
    """
    per_invoice = spread(partials, partials.count(), "invoice_id").groupBy("billing_country", "genre_name", "invoice_id").agg(
        F.sum("line_revenue").alias("line_revenue"), F.sum("units").alias("units")
    )
    return per_invoice.groupBy("billing_country", "genre_name").agg(
        amount(F.sum("line_revenue")).alias("line_revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("invoices"),
    )


def run_genre_sales_by_country(
    spark: SparkSession, store_path: str, lines: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Line revenue, units and distinct invoices per (billing country, genre), from the line feed.

    Each batch of lines is joined (inner) with the store's invoice, track and genre
    tables and summed per (country, genre, invoice), in tasks whose number follows the
    batch's size; its partial sums are written under its batch id. Lines whose invoice
    or track is unknown drop out. No streaming state is kept: the written partials are the
    memory, and the result is their roll-up.
    """
    feed = feed_of(spark, lines, INVOICE_LINE_SCHEMA, files_per_batch)
    write = batch_writer(f"{out_dir}/partials")

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        store = load_store(batch.sparkSession, store_path)
        genres = track_labels(store, album=False).select("track_id", "genre_name")
        labelled = batch.join(lookup(genres, store.track.count()), "track_id").select(
            "invoice_id", "genre_name", "unit_price", "quantity"
        )
        sold = spread(labelled, batch.count(), "invoice_id").join(
            store.invoice.select("invoice_id", "billing_country"), "invoice_id"
        )
        partials = sold.groupBy("billing_country", "genre_name", "invoice_id").agg(
            amount(F.sum(line_amount())).alias("line_revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
        write(partials, batch_id)

    query = (
        feed.writeStream.foreachBatch(write_partials)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return genre_sales_from_partials(read_batches(spark, f"{out_dir}/partials", GENRE_SALES_PARTIAL_SCHEMA))


def stream_genre_sales_by_country(spark: SparkSession, path: str) -> DataFrame:
    """Country x genre line sales maintained from the store's invoice-line feed."""
    return run_genre_sales_by_country(
        spark, path, table_feed(path, "invoice_line"), new_output_folder(spark, "stream_genre_sales_by_country")
    )


# ---------------------------------------------------------------------------
# invoice line de-duplication

def run_invoice_line_dedup(
    spark: SparkSession, lines: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each invoice line once, by invoice_line_id, to a Parquet table.

    The table itself is the memory of what has arrived: a batch drops its own copies and
    the lines that earlier batches wrote. So no ids are kept in the executors' memory,
    and a copy is found however late it comes. Each batch has its own folder, which a
    replay after a failure replaces, so a restart neither loses a line nor writes one twice.
    """
    feed = feed_of(spark, lines, INVOICE_LINE_SCHEMA, files_per_batch)
    table = f"{out_dir}/table"
    write = batch_writer(table)

    def write_new_lines(batch: DataFrame, batch_id: int) -> None:
        new = spread(batch, batch.count(), "invoice_line_id").dropDuplicates(["invoice_line_id"])
        if batch_id > 0:
            written = read_batches(batch.sparkSession, table, INVOICE_LINE_SCHEMA).filter(F.col("batch_id") < batch_id)
            # Narrowed to this batch's ids first, so a small batch doesn't shuffle the whole table.
            resent = written.select("invoice_line_id").join(batch.select("invoice_line_id"), "invoice_line_id", "left_semi")
            new = new.join(resent, "invoice_line_id", "left_anti").select(*INVOICE_LINE_SCHEMA.fieldNames())
        write(new, batch_id)

    query = (
        feed.writeStream.foreachBatch(write_new_lines)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_batches(spark, table, INVOICE_LINE_SCHEMA).select(*INVOICE_LINE_SCHEMA.fieldNames())


def stream_invoice_line_dedup(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines ingested once per id from the store's invoice-line feed."""
    return run_invoice_line_dedup(
        spark, table_feed(path, "invoice_line"), new_output_folder(spark, "stream_invoice_line_dedup")
    )


# Final content of each streamed table once the whole feed is read, over the raw tables.
STREAM_MONTHLY_SALES_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS month_year,
       CAST(sum(total) AS DECIMAL(38,2)) AS total_revenue, count(*) AS number_of_invoice
FROM invoice GROUP BY 1
"""

STREAM_CUSTOMER_LAST_PURCHASE_SQL = """
SELECT customer_id, invoice_date AS last_invoice_at, invoices, total AS last_total
FROM (SELECT customer_id, invoice_date, total, count(*) OVER (PARTITION BY customer_id) AS invoices,
             row_number() OVER (PARTITION BY customer_id
                                ORDER BY invoice_date DESC, invoice_id DESC) AS rn
      FROM invoice)
WHERE rn = 1
"""

STREAM_GENRE_SALES_BY_COUNTRY_SQL = """
SELECT i.billing_country, g.name AS genre_name,
       CAST(sum(il.unit_price * il.quantity) AS DECIMAL(38,2)) AS line_revenue,
       CAST(sum(il.quantity) AS BIGINT) AS units, count(DISTINCT il.invoice_id) AS invoices
FROM invoice_line il
JOIN invoice i ON il.invoice_id = i.invoice_id
JOIN track t ON il.track_id = t.track_id
JOIN genre g ON t.genre_id = g.genre_id
GROUP BY 1, 2
"""

STREAM_INVOICE_LINE_DEDUP_SQL = """
SELECT invoice_line_id, invoice_id, track_id, unit_price, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_line_id) AS rn FROM invoice_line)
WHERE rn = 1
"""
