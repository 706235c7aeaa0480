"""Customer analyses: who buys, how often, how much, and what.

Per-customer metrics are aggregated from invoices (and lines) by customer_id
first and joined to the cleaned customer table afterwards, so the join runs at
customer grain. Cleaned customer ids are unique, which makes the two orders
give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import amount, full_name, line_amount, mean_2dp, percent_of, round_ratio
from storelens.operators.spread import lookup, spread
from storelens.plans.facts import check_measure, cleaned, invoice_line_summary, labelled_lines
from storelens.plans.sqltext import CLEANED_CUSTOMERS, money_mean
from storelens.sources import Store, load_store

# ---------------------------------------------------------------------------
# top_customers_per_country


def top_customers_per_country(store: Store, n: int = 5, name_sep: str = "") -> DataFrame:
    """Per billing country, customers whose invoice revenue dense-ranks in the top n.

    Revenue is summed per (customer, billing country as stored); ranking happens
    before the join with customers, so unknown customers drop out after ranking.
    A customer billed in two countries can appear twice. Ties can give more than
    n rows per country. The rank filter lets Spark keep only each task's top rows
    per country before the shuffle (WindowGroupLimit), so a country holding a
    large share of customers does not move all of them to one task.
    """
    per_pair = store.invoice.groupBy("customer_id", "billing_country").agg(
        F.sum("total").alias("total_revenue")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("billing_country").orderBy(F.desc_nulls_last("total_revenue"))
    )
    top = per_pair.withColumn("_rank", rank).filter(F.col("_rank") <= n)
    names = store.customer.select("customer_id", full_name(name_sep).alias("full_name"))
    return (
        top.join(names, "customer_id")
        .select(
            "full_name",
            F.col("billing_country").alias("country"),
            amount("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.asc_nulls_first("country"))
    )


def top_customers_per_country_job(spark: SparkSession, path: str) -> DataFrame:
    """Top-five customers by invoice revenue in each billing country."""
    return top_customers_per_country(cleaned(load_store(spark, path)))


# ---------------------------------------------------------------------------
# top_track_per_customer


def top_track_per_customer(store: Store, name_sep: str = " ", sold: DataFrame | None = None) -> DataFrame:
    """Each buying customer's single track with the highest line revenue.

    Revenue is summed per (customer, track); the best track per customer is
    picked with max(struct(revenue, -track_id)), so ties go to the smaller track_id.
    Lines are dealt out by customer once, which both steps use. `sold` are the store's
    `sold_lines`, if at hand.
    """
    rows = store.invoice_line.count()
    if sold is None:
        tracks = lookup(store.track.select("track_id"), store.track.count())
        lines = store.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity").join(tracks, "track_id", "left_semi")
        sold = spread(lines, rows, "invoice_id").join(store.invoice.select("invoice_id", "customer_id"), "invoice_id")
    per_pair = (
        spread(sold.select("customer_id", "track_id", line_amount().alias("revenue")), rows, "customer_id")
        .groupBy("customer_id", "track_id")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    best = per_pair.groupBy("customer_id").agg(
        F.max(F.struct(F.col("total_revenue"), (-F.col("track_id")).alias("neg_track"))).alias("_b")
    )
    best = best.select(
        "customer_id",
        F.col("_b.total_revenue").alias("total_revenue"),
        (-F.col("_b.neg_track")).alias("track_id"),
    )
    names = store.customer.select("customer_id", full_name(name_sep).alias("full_name"))
    tracks = store.track.select("track_id", F.col("name").alias("track_name"))
    return best.join(names, "customer_id").join(tracks, "track_id").select(
        "full_name", "track_name", amount("total_revenue").alias("total_revenue")
    )


def top_track_per_customer_job(spark: SparkSession, path: str) -> DataFrame:
    """Each buying customer's top track by line revenue."""
    return top_track_per_customer(cleaned(load_store(spark, path)))


# ---------------------------------------------------------------------------
# purchase_frequency / avg_order_value


def _invoice_totals(store: Store) -> DataFrame:
    """Per customer_id in invoice: invoices, non-NULL totals and their sum."""
    return store.invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("total").alias("totals"),
        F.sum("total").alias("spent"),
    )


def purchase_frequency(store: Store, name_sep: str = "") -> DataFrame:
    """Invoices per buying customer, most frequent first."""
    names = store.customer.select("customer_id", full_name(name_sep).alias("full_name"))
    return (
        _invoice_totals(store)
        .join(names, "customer_id")
        .select("customer_id", "full_name", F.col("invoices").alias("purchase_count"))
        .orderBy(F.desc("purchase_count"))
    )


def purchase_frequency_job(spark: SparkSession, path: str) -> DataFrame:
    """Number of invoices per buying customer."""
    return purchase_frequency(cleaned(load_store(spark, path)))


PURCHASE_FREQUENCY_SQL = f"""
WITH {CLEANED_CUSTOMERS}
SELECT c.customer_id, c.first_name || c.last_name AS full_name, count(*) AS purchase_count
FROM cleaned c JOIN invoice i ON c.customer_id = i.customer_id
GROUP BY c.customer_id, full_name
"""


def avg_order_value(store: Store, name_sep: str = "") -> DataFrame:
    """Mean invoice total per buying customer (exact, 2 dp), highest first."""
    names = store.customer.select("customer_id", full_name(name_sep).alias("full_name"))
    return (
        _invoice_totals(store)
        .join(names, "customer_id")
        .select(
            "customer_id",
            "full_name",
            mean_2dp(F.col("spent"), F.col("totals")).alias("avg_order_value"),
        )
        .orderBy(F.desc_nulls_last("avg_order_value"))
    )


def avg_order_value_job(spark: SparkSession, path: str) -> DataFrame:
    """Mean invoice total per buying customer."""
    return avg_order_value(cleaned(load_store(spark, path)))


AVG_ORDER_VALUE_SQL = f"""
WITH {CLEANED_CUSTOMERS}
SELECT c.customer_id, c.first_name || c.last_name AS full_name,
       {money_mean('sum(i.total)', 'count(i.total)')} AS avg_order_value
FROM cleaned c JOIN invoice i ON c.customer_id = i.customer_id
GROUP BY c.customer_id, full_name
"""

# ---------------------------------------------------------------------------
# multi_genre_customers


def multi_genre_customers(
    store: Store, min_genres: int = 3, name_sep: str = "", sold: DataFrame | None = None
) -> DataFrame:
    """Customers who bought tracks of at least `min_genres` distinct genre ids.

    `sold` are the store's `sold_lines`, if at hand.
    """
    known = store.genre.select("genre_id")
    if sold is None:
        genres = store.track.select("track_id", "genre_id").join(known, "genre_id")
        bought = labelled_lines(store, genres).join(store.invoice.select("invoice_id", "customer_id"), "invoice_id")
    else:
        bought = sold.join(known, "genre_id")
    per_customer = (
        spread(bought.select("customer_id", "genre_id"), store.invoice_line.count(), "customer_id")
        .groupBy("customer_id")
        .agg(F.count_distinct("genre_id").alias("genre_count"))
        .filter(F.col("genre_count") >= min_genres)
    )
    names = store.customer.select("customer_id", full_name(name_sep).alias("full_name"))
    return (
        per_customer.join(names, "customer_id")
        .select("customer_id", "full_name", "genre_count")
        .orderBy(F.desc("genre_count"))
    )


def multi_genre_customers_job(spark: SparkSession, path: str) -> DataFrame:
    """Customers with purchases in three or more genres."""
    return multi_genre_customers(cleaned(load_store(spark, path)))


MULTI_GENRE_CUSTOMERS_SQL = f"""
WITH {CLEANED_CUSTOMERS}
SELECT c.customer_id, c.first_name || c.last_name AS full_name,
       count(DISTINCT g.genre_id) AS genre_count
FROM invoice_line il
JOIN invoice i ON il.invoice_id = i.invoice_id
JOIN track t ON il.track_id = t.track_id
JOIN genre g ON t.genre_id = g.genre_id
JOIN cleaned c ON i.customer_id = c.customer_id
GROUP BY c.customer_id, full_name
HAVING count(DISTINCT g.genre_id) >= 3
"""

# ---------------------------------------------------------------------------
# cohort_behavior

NEW_SINCE = dt.date(2020, 10, 1)


def cohort_behavior(store: Store, new_since: dt.date = NEW_SINCE, measure: str = "header") -> DataFrame:
    """New versus long-term customers: mean frequency, units, spending and spend per purchase.

    A customer is 'New' when the calendar date of its first invoice (with lines or
    not) is on or after `new_since`. Per customer over its line rows: frequency is
    distinct invoices, basket size is total units, spending is the measure
    ("header": the invoice total once per line) and per-purchase spend is
    spending / frequency rounded to 2 dp. Customers without lines drop out. Lines
    are summarised per invoice first, so every later step runs at invoice or
    customer grain.
    """
    check_measure(measure)
    # One pass over invoice: every invoice gives the first date, and those with
    # lines (line_rows not NULL after the left join) give the line metrics.
    per_invoice = store.invoice.select("invoice_id", "customer_id", "invoice_date", "total").join(
        invoice_line_summary(store.invoice_line, store.invoice_line.count()), "invoice_id", "left"
    )
    spend = (
        F.col("total") * F.col("line_rows") if measure == "header" else F.col("line_revenue")
    )
    per_customer = (
        per_invoice.groupBy("customer_id")
        .agg(
            F.to_date(F.min("invoice_date")).alias("first_day"),
            F.count("line_rows").alias("frequency"),
            F.sum("units").alias("items"),
            F.sum(spend).alias("spending"),
        )
        .filter(F.col("frequency") > 0)
    )
    typed = per_customer.join(store.customer.select("customer_id"), "customer_id").select(
        F.when(F.col("first_day") >= F.lit(new_since), "New").otherwise("Long_Term").alias("customer_type"),
        "frequency",
        "items",
        "spending",
        round_ratio(F.col("spending"), F.col("frequency")).alias("per_purchase"),
    )
    return typed.groupBy("customer_type").agg(
        mean_2dp(F.sum("frequency"), F.count("frequency"), 0).alias("avg_frequency"),
        mean_2dp(F.sum("items"), F.count("items"), 0).alias("avg_basket_size"),
        mean_2dp(F.sum("spending"), F.count("spending")).alias("avg_total_spending"),
        mean_2dp(F.sum("per_purchase"), F.count("per_purchase")).alias("avg_spend_per_purchase"),
    )


def cohort_behavior_header(spark: SparkSession, path: str) -> DataFrame:
    """Cohort comparison with header-total spending."""
    return cohort_behavior(cleaned(load_store(spark, path)), measure="header")


def cohort_behavior_line(spark: SparkSession, path: str) -> DataFrame:
    """Cohort comparison with line-revenue spending."""
    return cohort_behavior(cleaned(load_store(spark, path)), measure="line")


# ---------------------------------------------------------------------------
# customer_revenue_summary / top_customers_by_revenue


def customer_revenue_summary(store: Store) -> DataFrame:
    """One row per customer_id in invoice (known customer or not).

    Invoice count, first and last invoice time, invoice revenue (NULL totals
    skipped), and line revenue and units over the lines of its invoices (0 if it
    has none). Lines are summarised per invoice and joined on the invoice key,
    then everything is summed per customer.
    """
    per_invoice = store.invoice.select("invoice_id", "customer_id", "invoice_date", "total").join(
        invoice_line_summary(store.invoice_line, store.invoice_line.count()), "invoice_id", "left"
    )
    return per_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min("invoice_date").alias("first_invoice_at"),
        F.max("invoice_date").alias("last_invoice_at"),
        amount(F.sum("total")).alias("invoice_revenue"),
        amount(F.coalesce(F.sum("line_revenue"), F.lit(0))).alias("line_revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def customer_revenue_summary_job(spark: SparkSession, path: str) -> DataFrame:
    """Per invoiced customer id: invoices, dates, invoice and line revenue, units."""
    return customer_revenue_summary(load_store(spark, path))


CUSTOMER_REVENUE_SUMMARY_SQL = """
WITH li AS (SELECT invoice_id, sum(unit_price * quantity) AS amt, sum(quantity) AS units
            FROM invoice_line GROUP BY invoice_id)
SELECT i.customer_id, count(*) AS invoices, min(i.invoice_date) AS first_invoice_at,
       max(i.invoice_date) AS last_invoice_at,
       CAST(sum(i.total) AS DECIMAL(38,2)) AS invoice_revenue,
       CAST(coalesce(sum(li.amt), 0) AS DECIMAL(38,2)) AS line_revenue,
       CAST(coalesce(sum(li.units), 0) AS BIGINT) AS units
FROM invoice i LEFT JOIN li ON i.invoice_id = li.invoice_id
GROUP BY i.customer_id
"""


def top_customers_by_revenue(store: Store, n: int = 10, name_sep: str = "") -> DataFrame:
    """The n customers with the highest invoice revenue; ties by customer_id."""
    people = store.customer.select(
        "customer_id", full_name(name_sep).alias("full_name"), "country"
    )
    return (
        _invoice_totals(store)
        .join(people, "customer_id")
        .select("customer_id", "full_name", "country", amount("spent").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), "customer_id")
        .limit(n)
    )


def top_customers_by_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    """Ten customers with the highest invoice revenue."""
    return top_customers_by_revenue(cleaned(load_store(spark, path)))


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {CLEANED_CUSTOMERS}
SELECT c.customer_id, c.first_name || c.last_name AS full_name, c.country,
       CAST(sum(i.total) AS DECIMAL(38,2)) AS total_revenue
FROM cleaned c JOIN invoice i ON c.customer_id = i.customer_id
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC NULLS LAST, c.customer_id
LIMIT 10
"""

# ---------------------------------------------------------------------------
# customer_spend_deciles


def customer_spend_deciles(invoice: DataFrame, groups: int = 10) -> DataFrame:
    """The revenue that each tenth of the customers brings, highest spenders first.

    Customers are ordered by spend, then id, and cut into groups whose sizes differ by
    at most one, larger ones first. Their places come from a sort over many tasks: each
    range of the order is numbered on its own, after the sizes of the ranges before it.
    """
    spends = invoice.groupBy("customer_id").agg(amount(F.coalesce(F.sum("total"), F.lit(0))).alias("spend"))
    order = [F.desc("spend"), F.asc("customer_id")]
    # Kept, since a range that is computed again might be cut elsewhere.
    ranges = spends.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    sizes = sizes.select("range", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    placed = ranges.join(sizes, "range").withColumn("place", place)
    small, larger = F.floor(F.col("all") / groups), F.col("all") % groups
    in_larger = larger * (small + 1)
    decile = F.when(F.col("place") < in_larger, F.floor(F.col("place") / (small + 1))).otherwise(
        larger + F.floor((F.col("place") - in_larger) / F.greatest(small, F.lit(1)))
    )
    tenths = placed.groupBy((decile + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        amount(F.sum("spend")).alias("revenue"),
        F.min("spend").alias("min_spend"),
        F.max("spend").alias("max_spend"),
    )
    percent = percent_of(F.col("revenue"), F.col("total"), 2, 2).alias("revenue_percent")
    return (
        tenths.withColumn("total", F.sum("revenue").over(Window.partitionBy()))
        .select("decile", "customer_count", "revenue", percent, "min_spend", "max_spend")
        .orderBy("decile")
    )


def customer_spend_deciles_job(spark: SparkSession, path: str) -> DataFrame:
    """Revenue by tenth of the customers."""
    return customer_spend_deciles(load_store(spark, path).invoice)
