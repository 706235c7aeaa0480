"""The whole analysis run: clean customers once, run every analysis, write each result.

One consistent read of the seven tables feeds everything. The cleaned customer
table is written (and read back) before any analysis runs, so every analysis
sees the same cleaned rows, and each analysis result becomes its own Parquet
table. A rerun replaces the whole set of results at once (see
`storelens.sources.runs`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import affinity, catalog, customers, retention, sales
from storelens.plans.cleaning import clean_customers
from storelens.plans.facts import sold_lines
from storelens.sources import Store, load_store
from storelens.sources.runs import finish_run, new_run, output_of_store, read_newest

REPORT_INACTIVE_AS_OF = dt.date(2021, 1, 1)


def report_analyses(store: Store, sold: DataFrame, market: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Analysis name -> builder over a store whose customers are already cleaned.

    `sold` are the store's `sold_lines` and `market` the `track_sales` over them.
    """
    return {
        "top_tracks_in_market": lambda: catalog.top_tracks(store, sales=market),
        "customers_by_country": lambda: sales.customers_by_country(store.customer),
        "customers_by_location": lambda: sales.customers_by_location(store.customer),
        "revenue_by_billing_location": lambda: sales.revenue_by_location(store.invoice),
        "top_customers_per_country": lambda: customers.top_customers_per_country(store),
        "top_track_per_customer": lambda: customers.top_track_per_customer(store, sold=sold),
        "purchase_frequency": lambda: customers.purchase_frequency(store),
        "avg_order_value": lambda: customers.avg_order_value(store),
        "orders_by_country": lambda: sales.orders_by_country(store.invoice),
        "monthly_churn": lambda: retention.monthly_churn(store.invoice),
        "genre_market_share": lambda: catalog.genre_market_share(store, sales=market),
        "multi_genre_customers": lambda: customers.multi_genre_customers(store, sold=sold),
        "genre_ranking_in_market": lambda: catalog.genre_ranking(store, sales=market),
        "inactive_customers": lambda: retention.inactive_customers(store, as_of=REPORT_INACTIVE_AS_OF),
        "album_recommendations": lambda: catalog.album_recommendations(store, sales=market),
        "top_genre_abroad": lambda: catalog.top_genre_abroad(store, sold=sold),
        "cohort_behavior": lambda: customers.cohort_behavior(store),
        "genre_affinity": lambda: affinity.genre_affinity(store, sold=sold),
        "artist_affinity": lambda: affinity.artist_affinity(store, sold=sold),
        "album_affinity": lambda: affinity.album_affinity(store, sold=sold),
        "regional_behavior": lambda: sales.regional_behavior(store),
        "churn_by_country": lambda: retention.churn_by_country(store),
        "risk_profile": lambda: retention.risk_profile(store),
        "lifetime_value": lambda: retention.lifetime_value(store),
        "country_spend_profile": lambda: sales.country_spend_profile(store),
        "monthly_sales_trend": lambda: sales.monthly_sales_trend(store.invoice),
    }


def report_table(spark: SparkSession, out_dir: str, analysis: str) -> DataFrame:
    """One analysis result of the newest complete run under `out_dir`."""
    return read_newest(spark, out_dir, f"results/{analysis}")


def store_report(spark: SparkSession, store: Store, out_dir: str) -> DataFrame:
    """Clean, run every analysis, write each result; returns (analysis, row_count).

    Lines are joined to their invoices and tracks once and kept on the executors' disks
    until all analyses are written. The row counts are read from the written tables, so
    they describe exactly what was stored.
    """
    run = new_run(out_dir)
    store = store.with_customer(clean_customers(store.customer, f"{run}/cleaning"))
    sold = sold_lines(store).persist(StorageLevel.DISK_ONLY)
    market = catalog.track_sales(store, sold=sold).drop("all_line").persist(StorageLevel.DISK_ONLY)
    try:
        # Analyses go on with the parts of a kept table once it is complete.
        sold.count(), market.count()
        analyses = report_analyses(store, sold, market)
        for name, build in analyses.items():
            build().write.parquet(f"{run}/results/{name}")
    finally:
        market.unpersist()
        sold.unpersist()
    finish_run(spark, out_dir, run)
    counts = [
        spark.read.parquet(f"{run}/results/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("analysis"), "row_count")
        for name in analyses
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def store_report_job(spark: SparkSession, path: str) -> DataFrame:
    """The whole analysis run over a store folder; each store has one report under the shared folder."""
    return store_report(spark, load_store(spark, path), output_of_store(spark, "store_report", path))
