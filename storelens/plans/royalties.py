"""Monthly royalty statements of composers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import line_amount, month_key
from storelens.sources import Store, load_store
from storelens.sources.runs import finish_run, new_run, output_of_store, read_newest


def composer_names(composer: Column | str) -> Column:
    """The distinct names in a track's composer text, which ', ' or '/' separates; [NULL] if it names nobody."""
    names = F.transform(F.split(composer, ", |/"), lambda name: F.trim(name))
    names = F.array_distinct(F.filter(names, lambda name: name != ""))
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string")))


def composer_royalties(store: Store) -> DataFrame:
    """Per month of sale and composer: tracks, units and an equal share of each track's revenue.

    Re-sent copies of a line count once. Revenue of tracks that name no composer stays
    whole under a NULL composer. Lines are summed per month and track before they meet the
    catalog, so a best-seller is one row a month when it is split.
    """
    lines = store.invoice_line.dropDuplicates(["invoice_line_id"])
    months = store.invoice.select("invoice_id", month_key().alias("month_year"))
    sold = (
        lines.join(months, "invoice_id")
        .groupBy("month_year", "track_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    names = store.track.select("track_id", composer_names("composer").alias("names"))
    share = F.col("revenue").cast("double") / F.size("names")
    return (
        sold.join(names, "track_id")
        .select("month_year", F.explode("names").alias("composer"), "units", share.alias("share"))
        .groupBy("month_year", "composer")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.sum("units").cast("long").alias("units"),
            F.sum("share").alias("royalty_revenue"),
        )
    )


def write_statements(store: Store, out_dir: str) -> DataFrame:
    """Write the statements under `out_dir`, replacing those that readers get, and return them read back."""
    spark = store.invoice.sparkSession
    run = new_run(out_dir)
    composer_royalties(store).write.parquet(f"{run}/statements")
    finish_run(spark, out_dir, run)
    return read_newest(spark, out_dir, "statements")


def composer_royalties_job(spark: SparkSession, path: str) -> DataFrame:
    """Write the statements of a store folder under the shared folder."""
    return write_statements(load_store(spark, path), output_of_store(spark, "composer_royalties", path))


COMPOSER_ROYALTIES_SQL = """
WITH once AS (SELECT DISTINCT * FROM invoice_line),
credits AS (SELECT track_id, list_distinct(list_filter(
              list_transform(regexp_split_to_array(composer, ', |/'), lambda n: trim(n)), lambda n: n <> '')) AS names
            FROM track),
shares AS (SELECT track_id, unnest(names) AS composer, len(names) AS people FROM credits WHERE len(names) > 0
           UNION ALL SELECT track_id, NULL, 1 FROM credits WHERE names IS NULL OR len(names) = 0)
SELECT strftime(i.invoice_date, '%Y-%m') AS month_year, s.composer, count(DISTINCT l.track_id) AS tracks,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       sum(CAST(l.unit_price * l.quantity AS DOUBLE) / s.people) AS royalty_revenue
FROM once l JOIN invoice i USING (invoice_id) JOIN shares s USING (track_id)
GROUP BY ALL
"""
