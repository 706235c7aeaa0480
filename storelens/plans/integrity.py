"""Integrity checks and validated ingest of invoice lines.

Dangling references per link of the store's snowflake, invoices whose stored
total disagrees with their lines, and an ingest step that quarantines invalid
lines and drops re-sent copies before writing the accepted ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import amount, line_amount
from storelens.operators.spread import lookup, spread
from storelens.sources import Store, load_store, new_output_folder, write_snapshot

# (child table, child column, parent table, parent column) for each link.
LINKS = [
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("album", "artist_id", "artist", "artist_id"),
]


def referential_check(store: Store) -> DataFrame:
    """Per link: child rows whose non-NULL reference has no parent, and distinct such values.

    Each link is a left anti-join of the child column against the parent's
    distinct keys; NULL references never match and are filtered out first, so
    they are not orphans.
    """
    tables = store.tables()
    parts = []
    for child, column, parent, key in LINKS:
        refs = tables[child].select(F.col(column).alias("ref")).filter(F.col("ref").isNotNull())
        keys = tables[parent].select(F.col(key).alias("ref")).distinct()
        orphans = refs.join(keys, "ref", "left_anti")
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.count_distinct("ref").alias("orphan_keys"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def referential_check_job(spark: SparkSession, path: str) -> DataFrame:
    """Dangling foreign keys on each link of the store."""
    return referential_check(load_store(spark, path))


REFERENTIAL_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       count(*) AS orphan_rows, count(DISTINCT c.{column}) AS orphan_keys
FROM {child} c WHERE c.{column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})"""
    for child, column, parent, key in LINKS
)


def invoice_total_mismatch(store: Store) -> DataFrame:
    """Invoices whose total is NULL or differs from the sum over their distinct line rows.

    Line rows identical in every column count once, so re-sent copies change
    nothing; an invoice without lines has line_total 0.
    """
    per_invoice = (
        store.invoice_line.dropDuplicates()
        .groupBy("invoice_id")
        .agg(F.sum(line_amount()).alias("line_total"))
    )
    joined = store.invoice.select("invoice_id", "total").join(per_invoice, "invoice_id", "left")
    line_total = amount(F.coalesce(F.col("line_total"), F.lit(0)))
    return (
        joined.select("invoice_id", "total", line_total.alias("line_total"))
        .filter(F.col("total").isNull() | (F.col("total") != F.col("line_total")))
        .withColumn("difference", amount(F.col("total") - F.col("line_total")))
    )


def invoice_total_mismatch_job(spark: SparkSession, path: str) -> DataFrame:
    """Invoices whose stored total disagrees with their lines."""
    return invoice_total_mismatch(load_store(spark, path))


INVOICE_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT invoice_id, sum(unit_price * quantity) AS line_total
           FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY invoice_id),
j AS (SELECT i.invoice_id, i.total, CAST(coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS line_total
      FROM invoice i LEFT JOIN l ON i.invoice_id = l.invoice_id)
SELECT invoice_id, total, line_total, CAST(total - line_total AS DECIMAL(38,2)) AS difference
FROM j WHERE total IS NULL OR total <> line_total
"""

# Rules an invoice line must pass, in the order they are reported.
LINE_RULES = ("null_column", "quantity_below_1", "negative_unit_price", "unknown_invoice", "unknown_track")


def validate_lines(store: Store) -> DataFrame:
    """Every stored invoice line with `failed_rules`, the rules it breaks (empty when valid).

    Existence of the invoice and the track is checked with left joins against
    their (unique) keys, so each line is looked up once per parent. Lines of one
    invoice end up in one task, where their copies can be dropped.
    """
    lines = store.invoice_line
    rows = lines.count()
    invoices = spread(store.invoice.select("invoice_id"), rows, "invoice_id").distinct().withColumn("_invoice_ok", F.lit(True))
    tracks = store.track.select("track_id").distinct().withColumn("_track_ok", F.lit(True))
    flagged = lines.join(lookup(tracks, store.track.count()), "track_id", "left")
    flagged = spread(flagged, rows, "invoice_id").join(invoices, "invoice_id", "left")
    any_null = F.lit(False)
    for c in lines.columns:
        any_null = any_null | F.col(c).isNull()
    checks = [
        F.when(any_null, F.lit("null_column")),
        F.when(F.col("quantity") < 1, F.lit("quantity_below_1")),
        F.when(F.col("unit_price") < 0, F.lit("negative_unit_price")),
        F.when(F.col("invoice_id").isNotNull() & F.col("_invoice_ok").isNull(), F.lit("unknown_invoice")),
        F.when(F.col("track_id").isNotNull() & F.col("_track_ok").isNull(), F.lit("unknown_track")),
    ]
    return flagged.select(*lines.columns, F.concat_ws(",", *checks).alias("failed_rules"))


def ingest_invoice_lines(store: Store, out_dir: str) -> DataFrame:
    """Validate lines, quarantine the invalid ones, and write the distinct valid ones.

    Writes `quarantine` (invalid rows with the rules they fail) and `accepted`
    (valid rows, identical copies once) under `out_dir` and returns the accepted
    table read back. Two rows with one invoice_line_id but different values are
    both kept.
    """
    checked = validate_lines(store)
    valid = checked.filter(F.col("failed_rules") == "").drop("failed_rules")
    write_snapshot(checked.filter(F.col("failed_rules") != ""), f"{out_dir}/quarantine")
    return write_snapshot(valid.dropDuplicates(), f"{out_dir}/accepted")


def ingest_invoice_lines_job(spark: SparkSession, path: str) -> DataFrame:
    """Validated, de-duplicated invoice lines written under the shared folder."""
    return ingest_invoice_lines(load_store(spark, path), new_output_folder(spark, "ingest_invoice_lines"))


INGEST_INVOICE_LINES_SQL = """
SELECT DISTINCT l.* FROM invoice_line l
WHERE l.invoice_line_id IS NOT NULL AND l.invoice_id IS NOT NULL AND l.track_id IS NOT NULL
  AND l.unit_price IS NOT NULL AND l.quantity IS NOT NULL
  AND l.quantity >= 1 AND l.unit_price >= 0
  AND l.invoice_id IN (SELECT invoice_id FROM invoice)
  AND l.track_id IN (SELECT track_id FROM track)
"""


def store_quality_report(store: Store) -> DataFrame:
    """Missing values in every column and repeated keys in every table, one row per check.

    A table's key is its first column. `repeated_key` counts the rows whose key occurs
    more than once, `conflicting_key` those of them whose key has rows that differ.
    Copies are counted per distinct row first, so a key with many copies is no burden.
    """
    checks = []
    for name, table in store.tables().items():
        key = table.columns[0]
        missing = table.agg(*[F.count_if(F.col(column).isNull()).alias(column) for column in table.columns])
        found = [
            F.struct(F.lit(column).alias("column_name"), F.lit("missing").alias("issue"), F.col(column).alias("affected_rows"))
            for column in table.columns
        ]
        checks.append(missing.select(F.lit(name).alias("table_name"), F.inline(F.array(*found))))
        per_key = (
            table.filter(F.col(key).isNotNull())
            .groupBy(*table.columns)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .groupBy(key)
            .agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        )
        counts = per_key.agg(
            *[
                F.coalesce(F.sum(F.when(F.col(of) > 1, F.col("_rows"))), F.lit(0)).alias(issue)
                for issue, of in (("repeated_key", "_rows"), ("conflicting_key", "_versions"))
            ]
        )
        found = [
            F.struct(F.lit(key).alias("column_name"), F.lit(issue).alias("issue"), F.col(issue).alias("affected_rows"))
            for issue in counts.columns
        ]
        checks.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*found))))
    return reduce(DataFrame.unionByName, checks)


def store_quality_report_job(spark: SparkSession, path: str) -> DataFrame:
    """Missing values and repeated keys in all tables of the store."""
    return store_quality_report(load_store(spark, path))
