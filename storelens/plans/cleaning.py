"""Cleaning jobs on the customer and album tables.

The store's customer table arrives with missing contact fields and re-sent
rows. These jobs profile it, fill placeholders, find and remove repeated ids,
and write the cleaned table as a new snapshot; the analyses read that cleaned
table. Nothing is changed in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelens.operators.quality import (
    add_column,
    clean_customer_rows,
    duplicate_keys,
    fill_defaults,
    null_profile,
    remove_duplicates,
)
from storelens.plans.sqltext import CLEANED_CUSTOMERS
from storelens.sources import CUSTOMER_COLUMNS, load_store, new_output_folder, store_row_counts, write_snapshot
from storelens.sources.store import table_path


def load_store_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven tables with their declared schemas and count each one's rows."""
    return store_row_counts(load_store(spark, path))


LOAD_STORE_SQL = """
SELECT 'genre' AS table_name, count(*) AS row_count FROM genre
UNION ALL SELECT 'artist', count(*) FROM artist
UNION ALL SELECT 'album', count(*) FROM album
UNION ALL SELECT 'track', count(*) FROM track
UNION ALL SELECT 'store_customer', count(*) FROM store_customer
UNION ALL SELECT 'invoice', count(*) FROM invoice
UNION ALL SELECT 'invoice_line', count(*) FROM invoice_line
"""


def customer_null_profile(spark: SparkSession, path: str) -> DataFrame:
    """NULL count of every column of the raw customer table, in one row."""
    return null_profile(load_store(spark, path).customer)


CUSTOMER_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_{c}"
    for c in CUSTOMER_COLUMNS
) + " FROM store_customer"


def fill_customer_defaults(spark: SparkSession, path: str) -> DataFrame:
    """The raw customer table with placeholder text for missing contact fields."""
    return fill_defaults(load_store(spark, path).customer)


FILL_CUSTOMER_DEFAULTS_SQL = """
SELECT customer_id, first_name, last_name, coalesce(company, 'Not Available') AS company,
       address, city, coalesce(state, 'Not Available') AS state, country,
       coalesce(postal_code, 'N/A') AS postal_code, coalesce(phone, 'Not Available') AS phone,
       coalesce(fax, 'Not Available') AS fax, email, support_rep_id
FROM store_customer
"""


def duplicate_customer_keys(spark: SparkSession, path: str) -> DataFrame:
    """Customer ids held by more than one row, with how many."""
    return duplicate_keys(load_store(spark, path).customer, ["customer_id"])


DUPLICATE_CUSTOMER_KEYS_SQL = """
SELECT customer_id, count(*) AS row_count FROM store_customer
GROUP BY customer_id HAVING count(*) > 1
"""


def remove_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    """The raw customer rows whose id occurs once (NULL ids kept)."""
    return remove_duplicates(load_store(spark, path).customer, ["customer_id"], keep="none")


REMOVE_DUPLICATE_CUSTOMERS_SQL = """
SELECT * FROM store_customer
WHERE customer_id IS NULL
   OR customer_id IN (SELECT customer_id FROM store_customer GROUP BY customer_id
                      HAVING count(*) = 1)
"""


def dedupe_customers_keep_first(spark: SparkSession, path: str) -> DataFrame:
    """One row per customer id: the first by the other columns in table order."""
    return remove_duplicates(load_store(spark, path).customer, ["customer_id"], keep="first")


_OTHER_CUSTOMER_COLUMNS = ", ".join(f"{c} ASC NULLS FIRST" for c in CUSTOMER_COLUMNS[1:])
DEDUPE_CUSTOMERS_KEEP_FIRST_SQL = f"""
SELECT {", ".join(CUSTOMER_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_OTHER_CUSTOMER_COLUMNS}) AS rn
  FROM store_customer WHERE customer_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM store_customer WHERE customer_id IS NULL
"""


def add_album_release_year(spark: SparkSession, path: str) -> DataFrame:
    """The album table with an empty nullable integer ReleaseYear column.

    Fails if the stored table has that column already, so stored years are never lost.
    """
    album = spark.read.parquet(table_path(path, "album"))
    return add_column(album, "ReleaseYear", T.IntegerType())


ADD_ALBUM_RELEASE_YEAR_SQL = "SELECT *, CAST(NULL AS INTEGER) AS ReleaseYear FROM album"


def clean_customers(customer: DataFrame, out_dir: str) -> DataFrame:
    """The whole cleaning run on one customer table, writing under `out_dir`.

    Writes the NULL profile of the raw table (`null_profile`), the repeated ids
    (`duplicate_keys`) and the cleaned table (`customer`) as separate tables, and
    returns the cleaned rows read back from the written snapshot. The input is
    left unchanged; rerunning on the output returns the same rows.
    """
    write_snapshot(null_profile(customer), f"{out_dir}/null_profile")
    write_snapshot(duplicate_keys(customer, ["customer_id"]), f"{out_dir}/duplicate_keys")
    return write_snapshot(clean_customer_rows(customer), f"{out_dir}/customer")


def clean_customers_job(spark: SparkSession, path: str) -> DataFrame:
    """Clean the store's customer table into a new snapshot under the shared folder."""
    out_dir = new_output_folder(spark, "clean_customers")
    return clean_customers(load_store(spark, path).customer, out_dir)


CLEAN_CUSTOMERS_SQL = f"WITH {CLEANED_CUSTOMERS} SELECT * FROM cleaned"
