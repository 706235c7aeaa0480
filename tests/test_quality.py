"""Cleaning operators on small tables built here, including odd rows."""

from __future__ import annotations

import pytest
from comparing import rows_of_spark
from pyspark.sql import types as T

from storelens.operators.quality import (
    add_column,
    clean_customer_rows,
    duplicate_keys,
    fill_defaults,
    null_profile,
    remove_duplicates,
)
from storelens.plans import cleaning
from storelens.sources.store import CUSTOMER_SCHEMA

KV = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_null_profile_counts_and_empty_input(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (3, " ")], KV)
    assert rows_of_spark(null_profile(df)) == [(1, 1)]
    assert rows_of_spark(null_profile(df.limit(0))) == [(None, None)]


def test_fill_defaults_only_replaces_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x")], KV)
    once = fill_defaults(df, {"v": "Not Available"})
    assert sorted(rows_of_spark(once)) == [(1, "Not Available"), (2, ""), (3, "x")]
    assert sorted(rows_of_spark(fill_defaults(once, {"v": "Not Available"}))) == sorted(rows_of_spark(once))


def _keys(spark):
    return spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (None, "d"), (None, "e")], KV)


def test_duplicate_keys_treats_null_as_a_group(spark):
    assert sorted(rows_of_spark(duplicate_keys(_keys(spark), ["k"])), key=str) == sorted([(1, 2), (None, 2)], key=str)


def test_remove_duplicates_keep_none_and_first(spark):
    none = remove_duplicates(_keys(spark), ["k"], keep="none")
    assert sorted(rows_of_spark(none), key=str) == sorted([(2, "c"), (None, "d"), (None, "e")], key=str)
    first = remove_duplicates(_keys(spark), ["k"], keep="first")
    assert sorted(rows_of_spark(first), key=str) == sorted([(1, "a"), (2, "c"), (None, "d"), (None, "e")], key=str)
    again = remove_duplicates(first, ["k"], keep="first")
    assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(first), key=str)
    with pytest.raises(ValueError):
        remove_duplicates(_keys(spark), ["k"], keep="last")


def test_keep_first_orders_nulls_first(spark):
    df = spark.createDataFrame([(1, "a"), (1, None)], KV)
    assert rows_of_spark(remove_duplicates(df, ["k"], keep="first")) == [(1, None)]


def test_add_column_rejects_existing_name(spark):
    df = spark.createDataFrame([(1, "a")], KV)
    out = add_column(df, "ReleaseYear", T.IntegerType())
    assert out.schema["ReleaseYear"].dataType == T.IntegerType()
    assert rows_of_spark(out) == [(1, "a", None)]
    with pytest.raises(ValueError):
        add_column(out, "ReleaseYear")


def test_clean_customer_rows_is_idempotent(spark):
    # Made-up customer rows: id 7 is repeated, id 8 has empty and missing fields.
    rows = [
        (7, "A", "B", None, "x", "c", None, "USA", None, None, None, "e", 1),
        (7, "A", "B", None, "x", "c", None, "USA", None, None, None, "new.e", 1),
        (8, " a", "b", "", "y", None, None, None, None, "", None, None, None),
    ]
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    once = clean_customer_rows(df)
    got = rows_of_spark(once)
    assert got == [(8, " a", "b", "", "y", None, "Not Available", None, "N/A", "", "Not Available", None, None)]
    assert rows_of_spark(clean_customer_rows(once)) == got


def test_release_year_is_never_overwritten(spark, tmp_path):
    album = spark.createDataFrame([(1, "Dawn", 1, 1999)], "album_id long, title string, artist_id long, ReleaseYear int")
    album.write.parquet(f"{tmp_path}/album.parquet")
    with pytest.raises(ValueError, match="ReleaseYear"):
        cleaning.add_album_release_year(spark, str(tmp_path))
