"""Data-quality operators that work on any DataFrame.

They profile NULLs, fill missing values with placeholders, find repeated keys,
remove or collapse repeats, and add an empty column. Each returns a new lazy
DataFrame; tables are never changed in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Placeholders for missing customer contact fields.
CUSTOMER_DEFAULTS: dict[str, str] = {
    "company": "Not Available",
    "state": "Not Available",
    "postal_code": "N/A",
    "phone": "Not Available",
    "fax": "Not Available",
}


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row with `null_<col>`, the number of NULLs in each column, in one pass.

    Empty strings and white space are values, not NULLs. On an empty input every
    count is NULL, as a SQL SUM over no rows is. The aggregation is partial per
    task and merged once, so it scans the table a single time.
    """
    cols = list(cols) if cols is not None else df.columns
    return df.agg(
        *[
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(f"null_{c}")
            for c in cols
        ]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = CUSTOMER_DEFAULTS) -> DataFrame:
    """Replace NULLs in the given columns with fixed values, keeping every row.

    Only NULLs change; empty strings stay as they are. Idempotent. A projection
    with no shuffle.
    """
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with `row_count`. A NULL key is one group."""
    keys = list(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def remove_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    keep: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Remove repeated keys.

    keep="none": drop every row of a key held by more than one row, the first copy
    included, as a `DELETE ... WHERE key IN (repeated keys)` does. Rows whose key
    is NULL are kept, since NULL is never IN a list. Implemented as an anti-join
    with the repeated keys, which Spark can broadcast when that list is small.

    keep="first": one row per non-NULL key, the first when sorted by `order_by`
    (default: every other column in table order), ascending, NULLs first; rows
    with a NULL key are all kept. Implemented as `min(struct(...))` per key: a
    aggregate with map-side partial results, so a key held by a large share
    of the rows never lands whole in one task.
    """
    keys = list(keys)
    if keep == "none":
        repeated = duplicate_keys(df, keys).select(*keys)
        return df.join(repeated, keys, "left_anti")
    if keep != "first":
        raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    tail = [c for c in rest if c not in order]
    # The struct's field order is the sort order; ties on it are broken by the
    # remaining columns so the kept row is fully determined.
    best = F.min(F.struct(*[F.col(c) for c in order + tail])).alias("_best")
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    first = df.filter(has_key).groupBy(*keys).agg(best).select(*keys, "_best.*")
    null_keyed = df.filter(~has_key)
    return first.select(*df.columns).unionByName(null_keyed.select(*df.columns))


def add_column(df: DataFrame, name: str, dtype: T.DataType = T.IntegerType()) -> DataFrame:
    """Append a nullable column of NULLs; an existing column of that name is an error."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def clean_customer_rows(customer: DataFrame) -> DataFrame:
    """The cleaned customer table: defaults filled, every repeated customer id removed."""
    return remove_duplicates(fill_defaults(customer), ["customer_id"], keep="none")
