"""Counting items bought together.

A basket is the set of distinct items of one basket key (an invoice). For every
pair of items (item1 < item2, binary string or numeric order) the count is the
number of baskets holding both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_pairs(
    rows: DataFrame,
    basket: str,
    item: str,
    names: tuple[str, str] = ("item1", "item2"),
    count_name: str = "pair_count",
    min_count: int = 1,
    tasks: int = 0,
) -> DataFrame:
    """Pair counts over baskets given as (basket, item) rows, repeats allowed.

    Baskets are made distinct with a map-side partial aggregate, then paired by a
    self equi-join on the basket key with the item order as a filter. Pairs are
    produced by the join across tasks; no basket is ever gathered into one row or
    one array, and adaptive execution splits a very large basket's partition over
    several tasks. Counts are summed per pair with partial aggregation. Baskets
    are never truncated, so every pair counts in full. Pairs seen in fewer than
    `min_count` baskets are dropped.

    Large tables come from `in_parts`, dealt out by basket over `tasks`. Each part's pairs
    are then counted where they arise, and as many tasks sum up these counts.
    """
    first, second = names
    part = ["part"] if tasks else []
    distinct = rows.select(*part, F.col(basket).alias("_basket"), F.col(item).alias("_item")).distinct()
    # Both sides are the same DataFrame under two aliases, so Spark plans the
    # baskets once and reuses that exchange for the second side.
    left, right = distinct.alias("l"), distinct.alias("r")
    same_basket = [F.col(f"l.{key}") == F.col(f"r.{key}") for key in (*part, "_basket")]
    pairs = (
        left.join(right, same_basket)
        .filter(F.col("l._item") < F.col("r._item"))
        .select(*(F.col(f"l.{key}") for key in part), F.col("l._item").alias(first), F.col("r._item").alias(second))
    )
    counted = pairs.groupBy(*part, first, second).agg(F.count(F.lit(1)).alias(count_name))
    if tasks:
        counted = counted.drop("part").repartition(tasks, first, second)
        counted = counted.groupBy(first, second).agg(F.sum(count_name).alias(count_name))
    if min_count > 1:
        counted = counted.filter(F.col(count_name) >= min_count)
    return counted


def top_pairs(counts: DataFrame, n: int, names: tuple[str, str], count_name: str) -> DataFrame:
    """The n pairs with the highest count; ties broken by the two items ascending."""
    first, second = names
    return counts.orderBy(F.desc(count_name), first, second).limit(n)
