"""Pair counting and connected components against brute force in plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from comparing import rows_of_spark
from pyspark.sql import types as T

from storelens.operators.components import connected_components
from storelens.operators.pairs import count_pairs, top_pairs

BASKETS = T.StructType([T.StructField("b", T.LongType()), T.StructField("item", T.StringType())])


def brute_pairs(rows):
    baskets = {}
    for b, item in rows:
        if item is not None:
            baskets.setdefault(b, set()).add(item)
    counts = Counter()
    for items in baskets.values():
        for x, y in itertools.combinations(sorted(items), 2):
            counts[(x, y)] += 1
    return counts


def test_pair_counts_match_brute_force(spark):
    rng = random.Random(7)
    items = ["a", "B", "b", "é", "z", " z", "日本"]
    rows = [(rng.randrange(40), rng.choice(items)) for _ in range(400)]
    rows += [(99, item) for item in items for _ in range(3)]  # one basket holding everything, repeated
    rows += [(100, None), (100, "a")]
    got = {(a, b): n for a, b, n in rows_of_spark(count_pairs(spark.createDataFrame(rows, BASKETS), "b", "item"))}
    assert got == dict(brute_pairs(rows))


def test_min_count_and_top_pairs(spark):
    rows = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (3, "c"), (3, "a")]
    df = spark.createDataFrame(rows, BASKETS)
    assert rows_of_spark(count_pairs(df, "b", "item", min_count=2)) == [("a", "b", 2)]
    top = top_pairs(count_pairs(df, "b", "item"), 1, ("item1", "item2"), "pair_count")
    assert rows_of_spark(top) == [("a", "b", 2)]


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(1, 80))
    chain = [(i, i + 1) for i in range(40, 60)]  # a long path needs many label rounds
    edges = chain + [(rng.choice(nodes), rng.choice(nodes)) for _ in range(25)] + [(5, 5)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "id long")
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    got = dict(rows_of_spark(connected_components(node_df, edge_df)))
    assert got == brute_components(nodes, edges)
