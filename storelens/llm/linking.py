"""Classes of similar items among those that share a bucket, without all pairs.

Each item is first compared with one leader, the smallest item that shares a bucket
with it. Members that end up in one class need no further comparison with each
other, so a million copies cost a million comparisons. In each bucket that still
holds several classes, all members outside its largest class are compared with those
of other classes, block by block and inside the join.

Items carry a sketch, a small bitmap of their elements. It bounds how far two sets
differ, so it rules pairs out without losing a link. Only the sets of pairs that it
leaves are gathered and compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import rows_named, stored
from storelens.operators.components import connected_components

# Members of a bucket that a task compares with as many others.
BLOCK = 512


def similar_classes(items: DataFrame, similar: Callable[[DataFrame], DataFrame], sketch_longs: int) -> DataFrame:
    """Classes of items linked by a Jaccard similarity of at least 0.8.

    items: `id` (long), `keys` (its buckets), `size` (the number of elements in its set)
    and `sketch`, an array of `sketch_longs` longs in which every element sets or flips
    the bit that its hash names. similar: given a stored table of pairs `a`, `b`, returns
    those that are linked. Returns `id` and `class_id` (the smallest id of its class) for
    all items that have a link.
    """
    members = items.select(F.explode("keys").alias("key"), "id")
    held = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shared = rows_named(members, stored(held.filter(F.col("n") > 1).select("key"), "shared-keys"), "key")
    shared = stored(shared, "bucket-members")
    shared = stored(shared.join(shared.groupBy("key").agg(F.min("id").alias("leader")), "key"), "shared-buckets")
    sketches = items.select("id", "size", "sketch")
    first = shared.groupBy(F.col("id").alias("b")).agg(F.min("leader").alias("a")).filter(F.col("a") < F.col("b"))
    first = stored(first, "leader-pairs")
    near = rows_named(sketches, stored(first.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "leader-pair-ids"), "id")
    one, other = (near.select(F.col("id").alias(end), F.struct("size", "sketch").alias(name)) for end, name in (("a", "one"), ("b", "other")))
    likely = first.join(one, "a").join(other, "b").filter(_maybe_alike("one", "other", sketch_longs)).select("a", "b")
    none = shared.select("id", F.col("id").alias("class_id")).limit(0)
    classes = _linked(none, similar(stored(likely.distinct(), "likely-pairs")))
    rest = _unsettled(shared, classes)
    if rest.isEmpty():
        return classes
    left = _pairs_left(rest, sketches, sketch_longs).distinct()
    return _linked(classes, similar(stored(left, "likely-pairs")))


def _maybe_alike(one: str, other: str, sketch_longs: int) -> Column:
    """False only if the sets differ in more than a ninth of their sizes' sum, which means a similarity under 0.8."""
    most = F.col(f"{one}.size") + F.col(f"{other}.size")
    differing = [
        F.bit_count(F.col(f"{one}.sketch")[i].bitwiseXOR(F.col(f"{other}.sketch")[i])) for i in range(sketch_longs)
    ]
    sizes = F.abs(F.col(f"{one}.size") - F.col(f"{other}.size")) * 9 <= most
    return F.when(sizes, reduce(add, differing) * 9 <= most).otherwise(False)


def with_similar_sets(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Those of the pairs `a`, `b` whose sets have a Jaccard similarity of at least 0.8.

    sets_of: given a stored table of `id`, returns `id` and `elements`, the distinct
    elements of each.
    """
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "likely-ids")
    sets = stored(sets_of(ids), "element-sets")
    one = sets.select(F.col("id").alias("a"), F.col("elements").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("elements").alias("other"))
    alike = F.size(F.array_intersect("one", "other")) * 9 >= (F.size("one") + F.size("other")) * 4
    return pairs.join(one, "a").join(other, "b").filter(alike).select("a", "b")


def _linked(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after joining those that the links connect."""
    links = stored(links, "links")
    ends = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id"))).distinct()
    new = ends.join(classes, "id", "left_anti").withColumn("class_id", F.col("id"))
    known = stored(classes.unionByName(new), "classes")
    edges = stored(
        links.join(known.select(F.col("id").alias("a"), F.col("class_id").alias("src")), "a")
        .join(known.select(F.col("id").alias("b"), F.col("class_id").alias("dst")), "b")
        .select("src", "dst")
        .distinct(),
        "class-links",
    )
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    joined = connected_components(nodes, edges).withColumnRenamed("id", "class_id")
    return stored(
        known.join(joined, "class_id", "left").select("id", F.coalesce("component", "class_id").alias("class_id")),
        "classes",
    )


def _unsettled(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one class."""
    placed = shared.join(classes, "id", "left").select(
        "key", "id", F.coalesce("class_id", "id").alias("class_id")
    )
    mixed = placed.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    return stored(placed.join(mixed.filter(F.col("low") < F.col("high")).select("key"), "key"), "unsettled")


def _pairs_left(rest: DataFrame, sketches: DataFrame, sketch_longs: int) -> DataFrame:
    """Pairs of different classes within each bucket that the sketches don't rule out."""
    per_class = rest.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("n"))
    mains = per_class.groupBy("key").agg(
        F.max_by("class_id", F.struct("n", "class_id")).alias("main"),
        F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("others"),
    )
    items = stored(rest.join(mains, "key").join(sketches, "id"), "unsettled-sketches")

    def side(rows: DataFrame, own: str, own_size: str, other: str, other_size: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        own_blocks, other_blocks = F.ceil(F.col(own_size) / BLOCK), F.ceil(F.col(other_size) / BLOCK)
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), own_blocks)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), other_blocks - 1))
        )

    outside = side(items.filter(F.col("class_id") != F.col("main")), "i", "others", "j", "members").alias("one")
    everyone = side(items, "j", "members", "i", "others").alias("other")
    same_block = [F.col(f"one.{x}") == F.col(f"other.{x}") for x in ("key", "i", "j")]
    # Two members outside the largest class meet twice; the first one's turn counts.
    once = (F.col("other.class_id") == F.col("other.main")) | (F.col("one.id") < F.col("other.id"))
    apart = (F.col("one.class_id") != F.col("other.class_id")) & once
    condition = reduce(and_, same_block) & F.when(apart, _maybe_alike("one", "other", sketch_longs)).otherwise(False)
    one, other = F.col("one.id"), F.col("other.id")
    return outside.join(everyone, condition).select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
