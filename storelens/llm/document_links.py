"""Exact links between documents by the Jaccard distance of their five-word shingles.

Jaccard distance is a metric, so distances to a pivot tell which documents can't be
close to each other: those linked by at most 0.2 lie within 0.2 of each other in
their distances to any pivot.

* Regions. A linked pair agrees in one of the rarest fifth of its shingles. Each such
  shingle that several documents hold opens a region, and its first document is the
  region's pivot. Documents that share no rare shingle are in no region and have no link.
* Windows. Every member's distance to its pivot is measured. Members within 0.2 are
  linked to it, and are in one component from then on. A member further out is compared
  only with those whose distance to the pivot lies in its window.
* Recursion. Members of a small region that lie in different components are compared
  directly, inside the window. A large region is joined again from a new pivot outside
  its largest component, and what LEVELS pivots leave of it is compared block by block.

Bitmaps of the shingles bound distances from below and rule most pairs out before any
shingles are fetched. No link is lost at any step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.document_copies import SKETCH_LONGS, in_batches, lists, scramble, shingles, sketches, word_hashes, word_windows
from storelens.llm.tables import corpus_table, rows_named, stored
from storelens.operators.components import connected_components

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Links are at most this far apart, in percent.
APART = 20
# The shingles known to be frequent, which come last in every document's order.
FREQUENT = 200_000
LEVELS = 3
BLOCK = 1024
# Distances to pivots are measured up to so many percent; from there on, all count as this.
MEASURED = 30
# Documents of more shingles than this have a second bitmap, one to two bits a shingle.
LONG = 1000
BITMAPS = ("size", "sketch", "wide")


def _words(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", word_hashes(F.translate("text", LETTERS, LETTERS.lower())).alias("words"))


def _often_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that occur several times in documents that lie together, with their counts."""
    for _, words, lengths in in_batches(batches):
        found, counts = np.unique(word_windows(words, lengths)[1], return_counts=True)
        often = counts > 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"]
        )


def frequent_shingles(words: DataFrame) -> np.ndarray:
    """The FREQUENT shingles seen most often, rarest first.

    They only set the order in which documents look for partners; any order gives the same links.
    """
    seen = words.select("doc_id", "words").mapInArrow(_often_seen, "shingle long, n long")
    most = seen.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    return np.array([row["shingle"] for row in most.collect()][::-1], dtype=np.int64).view(np.uint64)


def _wide_sketches(docs: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Bitmaps of long documents, whose lengths are powers of two; empty for others."""
    longs = np.where(sizes > LONG, 1 << np.ceil(np.log2(np.maximum(sizes, 1) / 64)).astype(np.int64), 0)
    starts, wide = np.cumsum(longs) - longs, longs[docs] > 0
    docs, hashes = docs[wide], hashes[wide]
    bitmaps = np.zeros(longs.sum(), np.uint64)
    places = starts[docs] + ((hashes >> np.uint64(6)) % longs[docs].astype(np.uint64)).astype(np.int64)
    np.bitwise_xor.at(bitmaps, places, np.uint64(1) << (hashes & np.uint64(63)))
    return lists(bitmaps.view(np.int64), longs)


def _described(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    by_value = np.argsort(frequent)
    values = np.append(frequent[by_value], np.uint64(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, lengths in in_batches(batches):
            docs, hashes, _ = shingles(words, lengths)
            sizes = np.bincount(docs, minlength=len(lengths))
            at = np.searchsorted(values[:-1], hashes)
            known = values[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
            often = np.zeros(len(hashes), np.int64)
            often[known] = 1 + by_value[at[known]]
            rarest = hashes[np.lexsort((hashes, often, docs))]
            starts = np.cumsum(sizes) - sizes
            wanted = np.where(sizes > 0, sizes * APART // 100 + 1, 0)
            first = np.arange(len(docs)) - np.repeat(starts, sizes) < np.repeat(wanted, sizes)
            sums = [np.zeros(len(lengths), np.uint64) for _ in range(2)]
            if len(docs):
                for total, values_of in zip(sums, (hashes, scramble(hashes))):
                    total[sizes > 0] = np.add.reduceat(values_of, starts[sizes > 0])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    *(pa.array(total.view(np.int64)) for total in sums),
                    pa.array(sizes.astype(np.int64)),
                    lists(rarest[first].view(np.int64), wanted),
                    lists(sketches(docs, hashes, len(lengths)), np.full(len(lengths), SKETCH_LONGS)),
                    _wide_sketches(docs, hashes, sizes),
                ],
                ["doc_id", "set_a", "set_b", "size", "rarest", "sketch", "wide"],
            )

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words, lengths in in_batches(batches):
        docs, hashes, _ = shingles(words, lengths)
        found = lists(hashes.view(np.int64), np.bincount(docs, minlength=len(lengths)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "shingles"])


def _folded(bitmap: Column, longs: Column) -> Column:
    """A bitmap brought to half its length where it is longer than `longs`."""
    halves = F.zip_with(F.slice(bitmap, F.lit(1), longs), F.slice(bitmap, longs + 1, longs), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(bitmap) > longs, halves).otherwise(bitmap)


def _within(one: str, other: str, apart: int) -> Column:
    """False only if two sets are further apart than so many percent, judged by their sizes and bitmaps."""
    both = (F.col(f"{one}.size") + F.col(f"{other}.size")) * apart
    differing = reduce(
        add, (F.bit_count(F.col(f"{one}.sketch")[i].bitwiseXOR(F.col(f"{other}.sketch")[i])) for i in range(SKETCH_LONGS))
    )
    longs = F.least(F.size(f"{one}.wide"), F.size(f"{other}.wide"))
    wide = F.aggregate(
        F.zip_with(_folded(F.col(f"{one}.wide"), longs), _folded(F.col(f"{other}.wide"), longs), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, x: total + x,
    )
    near = F.abs(F.col(f"{one}.size") - F.col(f"{other}.size")) * (200 - apart) <= both
    for bits in (differing, wide):
        near = F.when(near, bits * (200 - apart) <= both).otherwise(False)
    return near


def _distances(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs `a`, `b` with `common`, the size of what they share, and `all`, that of their union."""
    pairs = stored(pairs.distinct(), "near-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(
        _words(rows_named(docs, stored(ids, "near-ids"), "doc_id")).mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"),
        "near-shingles",
    )
    one, other = (sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(name)) for end, name in (("a", "one"), ("b", "other")))
    common = F.size(F.array_intersect("one", "other"))
    return stored(
        pairs.join(one, "a").join(other, "b").select("a", "b", common.alias("common"), (F.size("one") + F.size("other") - common).alias("all")),
        "distances",
    )


def _linked(distances: DataFrame) -> DataFrame:
    return distances.filter(F.col("common") * 100 >= F.col("all") * (100 - APART)).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )


def _components(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return stored(connected_components(nodes, links).withColumnRenamed("id", "doc_id"), "components")


def _unsettled(regions: DataFrame, components: DataFrame) -> DataFrame:
    """Members of regions that hold several components, with the largest of these, its size and the others'."""
    placed = regions.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = (
        parts.groupBy("region")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"),
            F.sum("n").alias("members"),
            (F.sum("n") - F.max("n")).alias("outside"),
        )
        .filter(F.col("outside") > 0)
    )
    return stored(placed.join(largest, "region"), "unsettled-regions")


def _may_link(one: str, other: str) -> Column:
    """Members of one region in different components, each in the other's window, and not ruled out by their bitmaps."""
    window = F.abs(F.col(f"{one}.away") - F.col(f"{other}.away")) <= APART / 100 + 1e-9
    apart = (F.col(f"{one}.component") != F.col(f"{other}.component")) & window
    return F.when(apart, _within(one, other, APART)).otherwise(False)


def _ends(one: Column, other: Column) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _from_new_pivots(members: DataFrame, level: int) -> DataFrame:
    """Pairs of each region's new pivot and the members that it may be linked with."""
    outside = members.filter(F.col("component") != F.col("largest"))
    chosen = F.struct(F.xxhash64(F.lit(level), "doc_id"), "doc_id", "component", "away", *BITMAPS)
    pivots = outside.groupBy("region").agg(F.min(chosen).alias("pivot"))
    return members.withColumn("own", F.struct("doc_id", "component", "away", *BITMAPS)).join(pivots, "region").filter(
        _may_link("pivot", "own")
    ).select(*_ends(F.col("pivot.doc_id"), F.col("doc_id")))


def _from_blocks(members: DataFrame) -> DataFrame:
    """All pairs that may be linked, one of each outside its region's largest component."""

    def dealt(rows: DataFrame, own: str, own_size: str, other: str, other_size: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        own_blocks, other_blocks = F.ceil(F.col(own_size) / BLOCK), F.ceil(F.col(other_size) / BLOCK)
        return rows.withColumn(own, F.pmod(F.xxhash64("doc_id"), own_blocks)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), other_blocks - 1))
        )

    outside = dealt(members.filter(F.col("component") != F.col("largest")), "i", "outside", "j", "members").alias("one")
    everyone = dealt(members, "j", "members", "i", "outside").alias("other")
    together = [F.col(f"one.{x}") == F.col(f"other.{x}") for x in ("region", "i", "j")]
    return outside.join(everyone, [*together, _may_link("one", "other")]).select(*_ends(F.col("one.doc_id"), F.col("other.doc_id")))


def _links(described: DataFrame, docs: DataFrame) -> DataFrame:
    """Links `src`, `dst` that connect the same documents as all links do."""
    members = described.select(F.explode("rarest").alias("region"), "doc_id")
    held = members.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    shared = stored(rows_named(members, stored(held.filter(F.col("n") > 1).select("region"), "opened-regions"), "region"), "region-members")
    # Regions with the same members are one.
    marks = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("doc_id")), F.bit_xor(F.xxhash64(F.lit(1), "doc_id"))]
    different = (
        shared.groupBy("region")
        .agg(F.min("doc_id").alias("pivot"), F.struct(*(mark.alias(f"m{i}") for i, mark in enumerate(marks))).alias("marks"))
        .groupBy("pivot", "marks")
        .agg(F.min("region").alias("region"))
        .select("region", "pivot")
    )
    regions = stored(shared.join(different, "region"), "regions")
    bitmaps = described.select("doc_id", *BITMAPS)
    one, other = (bitmaps.select(F.col("doc_id").alias(end), F.struct(*BITMAPS).alias(name)) for end, name in (("a", "one"), ("b", "other")))
    pairs = regions.select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).filter(F.col("a") < F.col("b")).distinct()
    distances = _distances(pairs.join(one, "a").join(other, "b").filter(_within("one", "other", MEASURED)).select("a", "b"), docs)
    links = _linked(distances)
    away = F.when(F.col("pivot") == F.col("doc_id"), 0.0).otherwise(
        F.coalesce(F.least(1 - F.col("common") / F.col("all"), F.lit(MEASURED / 100)), F.lit(MEASURED / 100))
    )
    measured = distances.withColumnsRenamed({"a": "pivot", "b": "doc_id"})
    regions = regions.join(measured, ["pivot", "doc_id"], "left").select("region", "doc_id", away.alias("away"))
    regions = _unsettled(regions, _components(links))
    for level in range(1, LEVELS + 1):
        if regions.isEmpty():
            break
        known = regions.join(bitmaps, "doc_id")
        if level == LEVELS:
            pairs = _from_blocks(known)
        else:
            pairs = _from_blocks(known.filter(F.col("members") <= BLOCK)).unionByName(
                _from_new_pivots(known.filter(F.col("members") > BLOCK), level)
            )
        links = stored(links.unionByName(_linked(_distances(pairs, docs))), "links")
        regions = regions.filter(F.col("members") > BLOCK).drop("component", "largest", "members", "outside")
        regions = _unsettled(regions, _components(links))
    return links


def linked_documents(docs: DataFrame) -> DataFrame:
    """The component of linked documents that every document belongs to.

    Reads `doc_id` (long) and `text`; words are what stands between ASCII white space,
    with A to Z in lower case. Two documents are linked if the distinct five-word
    shingles of both are at least 80% of those of either. Returns `doc_id`,
    `n_shingles` and `component_id` (the smallest doc_id reachable by links), one row
    per input row. A document of one to four words has one shingle, all of it. Null,
    empty and blank texts have none and are alone. Repeated rows of a doc_id are
    answered each; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = _words(docs)
    columns = "doc_id long, set_a long, set_b long, size long, rarest array<long>, sketch array<long>, wide array<long>"
    described = stored(words.mapInArrow(_described(frequent_shingles(words)), columns), "described-documents")
    filled = described.filter(F.col("size") > 0)
    firsts = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    named = stored(filled.select("doc_id", "size", "set_a", "set_b").join(firsts, ["set_a", "set_b"]), "equal-sets")
    # Equal sets are one document from here on.
    repeats = stored(named.filter(F.col("doc_id") != F.col("first_id")).select("doc_id", "set_a", "set_b").distinct(), "repeated-sets")
    distinct = rows_named(filled, repeats, ["doc_id", "set_a", "set_b"], "left_anti")
    components = _components(_links(distinct, docs)).withColumnRenamed("doc_id", "first_id")
    alone = described.filter(F.col("size") == 0).select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return (
        named.join(components, "first_id", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id"))
        .unionByName(alone)
    )


def linked_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every stored document."""
    return linked_documents(corpus_table(spark, folder, "documents"))
