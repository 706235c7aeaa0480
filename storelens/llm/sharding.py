"""Dealing documents into shards of nearly equal bytes.

Documents are ordered by the hash of their text and grouped into a fixed number
of hash ranges, so equal texts always stay together. The smallest capacity that
lets the ordered ranges fit into the wanted number of shards is found by binary
search with a greedy check, and the ranges are cut into shards under it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import corpus_table, stored

# Hash ranges that are cut into shards. The driver holds one number for each.
RANGES = 1 << 17
# Slots are numbered in so many lanes per shard, so that no task sorts a whole shard.
LANES = 4096


def _reach(ends: np.ndarray, first: int, capacity: int) -> int:
    """The first group after `first` that no longer fits into one shard with it."""
    before = ends[first - 1] if first else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def _fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    first = 0
    for _ in range(shards):
        first = _reach(ends, first, capacity)
        if first == len(ends):
            return True
    return False


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which the ordered groups fit into `shards` runs."""
    ends = np.cumsum(sizes, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(-(-total // shards), int(sizes.max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        if _fits(ends, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_groups(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of every shard but the first.

    No shard exceeds the smallest feasible capacity. Within that limit each cut is
    put where the shards before it hold their even part of the total, so the last
    shards aren't left short.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    capacity, total = smallest_capacity(sizes, shards), int(ends[-1]) if len(ends) else 0
    starts = np.concatenate([[0], ends])
    # The earliest place of each cut that leaves what follows it enough room.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(starts, starts[earliest[-1]] - capacity, side="left")))
    cuts, first = [], 0
    for shard, least in zip(range(1, shards), reversed(earliest[1:])):
        even = total * shard / shards
        near = int(np.searchsorted(starts, even))
        if near and even - starts[near - 1] < starts[min(near, len(sizes))] - even:
            near -= 1
        first = min(_reach(ends, first, capacity), max(least, near, first))
        cuts.append(first)
    return cuts


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard without gaps, by lane and then by document."""
    laned = rows.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        laned.groupBy("shard", "lane")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "lane", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32", "size")
    return (
        laned.withColumn("place", F.row_number().over(within))
        .join(offsets, ["shard", "lane"])
        .withColumn("slot", F.col("offset") + F.col("place") - 1)
    )


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give every document a shard of nearly equal bytes and a slot in it.

    Reads `doc_id` and `text`. Returns `doc_id`, `size` (UTF-8 bytes plus 8),
    `text_crc32`, `shard` from 0 and `slot` (gapless from 0 in each shard). Equal
    texts share a shard. A null text counts as empty; repeated rows are each
    placed; an empty table gives no rows. One group of equal texts larger than a
    shard's even part makes its shard larger by what it exceeds.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(RANGES)).cast("int").alias("range"),
        ),
        "shard-sizes",
    )
    sizes = np.zeros(RANGES, dtype=np.int64)
    totals = rows.groupBy("range").agg(F.sum("size").alias("size")).toArrow()
    sizes[totals["range"].to_numpy()] = totals["size"].to_numpy()
    return _slots(rows.withColumn("shard", _shard_of(F.col("range"), cut_groups(sizes, shards)))).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def _shard_of(group: Column, cuts: list[int]) -> Column:
    """The number of cuts at or before a group."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= group))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shard_documents(corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
