"""Hard negatives for contrastive training: wrong answers that score almost like right ones.

All scores are integer inner products of anchors with candidates, taken tile by tile as
matrix products. Products of large tiles follow Strassen: odd sides are padded with
zeros, tiles are cut into quarters, and seven products with exact int64 additions
replace eight.

Candidates are packed into tiles of one label and stay where they lie. The anchors'
tiles go to them in waves of bounded size. Every task keeps one heap of the best
candidates per anchor and merges each tile's best into it, and the tasks' heaps are
merged the same way. A first pass over tiles of the anchors' own labels finds the
positives, a second one over the other labels fills a heap for every positive with
the candidates in its window of scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored

ANCHOR_EVERY = 100
POSITIVES, NEGATIVES = 5, 5
# A negative's score is at least so many percent of the positive's, and at most all of it.
WINDOW = 80
TILE = 1024
# Sides of a tile below which products are taken directly.
LEAF = 32
# Anchors sent to every task at a time: 64 MB of vectors of 64 components.
WAVE = 1 << 17
LARGEST_EXACT = 2**53
TILE_TYPE = "width int, label long, ids array<long>, vectors binary"
TILE_SCHEMA = pa.schema(
    [("width", pa.int32()), ("label", pa.int64()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())]
)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `label` and the vector with every component x turned into floor(256 * x)."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter(finite & (F.size("embedding") > 0) & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.size("embedding").alias("width"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices, by Strassen's seven products."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * inner
        # Floating point is exact for such integers, and faster.
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if most < LARGEST_EXACT else a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = (side // 2 for side in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    both = product(a11 + a22, b11 + b22)
    left = product(a21 + a22, b11)
    right = product(a11, b12 - b22)
    low = product(a22, b21 - b11)
    high = product(a11 + a12, b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = both + low - high + product(a12 - a22, b21 + b22)
    out[:i, j:] = right + high
    out[i:, :j] = left + low
    out[i:, j:] = both - left + right + product(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in label order packed into tiles of one width and label."""
    for batch in batches:
        width, label = (batch[name].to_numpy() for name in ("width", "label"))
        ids, ends, values = batch["vec_id"].to_numpy(), batch["vector"].offsets.to_numpy(), batch["vector"].values.to_numpy()
        changes = np.flatnonzero((width[1:] != width[:-1]) | (label[1:] != label[:-1])) + 1
        starts = [x for a, b in zip([0, *changes], [*changes, len(ids)]) for x in range(a, b, TILE)]
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            vectors = values[ends[start] : ends[end]].astype(np.int64).tobytes()
            row = {"width": [width[start]], "label": [label[start]], "ids": [ids[start:end]], "vectors": [vectors]}
            yield pa.RecordBatch.from_pydict(row, schema=TILE_SCHEMA)


def tiles(vectors: DataFrame) -> DataFrame:
    """Vectors as tiles, those of one label together. No task gets more of a common label than of others."""
    spread = vectors.repartitionByRange("width", "label", F.xxhash64("vec_id")).sortWithinPartitions("width", "label")
    return spread.select("width", "label", "vec_id", "vector").mapInArrow(_tiles, TILE_TYPE)


def best(heaps: np.ndarray, k: int) -> np.ndarray:
    """The first k entries of every heap; entries are rows of heap, score and id."""
    heaps = heaps[:, np.lexsort((heaps[2], -heaps[1], heaps[0]))]
    firsts = np.flatnonzero(np.diff(heaps[0], prepend=heaps[0][:1] - 1))
    place = np.arange(heaps.shape[1]) - np.repeat(firsts, np.diff(np.append(firsts, heaps.shape[1])))
    return heaps[:, place < k]


def _best_of_tile(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, heap_of_row: np.ndarray, k: int) -> np.ndarray:
    """Every row's k best allowed scores, as heap entries."""
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > k:
        allowed &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    rows, columns = np.nonzero(allowed)
    return best(np.stack([heap_of_row[rows], scores[rows, columns], ids[columns]]), k)


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each pair of tiles with its ids and scores."""
    for batch in batches:
        for row in batch.to_pylist():
            a, b = (np.frombuffer(row[name], np.int64).reshape(-1, row["width"]) for name in ("anchors", "vectors"))
            yield row, np.array(row["ids"]), product(a, b.T)


def _merged(entries: Iterator[np.ndarray], k: int) -> np.ndarray:
    """All entries in heaps of k, merged as they come."""
    heaps, waiting, size = np.empty((3, 0), np.int64), [], 0
    for found in entries:
        waiting.append(found)
        size += found.shape[1]
        if size > max(heaps.shape[1], TILE * k):
            heaps, waiting, size = best(np.concatenate([heaps, *waiting], axis=1), k), [], 0
    return best(np.concatenate([heaps, *waiting], axis=1), k)


def _positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[np.ndarray]:
        for row, ids, scores in _scored(batches):
            anchors = np.array(row["anchor_ids"])
            yield _best_of_tile(scores, anchors[:, None] != ids, ids, anchors, POSITIVES)

    anchors, scores, ids = _merged(found(), POSITIVES)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors, ids, scores)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Heaps are named by anchor and place of the positive, so that they need one number."""

    def found() -> Iterator[np.ndarray]:
        for row, ids, scores in _scored(batches):
            anchors = np.array(row["anchor_ids"])
            positives = [[*own, *[None] * (POSITIVES - len(own))] for own in row["positive_scores"]]
            for place in range(POSITIVES):
                known = np.array([own[place] is not None for own in positives])
                own = np.array([own[place] or 0 for own in positives], np.int64)[:, None]
                # ceil(WINDOW * own / 100), without products that pass 64 bits.
                lowest = own // 100 * WINDOW - (-(own % 100) * WINDOW) // 100
                allowed = (scores >= lowest) & (scores <= own) & known[:, None]
                if allowed.any():
                    yield _best_of_tile(scores, allowed, ids, anchors * POSITIVES + place, NEGATIVES)

    heaps, scores, ids = _merged(found(), NEGATIVES)
    columns = [heaps // POSITIVES, (heaps % POSITIVES + 1).astype(np.int32), ids, scores]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor_id", "place", "negative_id", "negative_score"])


def _ranked(found: DataFrame, by: list[str], score: str, item: str, name: str, k: int) -> DataFrame:
    """The tasks' heaps merged into one."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), item)
    return found.withColumn(name, F.row_number().over(order)).filter(F.col(name) <= k)


def _meeting(anchors: DataFrame, candidates: DataFrame, condition: Column) -> DataFrame:
    """Pairs of tiles. A wave of anchors is small enough to be sent to every task."""
    return candidates.alias("c").join(F.broadcast(anchors.alias("a")), (F.col("a.width") == F.col("c.width")) & condition)


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = ANCHOR_EVERY) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives in a window below it.

    Reads `vec_id`, `embedding` and `label`. Anchors are the rows whose id is divisible by
    `anchor_every`; positives are an anchor's five best others of its label; negatives are
    the five best of other labels that score 80% to 100% of the positive. Returns
    `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`; ties go to the smaller id. Rows without a label or with a null,
    empty or non-finite vector take no part, and vectors of different length never
    meet. Of rows that repeat an id, one counts. An empty table gives no rows. Scores
    must fit into 64 bits.
    """
    rows = stored(usable_vectors(vectors).dropDuplicates(["vec_id"]), "usable-vectors")
    candidates = stored(tiles(rows), "vector-tiles")
    anchors = rows.filter(F.col("vec_id") % anchor_every == 0)
    waves = -(-anchors.count() // WAVE) or 1
    return reduce(DataFrame.unionByName, (_wave(anchors, candidates, waves, wave) for wave in range(waves)))


def _wave(anchors: DataFrame, candidates: DataFrame, waves: int, wave: int) -> DataFrame:
    """The negatives of one share of the anchors."""
    share = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(waves)) == wave)
    own = stored(tiles(share).withColumn("tile", F.monotonically_increasing_id()), "anchor-tiles")
    tile = [F.col("a.width").alias("width"), F.col("a.vectors").alias("anchors"), F.col("a.ids").alias("anchor_ids"), "c.ids", "c.vectors"]
    same = _meeting(own, candidates, F.col("a.label") == F.col("c.label")).select(*tile)
    found = same.mapInArrow(_positives, "anchor_id long, positive_id long, positive_score long")
    positives = stored(_ranked(found, ["anchor_id"], "positive_score", "positive_id", "place", POSITIVES), "positives")
    scores = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("own"))
    # The positives' scores in the order of each tile's anchors.
    placed = (
        own.select("tile", F.posexplode("ids").alias("at", "anchor_id"))
        .join(scores, "anchor_id", "left")
        .groupBy("tile")
        .agg(F.array_sort(F.collect_list(F.struct("at", "own"))).alias("rows"))
        .select("tile", F.transform("rows", lambda x: F.coalesce(x["own"]["positive_score"], F.array().cast("array<long>"))).alias("positive_scores"))
    )
    asking = stored(own.join(placed, "tile"), "asking-tiles")
    others = _meeting(asking, candidates, F.col("a.label") != F.col("c.label")).select(*tile, "a.positive_scores")
    found = others.mapInArrow(_negatives, "anchor_id long, place int, negative_id long, negative_score long")
    negatives = _ranked(found, ["anchor_id", "place"], "negative_score", "negative_id", "rank", NEGATIVES)
    return negatives.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
