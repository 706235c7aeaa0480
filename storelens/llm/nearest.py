"""Exact nearest vectors by inner product, with a table of distances to pivots.

Distances from every vector to a few pivots are computed once. For a query q and a
vector v, the largest difference of their distances to any pivot is at most their
own distance, which bounds their inner product from above. Within each block of
vectors the candidates are scored in the order of that bound, until no further one
can enter the query's best. Nothing is approximate: the bound only saves work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.tables import corpus_table, stored

PIVOTS = 32
# A task compares one block of queries with one block of vectors.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192
FIRST_BATCH = 64


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors with every component x turned into floor(256 * x).

    Null or empty vectors and those with a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter(finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("width"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )


def _pivot_distances(pivots: dict[int, np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.empty(len(batch), dtype=object)
            for width, rows in batch.reset_index(drop=True).groupby("width"):
                own = np.stack(rows["vector"].to_numpy()).astype(np.float64)
                near = pivots.get(width, np.empty((0, width)))
                distances = np.stack([np.sqrt(((own - p) ** 2).sum(1)) for p in near] or [np.zeros(len(own))], 1)
                for at, row in zip(rows.index, distances):
                    out[at] = row
            yield batch.assign(to_pivots=out)

    return run


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best of a block: scored in the order of their bounds until none can enter."""
    ids = block["vec_id"].to_numpy()
    vectors = np.stack(block["vector"].to_numpy()).astype(np.int64)
    pivots = np.stack(block["to_pivots"].to_numpy(), 1)
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    found = []
    for query, vector, to_pivots in zip(queries["vec_id"], queries["vector"], queries["to_pivots"]):
        q = np.asarray(vector, dtype=np.int64)
        apart = np.zeros(len(ids))
        for known, own in zip(pivots, to_pivots):
            np.maximum(apart, np.abs(known - own), out=apart)
        sum_squares = squares + (q.astype(np.float64) ** 2).sum()
        # The slack covers rounding, so that a bound is never below the true score.
        bound = (sum_squares * (1 + 1e-9) - apart**2) / 2 + 1
        order = np.argsort(-bound)
        best_ids, best, at, batch = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_BATCH
        while at < len(order) and (len(best) < k or bound[order[at]] >= best[-1]):
            now = order[at : at + batch]
            now = now[ids[now] != query]
            best_ids, best = np.concatenate([best_ids, ids[now]]), np.concatenate([best, vectors[now] @ q])
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best, at, batch = best_ids[first], best[first], at + batch, batch * 2
        found.append(pd.DataFrame({"query_id": query, "vec_id": best_ids, "score": best}))
    return pd.concat(found, ignore_index=True)


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k highest inner products of every query with all other rows.

    Reads `vec_id` and `embedding`. Queries are the rows whose id is divisible by
    `every`. Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the
    smaller id. Vectors that are null or hold null or non-finite components take no
    part, and vectors of different length are never compared. A query with fewer
    than k others gets them all. Rows that repeat a query's id are its own and never
    its candidates; an empty table gives no rows.
    """
    whole = stored(whole_vectors(vectors), "whole-vectors")
    widths = whole.groupBy("width").count().orderBy("width").collect()
    pivots = {
        row["width"]: np.array(
            [
                x["vector"]
                for x in whole.filter(F.col("width") == row["width"])
                .orderBy(F.xxhash64("vec_id"), "vec_id")
                .limit(PIVOTS)
                .collect()
            ],
            dtype=np.float64,
        )
        for row in widths
    }
    schema = "vec_id long, width int, vector array<long>, to_pivots array<double>"
    known = stored(whole.mapInPandas(_pivot_distances(pivots), schema), "pivot-distances")
    rows = sum(row["count"] for row in widths)
    blocks = {"v": -(-rows // VECTOR_BLOCK) or 1, "q": -(-rows // (every * QUERY_BLOCK)) or 1}

    def placed(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own]))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long")))
        )

    queries = placed(known.filter(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]), "q", "v")
    pairs = queries.groupBy("width", "q", "v").cogroup(placed(known, "v", "q").groupBy("width", "q", "v"))

    def best(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return best_in_block(asking, block, k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.applyInPandas(best, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(corpus_table(spark, folder, "embeddings"))
