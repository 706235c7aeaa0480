"""Keeping one line of every group of equal or nearly equal lines.

Every line becomes the set of its runs of five characters, so that a changed word alters
few of them. MinHash signatures of these sets form bands; lines that agree in a band are
compared exactly, text against text; links are joined into classes, and the first line
of each class in the corpus stays. Only the text of candidates leaves the place where
it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.document_copies import MIXERS, lists, scramble
from storelens.llm.linking import similar_classes
from storelens.llm.tables import BROADCAST_IDS, corpus_table, rows_named, sent_if_few, stored

SHINGLE_CHARS = 5
BANDS, ROWS = 16, 5
# Longs in a line's sketch, a bitmap of its shingles.
SKETCH_LONGS = 8
# Bits of a shingle's hash, beside which the number of its line fits into 64.
HASH_BITS = np.uint64(44)
# Where a line is, and its hash.
PLACE = ["doc_id", "text_a", "at", "line_a", "line_b"]
# Characters that a task works on at a time.
BATCH_CHARS = 1 << 20
# One odd multiplier for each of a signature's hash functions.
FACTORS = scramble(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def lines(docs: DataFrame) -> DataFrame:
    """Every line with its `doc_id`, `text_a` (the text's hash), `at` (number in the document) and 128-bit hash."""
    split = F.posexplode(F.split("text", "\n")).alias("at", "line")
    return docs.select("doc_id", F.xxhash64("text").alias("text_a"), split).select(
        "doc_id", "text_a", "at", "line", F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), "line").alias("line_b")
    )


def character_sets(texts: list[str]) -> np.ndarray:
    """The distinct shingles of several lines in ascending order, each as its line's number above its hash.

    A line of fewer than five characters has one shingle, all of it.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    padded = np.maximum(lengths, SHINGLE_CHARS)
    chars = np.frombuffer("".join(text.ljust(SHINGLE_CHARS, "\n") for text in texts).encode("utf-32-le"), np.uint32)
    runs = len(chars) - SHINGLE_CHARS + 1
    if runs < 1:
        return np.empty(0, np.uint64)
    hashes = np.zeros(runs, np.uint64)
    for step in range(SHINGLE_CHARS):
        hashes *= MIXERS[2]
        hashes += chars[step : step + runs]
    owners = np.repeat(np.arange(len(texts), dtype=np.uint64), padded)
    # Runs that would reach into the next line are none.
    within = owners[:runs] == owners[SHINGLE_CHARS - 1 :]
    found = np.sort((owners[:runs][within] << HASH_BITS) | (scramble(hashes[within]) >> (np.uint64(64) - HASH_BITS)))
    return found[np.append(True, found[1:] != found[:-1])]


def _in_slices(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[pa.RecordBatch, list[list[str]]]]:
    """Slices of about BATCH_CHARS characters, with the texts of the named columns."""
    for batch in batches:
        texts = [batch[name].to_pylist() for name in names]
        total = np.cumsum([sum(map(len, row)) for row in zip(*texts)]) // BATCH_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(total)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start), [column[start:end] for column in texts]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, (texts,) in _in_slices(batches, "line"):
        found = character_sets(texts)
        owners = (found >> HASH_BITS).astype(np.int64)
        sizes = np.bincount(owners, minlength=len(texts))
        starts, hashes = np.cumsum(sizes) - sizes, found.astype(np.uint32)
        least = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in FACTORS], 1)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS))
        for row in range(ROWS):
            keys = scramble(keys * MIXERS[2] + least[:, row::ROWS])
        # Every shingle flips a bit, so two sketches differ in at most as many bits as the sets in shingles.
        bits = SKETCH_LONGS * 64
        flipped = np.bincount(owners * bits + hashes % bits, minlength=len(texts) * bits) & 1
        sketches = np.packbits(flipped.astype(np.uint8), bitorder="little").view(np.int64)
        columns = [
            *(batch[name] for name in PLACE),
            pa.array(sizes.astype(np.int64)),
            lists(keys.view(np.int64).ravel(), np.full(len(texts), BANDS)),
            lists(sketches, np.full(len(texts), SKETCH_LONGS)),
        ]
        yield pa.RecordBatch.from_arrays(columns, [*PLACE, "size", "keys", "sketch"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines whose sets have a Jaccard similarity of at least 0.8."""
    for batch, texts in _in_slices(batches, "one", "other"):
        one, other = map(character_sets, texts)
        both = np.sort(np.concatenate([one, other]))
        common, *sizes = (
            np.bincount((found >> HASH_BITS).astype(np.int64), minlength=batch.num_rows)
            for found in (both[1:][both[1:] == both[:-1]], one, other)
        )
        alike = common * 9 >= (sizes[0] + sizes[1]) * 4
        yield batch.select(["a", "b"]).filter(pa.array(alike))


def _texts_of(docs: DataFrame, signed: DataFrame, ids: DataFrame) -> DataFrame:
    """The text of some lines, from the documents that hold them: `id` and `line`."""
    wanted = stored(rows_named(signed, ids, "id").select("id", "doc_id", "text_a", "at"), "wanted-lines")
    holders = stored(wanted.select("doc_id").distinct(), "holders")
    found = lines(rows_named(docs, holders, "doc_id")).join(sent_if_few(wanted), ["doc_id", "text_a", "at"])
    return stored(found.select("id", "line").dropDuplicates(["id"]), "line-texts")


def line_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All lines with a visible character, and the classes of equal and similar ones among them.

    The first table holds each line's place and hash. The second holds, for every hash
    that occurs twice or has a similar line, `line_a`, `line_b`, `class_id` and
    `first_doc`, the smallest doc_id of the class.
    """
    visible = lines(docs).filter(F.col("line").rlike(r"\S")).select(*PLACE, "line")
    schema = "doc_id long, text_a long, at int, line_a long, line_b long, size long, keys array<long>, sketch array<long>"
    signed = stored(visible.mapInArrow(_signed, schema).withColumn("id", F.monotonically_increasing_id()), "signed-lines")
    # One line stands for all that are equal to it.
    distinct = stored(
        signed.groupBy("line_a", "line_b").agg(
            F.min("id").alias("id"), F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n")
        ),
        "distinct-lines",
    )
    repeats = stored(signed.select("id").join(sent_if_few(distinct.select("id")), "id", "left_anti"), "repeated-lines")
    items = rows_named(signed, repeats, "id", "left_anti").select("id", "size", "keys", "sketch")

    def similar(pairs: DataFrame) -> DataFrame:
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "likely-lines")
        texts = _texts_of(docs, signed, ids)
        one, other = (texts.select(F.col("id").alias(end), F.col("line").alias(name)) for end, name in (("a", "one"), ("b", "other")))
        return pairs.join(one, "a").join(other, "b").mapInArrow(_alike, "a long, b long")

    classes = similar_classes(items, similar, SKETCH_LONGS)
    known = distinct.join(classes, "id", "left").filter((F.col("n") > 1) | F.col("class_id").isNotNull()).select(
        "line_a", "line_b", "first_doc", F.coalesce("class_id", "id").alias("class_id")
    )
    firsts = known.groupBy("class_id").agg(F.min("first_doc").alias("first_doc"))
    return signed.select(*PLACE), stored(known.drop("first_doc").join(firsts, "class_id"), "line-classes")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The numbers of the lines to remove, as an array `repeats` per `doc_id` and `text_a`.

    Of each class, the first line of the document with the smallest doc_id stays.
    """
    placed, classes = line_classes(docs)
    first_at = F.min("at").over(Window.partitionBy("doc_id", "text_a", "class_id"))
    return (
        placed.join(sent_if_few(classes), ["line_a", "line_b"])
        .select("doc_id", "text_a", "at", "class_id", "first_doc")
        .repartition("doc_id")
        .withColumn("first_at", first_at)
        .filter((F.col("doc_id") != F.col("first_doc")) | (F.col("at") != F.col("first_at")))
        .groupBy("doc_id", "text_a")
        .agg(F.collect_set("at").alias("repeats"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with one line kept of every group of similar lines.

    Reads `doc_id` and `text`; keeps all columns and rows, and adds
    `n_removed`. Lines are similar if the Jaccard similarity of their
    five-character shingles is at least 0.8, and groups are connected by such links.
    Lines without a visible character stay. Equal rows lose the same lines; of rows
    with one doc_id and different texts, each keeps its own first line of a group. A document whose every line repeats an earlier one is
    left with an empty text; null texts stay null; an empty table gives no rows.
    """
    split = F.split("text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_repeats"))
    kept = F.array_join(F.transform("_places", lambda at: F.get(F.col("_lines"), at)), "\n")
    repeats = stored(repeated_lines(docs).select(*(F.col(x).alias(f"_{x}") for x in ("doc_id", "text_a", "repeats"))), "repeats")
    # Documents stay where they lie as long as the numbers of all repeated lines fit into every task.
    if (repeats.agg(F.sum(F.size("_repeats") + 1)).first()[0] or 0) <= BROADCAST_IDS:
        repeats = F.broadcast(repeats)
    return (
        docs.join(repeats, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_a")), "left")
        .withColumn("_lines", F.when(F.col("_repeats").isNotNull(), split))
        .withColumn("_places", F.when(F.col("_repeats").isNotNull(), places))
        .withColumn("text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(kept))
        .select(*docs.columns, F.coalesce(F.size("_repeats"), F.lit(0)).alias("n_removed"))
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the lines they still have, and how many were removed."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_removed", "text")
