"""Near-copies among documents, by weighted MinHash over five-word shingles.

Each shingle weighs 1 + ln(count). It sends arrivals of a Poisson process whose rate
is its weight to random registers, and each register remembers the first arrival's
shingle. The chance that two documents agree in a register is the probability
Jaccard similarity of their shingle weights. A shingle stops once its next arrival
comes later than the last register's first one. Documents that agree in a whole band
of registers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.linking import similar_classes, with_similar_sets
from storelens.llm.tables import corpus_table, once_each, rows_named, stored

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
SPACES = r"\x20\x09-\x0D"
# Longs in a document's sketch, a bitmap of its shingles.
SKETCH_LONGS = 16
# Words that a task works on at a time.
BATCH_WORDS = 1 << 19
MIXERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal ones stay equal."""
    x = (x ^ (x >> np.uint64(30))) * MIXERS[0]
    x = (x ^ (x >> np.uint64(27))) * MIXERS[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: Column) -> Column:
    """The hash of every word, a word being what stands between ASCII white space."""
    words = F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+")
    return F.transform(F.filter(words, lambda x: x != ""), lambda x: F.xxhash64(x))


def word_windows(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document number and hash of every run of five words, repeated ones included.

    A document of fewer than five words has one run, all of it.
    """
    padded = np.where(lengths > 0, np.maximum(lengths, SHINGLE_WORDS), 0)
    ends = np.cumsum(padded)
    spread = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    shift = np.repeat((ends - padded) - (np.cumsum(lengths) - lengths), lengths)
    spread[np.arange(len(words)) + shift] = words.view(np.uint64)
    per_doc = np.maximum(padded - SHINGLE_WORDS + 1, 0)
    docs = np.repeat(np.arange(len(lengths)), per_doc)
    starts = np.arange(len(docs)) + np.repeat((ends - padded) - (np.cumsum(per_doc) - per_doc), per_doc)
    hashes = np.zeros(len(docs), dtype=np.uint64)
    for step in range(SHINGLE_WORDS):
        hashes = scramble(hashes * MIXERS[2] + spread[starts + step])
    return docs, hashes


def shingles(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of several documents: document number, hash and count."""
    docs, hashes = word_windows(words, lengths)
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    first = np.ones(len(docs), dtype=bool)
    first[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(first)
    return docs[at], hashes[at], np.diff(np.append(at, len(docs)))


def signatures(docs: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n_docs: int) -> np.ndarray:
    """One row of registers per document, each with the shingle that arrived there first."""
    times = np.full(n_docs * REGISTERS, np.inf)
    holders = np.zeros(n_docs * REGISTERS, dtype=np.uint64)
    weights, arrived = 1 + np.log(counts), np.zeros(len(docs))
    made, step = 0, 1
    while len(docs):
        # The next arrivals of every shingle still running, twice as many each time.
        turns = np.arange(made + 1, made + step + 1, dtype=np.uint64) * MIXERS[2]
        drawn = scramble(hashes[:, None] + turns)
        gaps = -np.log((drawn >> np.uint64(11)) * 2.0**-53 + 2.0**-54)
        arrivals = arrived[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        places = docs[:, None] * REGISTERS + (scramble(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        sooner = arrivals < times[places]
        at, when = places[sooner], arrivals[sooner]
        who = np.broadcast_to(hashes[:, None], places.shape)[sooner]
        latest_first = np.argsort(-when)
        times[at[latest_first]], holders[at[latest_first]] = when[latest_first], who[latest_first]
        arrived = arrivals[:, -1]
        running = arrived < times.reshape(n_docs, REGISTERS).max(axis=1)[docs]
        docs, hashes, weights, arrived = docs[running], hashes[running], weights[running], arrived[running]
        made, step = made + step, min(step * 2, 64)
    return holders.reshape(n_docs, REGISTERS)


def bands(registers: np.ndarray) -> np.ndarray:
    """One number per band, equal if all its registers are."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), BANDS))
    for row in range(ROWS):
        keys = scramble(keys * MIXERS[2] + registers[:, row::ROWS])
    return keys.view(np.int64)


def sketches(docs: np.ndarray, hashes: np.ndarray, n_docs: int) -> np.ndarray:
    """One bitmap per document, in which each of its shingles flips a bit.

    Two bitmaps differ in at most as many bits as the sets differ in shingles, however
    long the documents are.
    """
    bitmaps = np.zeros(n_docs * SKETCH_LONGS, dtype=np.uint64)
    places = docs * SKETCH_LONGS + ((hashes >> np.uint64(6)) % np.uint64(SKETCH_LONGS)).astype(np.int64)
    np.bitwise_xor.at(bitmaps, places, np.uint64(1) << (hashes & np.uint64(63)))
    return bitmaps.view(np.int64)


def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of about BATCH_WORDS words, with the words and the number of them per row."""
    for batch in batches:
        ends = batch["words"].offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + BATCH_WORDS, side="right")) - 1)
            words = batch["words"].values.to_numpy()[ends[start] : ends[end]]
            yield batch.slice(start, end - start), words, np.diff(ends[start : end + 1])
            start = end


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words, lengths in in_batches(batches):
        docs, hashes, counts = shingles(words, lengths)
        keys = bands(signatures(docs, hashes, counts, len(lengths)))
        sizes = np.bincount(docs, minlength=len(lengths)).astype(np.int64)
        columns = [batch["doc_id"], batch["text_a"], batch["text_b"], pa.array(sizes)]
        keys = lists(keys.ravel(), np.full(len(lengths), BANDS))
        sketch = lists(sketches(docs, hashes, len(lengths)), np.full(len(lengths), SKETCH_LONGS))
        names = ["doc_id", "text_a", "text_b", "size", "keys", "sketch"]
        yield pa.RecordBatch.from_arrays([*columns, keys, sketch], names)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, words, lengths in in_batches(batches):
        docs, hashes, _ = shingles(words, lengths)
        found = lists(hashes.view(np.int64), np.bincount(docs, minlength=len(lengths)))
        yield pa.RecordBatch.from_arrays([batch["id"], found], ["id", "elements"])


def document_classes(docs: DataFrame) -> DataFrame:
    """The class of near-copies that every document belongs to.

    Reads `doc_id` (unique) and `text`. Documents are linked if the Jaccard
    similarity of their distinct five-word shingles is at least 0.8, and classes are
    the connected groups of links. Returns `doc_id` and `class_id`, the smallest
    doc_id of the class, one row per input row. Equal texts are always in one class.
    Documents without a word (null, empty, blank) are alone; an empty table gives no
    rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    text = F.coalesce("text", F.lit(""))
    signed = stored(
        texts.select(
            "doc_id", F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"), word_hashes(text).alias("words")
        ).mapInArrow(_signed, "doc_id long, text_a long, text_b long, size long, keys array<long>, sketch array<long>"),
        "document-signatures",
    )
    with_words = signed.filter(F.col("size") > 0)
    # Equal texts are one item from here on.
    firsts = stored(
        with_words.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("first_id")), "distinct-texts"
    )
    items = stored(
        rows_named(with_words, firsts.select(F.col("first_id").alias("doc_id")), "doc_id").select(
            F.col("doc_id").alias("id"), "size", "keys", "sketch"
        ),
        "distinct-documents",
    )

    def sets_of(ids: DataFrame) -> DataFrame:
        wanted = rows_named(texts, ids.withColumnRenamed("id", "doc_id"), "doc_id")
        return wanted.select(F.col("doc_id").alias("id"), word_hashes(F.col("text")).alias("words")).mapInArrow(
            _shingle_sets, "id long, elements array<long>"
        )

    classes = similar_classes(items, lambda pairs: with_similar_sets(pairs, sets_of), SKETCH_LONGS)
    named = firsts.join(classes.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "text_a", "text_b", F.coalesce("class_id", "first_id").alias("class_id")
    )
    copies = with_words.select("doc_id", "text_a", "text_b").join(named, ["text_a", "text_b"])
    alone = signed.filter(F.col("size") == 0).select("doc_id", F.col("doc_id").alias("class_id"))
    return copies.select("doc_id", "class_id").unionByName(alone)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one kept of each class, the one with the smallest doc_id.

    Of rows that repeat a doc_id, one stays.
    """
    classes = stored(document_classes(docs), "document-classes")
    dropped = stored(classes.filter(F.col("doc_id") != F.col("class_id")).select("doc_id").distinct(), "dropped-documents")
    repeated = stored(classes.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-documents")
    return once_each(rows_named(docs, dropped, "doc_id", "left_anti"), repeated, ["doc_id"])


def classes_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document."""
    return document_classes(corpus_table(spark, folder, "documents"))
