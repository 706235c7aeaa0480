"""Phrases of two to five words that occur together far more often than by chance, per language.

Counts come from sorting pointers to word suffixes with a multikey quicksort. It splits
suffixes three ways by one word at a time; those equal to the pivot word share one more
word, so the size of such a part is the count of a phrase, and it is sorted on by the
next word. Parts that are too small to hold a frequent phrase are abandoned.

A part can only be abandoned where all suffixes with its first words lie together.
Words and then pairs are therefore counted over the whole corpus first. Suffixes are
cut where a pair is too rare, and what is left is dealt out by its first three words:
a few percent of all positions. Which words and pairs are frequent is told to the
tasks by a bitmap of fixed size. Where it errs, a task only does more work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.document_copies import MIXERS, scramble
from storelens.llm.tables import corpus_table, stored

LONGEST = 5
LEAST, FIRST = 100, 2000
NO_LANGUAGE = "und"
# Lower case for A to Z, a full stop for all that ends a piece, a space for a tab.
ENDS = b".,;:!?\n\x0b\x0c\r"
FORMS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(ENDS))
# Bytes of text that a task works on at a time.
BATCH_BYTES = 1 << 22
# Bits of a bitmap of frequent words or pairs: 8 MB.
BITS = 1 << 26
BITS_PER_ROW = 1 << 15
# Suffixes that one task sorts.
SUFFIXES = 1 << 19
WORDS = [f"w{i}" for i in range(LONGEST)]


def _mark(*keys: np.ndarray | np.uint64) -> np.ndarray:
    """One number for a sequence of numbers."""
    mark = np.uint64(0)
    for key in keys:
        mark = scramble(np.atleast_1d(mark * MIXERS[2] + key))
    return mark


def _key(words: list[bytes]) -> np.ndarray:
    """Numbers for words; 0 stands for the end of a piece."""
    return np.maximum(pd.util.hash_array(np.array(words, dtype=object), categorize=False), 1)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, list[bytes], np.ndarray, np.ndarray]]:
    """For each language in a slice of texts: its name and number, its distinct words, their keys, and the words in order.

    Words in order are places in the other two; the end of a piece is a word of its own, with the key 0.
    """
    for batch in batches:
        texts, langs = batch["text"].cast(pa.large_binary()), batch["lang"].to_numpy(zero_copy_only=False)
        slices = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
        for _, rows in pd.Series(np.arange(len(langs))).groupby([slices, langs]):
            own = texts.take(pa.array(rows.to_numpy())).to_pylist()
            data = b".".join([b"", *own, b""]).translate(FORMS).replace(b".", b" . ")
            coded = pa.array(data.split(), pa.binary()).dictionary_encode()
            words = coded.dictionary.to_pylist()
            keys = np.where(np.array(words, dtype=object) == b".", np.uint64(0), _key(words))
            lang = langs[rows.iloc[0]]
            yield lang, _key([lang.encode()])[0], words, keys, coded.indices.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, number, words, keys, order in _tokens(batches):
        real = keys > 0
        columns = {
            "lang": pa.array([lang] * int(real.sum()), pa.string()),
            "key": keys[real].view(np.int64),
            "mark": _mark(number, keys[real]).view(np.int64),
            "word": pa.array([word.decode() for word, wanted in zip(words, real) if wanted], pa.string()),
            "n": np.bincount(order, minlength=len(words))[real],
        }
        yield pa.RecordBatch.from_pydict(columns)


def _known(bitmap: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bits = marks % np.uint64(BITS)
    return (bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pair_marks(keys: np.ndarray, number: np.uint64, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two words that may be frequent follow each other, and the pairs' marks."""
    at = np.flatnonzero(frequent[:-1] & frequent[1:])
    return at, _mark(number, keys[at], keys[at + 1])


def _count_pairs(words: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, number, _, keys, order in _tokens(batches):
            frequent = (keys > 0) & _known(words, _mark(number, keys))
            marks, counts = np.unique(_pair_marks(keys[order], number, frequent[order])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(counts)], ["mark", "n"])

    return run


def _suffixes(words: np.ndarray, pairs: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Suffixes up to the first rare pair, equal ones together, with 0 after their end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, number, _, keys, order in _tokens(batches):
            frequent = (keys > 0) & _known(words, _mark(number, keys))
            keys = np.append(keys[order], np.zeros(LONGEST, np.uint64))
            at, marks = _pair_marks(keys, number, np.append(frequent[order], np.zeros(LONGEST, bool)))
            goes_on = np.zeros(len(keys), bool)
            goes_on[at] = _known(pairs, marks)
            starts = np.flatnonzero(goes_on)
            columns, going = [keys[starts]], np.ones(len(starts), bool)
            for step in range(1, LONGEST):
                going = going & goes_on[starts + step - 1]
                columns.append(np.where(going, keys[starts + step], np.uint64(0)))
            found = pd.DataFrame({name: column.view(np.int64) for name, column in zip(WORDS, columns)})
            counted = found.groupby(WORDS, sort=False).size().reset_index(name="n")
            langs = pa.array([lang] * len(counted), pa.string())
            yield pa.RecordBatch.from_arrays([langs, *(pa.array(counted[name]) for name in counted)], ["lang", *WORDS, "n"])

    return run


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Every prefix that occurs at least so often: a suffix that has it, its length and its count.

    A multikey quicksort: pointers are split three ways by the word at one depth, and
    those equal in it are sorted on by the next. A suffix ends at the word 0.
    """
    found, parts = [], [(np.arange(len(suffixes)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if counts[pointers].sum() < least:
            continue
        words = suffixes[pointers, depth]
        pivot = words[len(words) // 2]
        parts += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        equal = pointers[words == pivot]
        count = int(counts[equal].sum())
        if pivot != 0 and count >= least:
            found.append((int(equal[0]), depth + 1, count))
            if depth + 1 < suffixes.shape[1]:
                parts.append((equal, depth + 1))
    return found


def _sorted_suffixes(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Frequent phrases of three and more words among the suffixes of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).to_pandas() if (batches := list(batches)) else pd.DataFrame()
        for lang, own in rows.groupby("lang") if len(rows) else ():
            suffixes = own[WORDS].to_numpy()
            phrases = [
                (lang, suffixes[at, :length].tolist(), count)
                for at, length, count in frequent_prefixes(suffixes, own["n"].to_numpy(), least)
                if length > 2
            ]
            columns = zip(*phrases) if phrases else ([], [], [])
            types = (pa.string(), pa.list_(pa.int64()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, types)], ["lang", "words", "n"])

    return run


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A bitmap of the marks in a table, of the same size for any number of them."""
    bit = F.pmod(F.col("mark"), F.lit(BITS)) + 1
    rows = (
        frequent.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("place"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in rows.collect():
        start = (row["place"] - 1) * BITS_PER_ROW // 8
        bitmap[start : start + BITS_PER_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words per language (`lang`, `total`), the frequent words, and all frequent phrases.

    The second table holds `lang`, `key` and `word`, the third `lang`, `words` (the keys
    of one to LONGEST words) and `n`.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(
        texts.mapInArrow(_count_words, "lang string, key long, mark long, word string, n long")
        .groupBy("lang", "key", "mark", "word")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    often = F.col("n") >= least
    known_words = _bitmap(words.filter(often))
    pairs = texts.mapInArrow(_count_pairs(known_words), "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
    known_pairs = _bitmap(stored(pairs.filter(often), "frequent-pairs"))
    columns = ", ".join(f"{name} long" for name in WORDS)
    suffixes = stored(texts.mapInArrow(_suffixes(known_words, known_pairs), f"lang string, {columns}, n long"), "suffixes")
    singles = words.filter(often).select("lang", F.array("key").alias("words"), "n")
    doubles = suffixes.groupBy("lang", *WORDS[:2]).agg(F.sum("n").alias("n")).filter(often)
    longer = suffixes.filter(F.col(WORDS[2]) != 0)
    dealt = longer.repartition(longer.count() // SUFFIXES + longer.sparkSession.sparkContext.defaultParallelism, "lang", *WORDS[:3])
    phrases = (
        singles.unionByName(doubles.select("lang", F.array(*WORDS[:2]).alias("words"), "n"))
        .unionByName(dealt.mapInArrow(_sorted_suffixes(least), "lang string, words array<long>, n long"))
    )
    return totals, words.filter(often).select("lang", "key", "word"), stored(phrases, "frequent-phrases")


def _part(start: Column | int, length: Column) -> Column:
    return F.slice("words", F.lit(start) if isinstance(start, int) else start, length)


def _scored(candidates: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Candidates with their lowest-scoring cut: its score, and the counts `l` and `r` of both parts."""
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("first", _part(1, F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.size("words") - F.col("k")))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("words").alias(part), F.col("n").alias(count)), ["lang", part])
    # Decimals of 38 digits, as the products may pass 64 bits; div is exact.
    score = F.expr(
        "cast(1000 * a as decimal(19, 0)) * cast(total as decimal(18, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"
    )
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.join(F.broadcast(totals), "lang").groupBy("lang", "words", "a", "total").agg(lowest).select(
        "lang", "words", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def _inner_phrases(candidates: DataFrame) -> DataFrame:
    """Phrases inside longer candidates, with the highest count of these."""
    longer = candidates.filter(F.size("words") > 2)
    lengths = longer.withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = lengths.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    return inner.groupBy("lang", _part(F.col("start"), F.col("length")).alias("words")).agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, least: int = LEAST, first: int = FIRST) -> DataFrame:
    """The phrases of every language that score highest by how much more often they occur than their parts suggest.

    Reads `lang` (null: und) and `text` (null: empty). A to Z count as lower case;
    phrases never pass a punctuation mark or line end. A phrase's score is 1000 times
    its count `a` times the language's words `n`, over the counts `l` and `r` of its two
    parts, at the cut that gives the lowest score. Phrases that only occur inside a
    longer one are left out. Returns the `first` of each `lang` with `rank`, `phrase`,
    `a`, `l`, `r`, `n` and `score`; ties go to the more frequent, then to the first in
    byte order. Repeated rows count each; an empty table gives no rows.
    """
    totals, words, phrases = phrase_counts(docs, least)
    candidates = phrases.filter(F.size("words") > 1).withColumnRenamed("n", "a")
    kept = candidates.join(_inner_phrases(candidates), ["lang", "words"], "left").filter(
        F.coalesce(F.col("longer") < F.col("a"), F.lit(True))
    )
    scored = stored(_scored(kept.drop("longer"), phrases, totals), "scored-phrases")
    spelled = (
        scored.select("lang", "words", F.posexplode("words").alias("at", "key"))
        .join(words, ["lang", "key"])
        .groupBy("lang", "words")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(spelled, ["lang", "words"])
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= first)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocations_of_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of each language in the stored documents."""
    return collocations(corpus_table(spark, folder, "documents"))
