"""A quality classifier that needs no labels.

Simple heuristics each vote good, bad or nothing on a document. They overlap and
err, and nobody says how often: expectation-maximisation estimates each one's
accuracy from how they agree. The resulting probabilities label a bounded sample of
documents, on which a linear model over hashed text features is trained, and the
model scores every document.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import corpus_table, stored

SPACES = r"\x20\x09-\x0D"
# Documents that the linear model is trained on, and the length of its feature vector.
TRAINING_ROWS = 20_000
FEATURES = 1 << 14
LEAST_SCORE = 0.5
GOOD, BAD, NO_VOTE = 1, 0, 2
EM_ROUNDS = 200
# The heuristics' limits are set so that each is wrong on at most so much good text.
FALSE_ALARMS = 0.01


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(NO_VOTE).cast("int")


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def with_votes(docs: DataFrame) -> DataFrame:
    """`doc_id`, the non-null `text`, its `words` and the heuristics' `votes`."""
    text, words, chars = F.col("text"), F.col("words"), F.greatest(F.length("text"), F.lit(1))
    n, distinct = F.col("n_words"), F.size(F.array_distinct("words"))
    repeats = F.size(F.filter(F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: a == b), lambda x: x))
    symbols = (F.length(text) - F.length(F.translate(text, "#*$%&|<>{}=\\~^@_", ""))) / chars
    capitals = _count(text, "[A-ZÀ-ÞА-ЯΑ-Ω]+") / chars
    ends = _count(text, r"[.!?。]+") / F.greatest(n, F.lit(1))
    length = chars / F.greatest(n, F.lit(1))
    votes = [
        _vote(symbols < 0.005, symbols > 0.03),
        _vote(capitals < 0.1, (chars >= 40) & (capitals > 0.3)),
        _vote((n >= 30) & (distinct > 3 * F.sqrt(n)), (n >= 30) & (distinct < 1.5 * F.sqrt(n))),
        _vote((n >= 30) & (repeats < 0.05 * n), repeats > 0.2 * n),
        _vote((n >= 30) & ends.between(0.01, 0.4), (n >= 30) & ~ends.between(0.001, 0.9)),
        _vote((n >= 10) & length.between(3, 12), (n >= 10) & ~length.between(2, 25)),
    ]
    split = F.filter(F.split("text", f"[{SPACES}]+"), lambda x: x != "")
    return (
        docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", split)
        .withColumn("n_words", F.size("words"))
        .select("doc_id", "text", "words", "n_words", F.array(*votes).alias("votes"))
    )


def posterior(votes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The chance that documents with each vote pattern are good.

    votes: one pattern per line; rows: how many documents have it. Bad text comes in
    kinds, and each heuristic is made for one of them. So documents are good or of
    one of as many bad kinds, and every heuristic has an error rate for each. The
    chances given the rates and the rates given the chances are computed in turn,
    starting from the kinds that the bad votes name. Not voting says nothing.
    """
    bad = (votes == BAD).astype(float)
    named = bad / np.maximum(bad.sum(1, keepdims=True), 1)
    chances = np.column_stack([1 - 0.9 * named.sum(1), 0.9 * named])
    for _ in range(EM_ROUNDS):
        weights = chances * rows[:, None]
        logs = np.tile(np.log((weights.sum(0) + 1) / (rows.sum() + len(weights.T))), (len(votes), 1))
        for column in votes.T:
            seen = np.stack([weights[column == vote].sum(0) for vote in (BAD, GOOD)]) + 1.0
            alarms = seen[0] / seen.sum(0)
            alarms[0] = min(alarms[0], FALSE_ALARMS)
            logs += np.vstack([np.log(alarms), np.log(1 - alarms), np.zeros(len(alarms))])[column]
        chances = np.exp(logs - logs.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
    return chances[:, 0]


def _features() -> Column:
    """Hashable marks of a text: the shape of each word, and words that repeat the one before."""
    shape = F.col("text")
    for pattern, mark in ((r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{Lu}+", "A"), ("[0-9]+", "0")):
        shape = F.regexp_replace(shape, pattern, mark)
    pairs = F.zip_with("words", F.slice("words", 2, 1 << 30), lambda a, b: F.when(a == b, "same"))
    return F.concat(F.split(shape, f"[{SPACES}]+"), F.filter(pairs, lambda x: x.isNotNull()))


def _measures() -> Column:
    """What shares of word shapes can't tell: few distinct words, repeated five-word windows, odd word lengths."""
    n, windows = F.col("n_words"), F.greatest(F.col("n_words") - 4, F.lit(0))
    distinct = F.size(F.array_distinct("words"))

    def hashed(words: Column) -> Column:
        starts = F.slice(words, F.lit(1), windows)
        return F.transform(starts, lambda x, at: F.xxhash64(x, *(F.get(words, at + i) for i in range(1, 5))))

    # Within the outer transform the text is split once, not once for every window.
    repeated = windows - F.size(F.array_distinct(F.transform(F.array("words"), hashed)[0]))
    length = F.length("text") / F.greatest(n, F.lit(1))
    marks = [
        *((n >= 30) & (distinct < most * F.sqrt(n)) for most in (1.5, 3)),
        *(repeated > share * windows for share in (0.2, 0.5)),
        *((n >= 10) & (length < least) for least in (2, 3)),
        *(length > most for most in (12, 25)),
    ]
    return array_to_vector(F.array(*(mark.cast("double") for mark in marks)))


def train_quality_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel:
    """Fit the scorer on the `rows` documents whose ids hash lowest.

    The votes of all documents count for the heuristics' error rates. Raises
    ValueError if there are no documents.
    """
    voted = stored(
        with_votes(docs).filter(F.col("n_words") > 0).select("doc_id", "votes"), "quality-votes"
    )
    # At most 3 ** 6 patterns, whatever the number of documents.
    patterns = voted.groupBy("votes").agg(F.count(F.lit(1)).alias("rows")).collect()
    if not patterns:
        raise ValueError("no document has a word to learn from")
    good = posterior(np.array([x["votes"] for x in patterns]), np.array([x["rows"] for x in patterns], dtype=float))
    chances = F.create_map(
        *chain.from_iterable(
            (F.lit(",".join(map(str, x["votes"]))), F.lit(float(chance))) for x, chance in zip(patterns, good)
        )
    )
    sample = stored(
        voted.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .select("doc_id", F.element_at(chances, F.array_join(F.col("votes").cast("array<string>"), ",")).alias("good")),
        "quality-sample",
    )
    sampled = docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    texts = with_votes(sampled).select("doc_id", _features().alias("features_text"), _measures().alias("measures"))
    labelled = stored(
        texts.join(F.broadcast(sample), "doc_id").select(
            "features_text",
            "measures",
            (F.col("good") > 0.5).cast("double").alias("label"),
            F.abs(F.col("good") * 2 - 1).alias("sure"),
        ),
        "quality-labels",
    )
    return Pipeline(
        stages=[
            HashingTF(inputCol="features_text", outputCol="counts", numFeatures=FEATURES),
            Normalizer(inputCol="counts", outputCol="shares"),
            VectorAssembler(inputCols=["shares", "measures"], outputCol="features"),
            LogisticRegression(weightCol="sure", regParam=1e-6, maxIter=100, standardization=False),
        ]
    ).fit(labelled)


def score_quality(docs: DataFrame) -> DataFrame:
    """The chance that each document is good text, and whether it is `kept`.

    Reads `doc_id` and `text`. Returns `doc_id`, `score` and `kept`, one row per
    input row. Documents without a word (null, empty, blank) score 0; an empty table
    gives no rows.
    """
    words = with_votes(docs)
    if words.filter(F.col("n_words") > 0).isEmpty():
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    model = train_quality_model(docs)
    scored = model.transform(
        words.select("doc_id", "n_words", _features().alias("features_text"), _measures().alias("measures"))
    )
    score = F.when(F.col("n_words") > 0, F.get(vector_to_array("probability"), F.lit(1))).otherwise(0.0)
    return scored.select("doc_id", score.alias("score"), (score >= LEAST_SCORE).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    kept = score_quality(docs).filter("kept").select("doc_id")
    return docs.join(kept.distinct(), "doc_id", "left_semi")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_quality(corpus_table(spark, folder, "documents"))
