"""From raw documents to training tokens.

Low-quality documents go first, then lines and documents that repeat others; the
sources of what is left are mixed to their target weights and encoded. Each stage
takes (spark, docs, folder) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.byte_bpe import encoded_documents
from storelens.llm.document_copies import without_copies
from storelens.llm.line_copies import without_repeated_lines
from storelens.llm.mixing import mixed_documents
from storelens.llm.tables import corpus_table, stored
from storelens.llm.text_quality import good_documents


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs`, with n_chars following the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with one line kept of each group of similar ones."""
    return _like(without_repeated_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row for each document and pass in which the mix takes words from it."""
    return _like(mixed_documents(docs), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the mixed texts."""
    return encoded_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in a folder, each written before the next reads it."""
    docs = corpus_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = stored(docs, f"corpus-stage-{number}")
    return docs
