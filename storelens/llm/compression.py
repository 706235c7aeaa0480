"""Rejecting repetitive or random text by how well it compresses.

Prose compresses to a narrow band of its size that depends on its length.
Repetition falls below the band; random characters and encoded data lie above it.
Whole documents and their fixed-size chunks are compared with limits for their
length, next to plain counts of words, symbols and repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession

from storelens.llm.tables import corpus_table

# From this many bytes on: the smallest and largest share of its size that good
# text compresses to. Shorter texts are mostly the compressor's own header.
LIMITS = ((0, 0.0, 9.0), (200, 0.35, 0.95), (1000, 0.28, 0.74), (4000, 0.25, 0.7), (16000, 0.22, 0.65))
CHUNK_BYTES = 4096
# The share of a document in chunks outside their limits from which it is rejected.
BAD_CHUNKS = 0.25
LEVEL = 3
WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def outside(n_bytes: int, ratio: float) -> bool:
    """Whether a text of this length compresses worse or better than its limits."""
    _, low, high = next(x for x in reversed(LIMITS) if n_bytes >= x[0])
    return not low <= ratio <= high


def judge(text: str, compress) -> tuple:
    data = text.encode("utf-8", "replace")
    words = data.split()  # splits at the six ASCII space characters only
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    ratio = len(compress(data)) / len(data) if data else 0.0
    # The last chunk may be shorter, so chunks count by their bytes.
    chunks = [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    bad = sum(len(x) for x in chunks if outside(len(x), len(compress(x)) / len(x))) / max(1, len(data))
    kept = not (failed or outside(len(data), ratio) or bad >= BAD_CHUNKS)
    word_chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    return len(words), word_chars, symbols, repeated_lines(data), repeats, failed, kept, ratio, bad


def _judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    names = [x.split()[0] for x in SCHEMA.split(", ")][1:]
    for batch in batches:
        out = pd.DataFrame([judge(text or "", compress) for text in batch["text"]], columns=names)
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def compression_rules(docs: DataFrame) -> DataFrame:
    """Judge every document by its counts and compression ratios.

    Reads `doc_id` and `text`. Returns one row per input row: `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`
    (under ten words, or over a fifth of them in repeated five-word windows),
    `kept`, the whole text's `ratio` and the share of its bytes in `bad_chunks`. A null or
    empty text has no words and isn't kept. Repeated rows are each judged; an
    empty table gives no rows.
    """
    return docs.select("doc_id", "text").mapInPandas(_judged, SCHEMA)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their compression verdict."""
    return compression_rules(corpus_table(spark, folder, "documents"))
