"""Byte-level BPE encoding and decoding of texts of any length.

A text is halved until its pieces are short, the pieces are encoded, and
neighbours are joined up the tree. Tokens can differ only near a seam: between a
letter or digit and a following space or line break the split pattern always ends
one match and starts the next, so nothing beyond such a cut depends on what lies
before it. An encoded part therefore keeps the text before its first cut and after
its last one; a join encodes the two that meet at the seam. A part without any cut
stays text and grows with each join until a cut appears. The join is associative,
so the result is that of encoding the whole text at once. Decoding joins the bytes
of all tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import corpus_table

# How a text is split before merging; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 8192
# Encoded texts are handed back to Spark in batches of about so many characters.
BATCH_CHARS = 1 << 20
CUT = re.compile(r"(?<=[^\W_])[ \n]")


@dataclass
class Part:
    """An encoded stretch of text: `tokens` between the outermost cuts, text around them.

    Without a cut, `tokens` is None and all of the text is in `head`.
    """

    head: str
    tokens: list[int] | None = None
    tail: str = ""


@lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary stored as lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def last_cut(text: str) -> int:
    """Where the last cut lies, looking back in windows that double."""
    size = 64
    while True:
        start = max(0, len(text) - size)
        found = [m.start() for m in CUT.finditer(text, start)]
        if found or not start:
            return found[-1]
        size *= 2


def leaf(text: str, encode: Callable[[str], list[int]]) -> Part:
    first = CUT.search(text)
    if first is None:
        return Part(text)
    start, end = first.start(), last_cut(text)
    return Part(text[:start], encode(text[start:end]), text[end:])


def join(left: Part, right: Part, encode: Callable[[str], list[int]]) -> Part:
    """Join two neighbours by encoding what meets at their seam."""
    if left.tokens is None and right.tokens is None:
        return leaf(left.head + right.head, encode)
    if left.tokens is None:
        seam = leaf(left.head + right.head, encode)
        if seam.tokens is None:
            return Part(seam.head, right.tokens, right.tail)
        return Part(seam.head, seam.tokens + encode(seam.tail) + right.tokens, right.tail)
    if right.tokens is None:
        seam = leaf(left.tail + right.head, encode)
        if seam.tokens is None:
            return Part(left.head, left.tokens, seam.head)
        return Part(left.head, left.tokens + encode(seam.head) + seam.tokens, seam.tail)
    return Part(left.head, left.tokens + encode(left.tail + right.head) + right.tokens, right.tail)


def encode_tree(text: str, encode: Callable[[str], list[int]], leaf_chars: int = LEAF_CHARS) -> Part:
    if len(text) <= leaf_chars:
        return leaf(text, encode)
    middle = len(text) // 2
    return join(encode_tree(text[:middle], encode, leaf_chars), encode_tree(text[middle:], encode, leaf_chars), encode)


def encode_text(text: str, encode: Callable[[str], list[int]], leaf_chars: int = LEAF_CHARS) -> list[int]:
    """The token ids of a whole text."""
    whole = encode_tree(text, encode, leaf_chars)
    return encode(whole.head) + (whole.tokens or []) + encode(whole.tail)


def decode_tokens(tokens: list[int], decode: Callable[[list[int]], bytes], leaf_tokens: int = LEAF_CHARS) -> bytes:
    """The bytes of all tokens, joined up the same kind of tree."""
    if len(tokens) <= leaf_tokens:
        return decode(tokens)
    middle = len(tokens) // 2
    return decode_tokens(tokens[:middle], decode, leaf_tokens) + decode_tokens(tokens[middle:], decode, leaf_tokens)


def _round_trip(path: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoding(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                tokens, size, end = [], 0, start
                while end < batch.num_rows and size < BATCH_CHARS:
                    text = batch["text"][end].as_py() or ""
                    tokens.append(encode_text(text, code.encode_ordinary))
                    size, end = size + len(text), end + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, end - start),
                        pa.array(tokens, pa.list_(pa.int32())),
                        pa.array([decode_tokens(x, code.decode_bytes) for x in tokens], pa.binary()),
                    ],
                    ["doc_id", "tokens", "decoded"],
                )
                start = end

    return run


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Reads `doc_id` and `text`. Returns `doc_id`, `tokens` and the `decoded` bytes,
    one row per input row. `vocabulary` is a rank file that every worker can open;
    by default it is looked up in the folder named by TOKENIZER_DIR. A null text
    counts as empty and has no tokens; an empty table gives no rows.
    """
    typed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return typed.mapInArrow(_round_trip(vocabulary), "doc_id long, tokens array<int>, decoded binary")


def encoded_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded bytes per document."""
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded, as counts and digests."""
    return encoded_documents(corpus_table(spark, folder, "documents"))
