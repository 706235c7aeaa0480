"""Operators on single texts, against brute-force versions and exact round trips."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib

import pytest

from storelens.llm import byte_bpe, compression, personal_data, sharding

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([ -]?[0-9])+"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if right[kind]:
                out.append((m.start(), rank, m.end()))
    return sorted(out)


def test_personal_data_matches_plain_search(spark):
    # Made-up fragments that join into valid, broken and overlapping values.
    parts = ["1", "23", ".", " ", "-", "+", "@", "a", "x.y", "(", ")", "_", "é", "😀", "\n", "1.2.3.4", "a@b.c", "300.1.1.1"]
    parts += ["4539 1488 0343 6467", "+1 (017) 555-7713", "", "", "4539148803436467", ".."]
    rng = random.Random(7)
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(50))) for i in range(1500)}
    texts |= {-1: None, -2: "", -3: "a." * 9000 + "@" + "b." * 9000 + "c " + "1 " * 9000 + "1." * 9000}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in personal_data.find_personal_data(rows).collect():
        found = [(s.start, s.rank, s.end) for s in row.spans if s.kind in personal_data.BASE_KINDS]
        assert found == plain_spans(texts[row.doc_id] or ""), texts[row.doc_id][:200]


def test_accounts_and_tokens_need_checksum_and_context(spark):
    # Made up: an example account number, the same with a wrong digit, and a random token.
    texts = ["IBAN GB82WEST12345698765432 x", "IBAN GB83WEST12345698765432 x", "token = " + "ab12" * 10, "file " + "ab12" * 10]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["token"], 3: []}


def test_tree_encoding_equals_encoding_at_once():
    code = byte_bpe.encoding(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "word", "'s", "'", "12", "é", "日本", "😀", "...", "_", "\x85", "\x1c", " "]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randrange(60)))
        tokens = byte_bpe.encode_text(text, code.encode_ordinary, leaf_chars=4)
        assert tokens == code.encode_ordinary(text), repr(text)
        assert byte_bpe.decode_tokens(tokens, code.decode_bytes, 3) == text.encode()


def test_encoding_odd_documents(odd_documents, no_documents):
    rows = byte_bpe.encode_documents(odd_documents).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == texts
    assert byte_bpe.encode_documents(no_documents).isEmpty()


def test_compression_rejects_repetition_and_noise(spark, odd_documents, no_documents):
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(3000)]
    noise = " ".join("".join(map(chr, rng.choices(range(33, 127), k=40))) for _ in range(60))
    texts = [" ".join(words), "spam eggs " * 500, noise]
    judged = compression.compression_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {0: True, 1: False, 2: False}
    odd = {r.doc_id: r for r in compression.compression_rules(odd_documents).collect()}
    assert len(odd) == 7 and not odd[0].kept and odd[0].n_words == 0 and odd[6].n_repeat_words == 40000
    assert compression.compression_rules(no_documents).isEmpty()


def test_noise_after_the_last_full_chunk_is_judged(spark):
    # Made up: prose of one chunk, then encoded random bytes that don't fill another.
    rng = random.Random(6)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(3000))
    noise = base64.b64encode(rng.randbytes(3000)).decode()
    texts = [prose[:4096] + noise, prose[:8096], prose[:4096] + noise[:300]]
    judged = compression.compression_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {0: False, 1: True, 2: True}


def test_repeats_are_counted_once():
    words = b"a b c d e f a b c d e f g".split()
    assert compression.repeated_words(words) == 12
    assert compression.repeated_lines(b"x\n\nx\n \n \ny\nx") == 2


@pytest.mark.parametrize("seed", range(5))
def test_capacity_is_the_smallest_possible(seed):
    import numpy as np

    sizes = np.random.default_rng(seed).integers(0, 30, 12)
    best = min(
        max(sizes[:i].sum(), sizes[i:j].sum(), sizes[j:].sum()) for i in range(13) for j in range(i, 13)
    )
    assert sharding.smallest_capacity(sizes, 3) == best
    cuts = [0, *sharding.cut_groups(sizes, 3), 12]
    assert max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) == best


def test_shards_keep_equal_texts_together(odd_documents, no_documents):
    rows = sharding.shard_documents(odd_documents, shards=3).collect()
    assert len(rows) == 7
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(x) == 1 for x in by_text.values())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.text_crc32 for r in rows} >= {0, zlib.crc32(b"One.")}
    assert sharding.shard_documents(no_documents).isEmpty()
