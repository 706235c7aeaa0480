"""Exact document links, against a comparison of all pairs."""

from __future__ import annotations

import random

from storelens.llm import document_links


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """The size of each document's set and the smallest id reachable by links, comparing all pairs."""
    sets = {i: shingle_set(t or "") for i, t in texts.items()}
    label = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]]
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return {i: (len(sets[i]), label[i]) for i in sets}


def found(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in document_links.linked_documents(rows).collect()}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(document_links, "BLOCK", 16)
    rng = random.Random(12)
    words = [f"w{i}" for i in range(4000)]
    texts = []
    # Near copies at all distances, so that regions hold several components and boundary members.
    for size in (30, 120, 400, 1500):
        base = rng.choices(words, k=size)
        for _ in range(50):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, size // 20))):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    # A passage that many different documents share, and documents that are little else.
    passage = " ".join(rng.choices(words, k=50))
    texts += [passage + " " + " ".join(rng.choices(words, k=k)) for k in range(1, 80)]
    texts += ["One two", "one TWO", "one two three four five", "one two three four five", "", " \n", None]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    assert found(spark, texts) == components(texts)


def test_exactly_four_fifths_is_a_link(spark):
    # 9 and 9 shingles with 8 in common: 8 of 10.
    words = [f"x{i}" for i in range(14)]
    texts = {5: " ".join(words[:13]), 3: " ".join(words[1:14]), 9: " ".join(words[:12] + ["y"])}
    assert found(spark, texts) == components(texts)
    assert components(texts)[5] == (9, 3)


def test_odd_documents_are_linked_or_alone(spark, odd_documents, no_documents):
    rows = document_links.linked_documents(odd_documents.unionByName(odd_documents)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == sorted([(i, 4 if i == 5 else i) for i in range(7)] * 2)
    assert {r.n_shingles for r in rows if r.doc_id < 3} == {0}
    assert document_links.linked_documents(no_documents).isEmpty()
