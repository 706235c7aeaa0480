"""Collocations, against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from storelens.llm import phrases


def plain_collocations(docs, least, first):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], a)
        rows = []
        for p, a in often.items():
            if inner[p] < a:
                cuts = [(1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_match_counts_of_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BATCH_BYTES", 2000)
    rng = random.Random(11)
    words = ["the", "The", "of", "é", "ÉA", "日本", "x", "\x85", "\x1c", "a-b", "New", "York", "\x00"]
    ends = [" ", " ", " ", "\t", "  ", ".", ", ", "\n", "\r\n", "!?", ":"]
    docs = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60)))
        if i % 3 == 0:
            text += " one two three four five six " + "so it goes " * rng.randrange(3)
        docs.append((rng.choice(["en", "en", "fr", None]), text))
    docs += [("en", None), ("en", ""), ("xx", ""), ("xx", ". \n"), ("fr", "again and again " * 3000)]
    table = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 as n", "'x' as word", "2L as rank")
    got = phrases.collocations(table, least=12, first=150).collect()
    want = plain_collocations(docs, 12, 150)
    assert len(want) > 200
    assert sorted(map(tuple, got)) == want
    assert phrases.collocations(table.limit(0)).isEmpty()
