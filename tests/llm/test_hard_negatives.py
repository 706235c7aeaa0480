"""Hard negatives, against scores of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storelens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(vectors, every):
    out = []
    for anchor, (label, own) in vectors.items():
        if anchor % every:
            continue
        scores = {i: sum(a * b for a, b in zip(own, v)) for i, (_, v) in vectors.items() if i != anchor and len(v) == len(own)}
        positives = sorted((-s, i) for i, s in scores.items() if vectors[i][0] == label)[:5]
        for p, positive in positives:
            fits = sorted((-s, i) for i, s in scores.items() if vectors[i][0] != label and -80 * p <= 100 * s <= -100 * p)
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (100, 65, 131), (0, 4, 3), (70, 33, 34)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(1)
    for most in (300, 2**30):
        a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
        assert np.array_equal(hard_negatives.product(a, b), a @ b)


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "WAVE", 20)
    rng = random.Random(13)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(600):
        label = 0 if i % 3 else rng.randrange(4)
        rows.append((i, [x + rng.gauss(0, 0.2) for x in centres[rng.choice([label, 1])]], label, "x"))
    # Repeated vectors tie; a label of one row has no positives; other lengths never meet.
    rows += [(i, rows[10][1], i % 4, "x") for i in range(600, 700)]
    rows += [(1000, rows[3][1], 9, "x"), (1010, [0.5] * 5, 0, "x"), (1011, [0.5] * 5, 0, "x"), (1012, [0.45] * 5, 1, "x")]
    odd = [(2000, None, 1, "x"), (2010, [], 1, "x"), (2020, [None] * 12, 1, "x"), (2030, [float("nan")] * 12, 1, "x"), (2040, [0.1] * 12, None, "x")]
    table = spark.createDataFrame([*rows, *odd, rows[20]], SCHEMA)
    vectors = {r.vec_id: (r.label, r.vector) for r in hard_negatives.usable_vectors(table).collect()}
    assert set(vectors) == {r[0] for r in rows}
    want = plain_negatives(vectors, 10)
    assert len(want) > 500 and (1010, 1011, 1, 1012) in {x[:4] for x in want}
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(table, 10).collect())) == want


def test_empty_table_gives_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).isEmpty()
