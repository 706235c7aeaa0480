"""Checks shared by the tests of the corpus operators."""

from __future__ import annotations

import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: null, empty, blank, short, repeated and very long texts.
ODD_TEXTS = [None, "", " \n\t", "One.", "The cat sat on the mat today.", "The cat sat on the mat today.", "long words " * 20000]


@pytest.fixture
def odd_documents(spark):
    """Odd texts, with columns named like those that operators add."""
    rows = [(i, text, None if i % 3 == 0 else f"s{i % 3}", 7, "x", 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, shard string, row int")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)
