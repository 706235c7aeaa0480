"""The whole way from raw documents to tokens."""

from __future__ import annotations

import corpus_pipeline

# Made up: good prose, the same with one other word, a shared closing line, and text that no one wants.
WORDS = "the old man walked slowly down to a quiet river and sat there with his brother while they were talking about rain".split()


def prose(seed: int) -> str:
    words = [WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] for i in range(160)]
    sentences = [" ".join(words[i : i + 8]).capitalize() + f" near house {seed * 31 + i}." for i in range(0, 160, 8)]
    return " ".join(sentences)


def test_pipeline_runs_on_made_up_and_empty_tables(spark, tmp_path):
    texts = [prose(i) + "\nAll rights to this small story belong to its writer." for i in range(60)]
    texts += [texts[3].replace("river", "stream", 1), texts[3], None, "", "$$$ ### buy buy buy " * 50]
    rows = [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, f"{tmp_path}/full")
        assert set(kept.columns) == set(docs.columns)
    tokens = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    ids = {r.doc_id for r in tokens}
    assert ids and not ids & {61, 62, 63, 64} and len(ids & {3, 60}) <= 1
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").isEmpty()
