"""The corpus pipeline on small made-up corpora."""

from __future__ import annotations

import corpus_pipeline


def text(i: int, words: int = 30) -> str:
    return " ".join(f"word{chr(97 + i)}{chr(97 + (i * j) % 26)}{chr(97 + j % 26)}" for j in range(words))


def test_pipeline_keeps_distinct_documents_and_encodes_them(spark, tmp_path):
    rows = [(i, text(i), "en", "s") for i in range(20)] + [(i + 50, text(i), "en", "s") for i in range(5)] + [(99, "12", None, None), (None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} == {*range(5, 20), *range(50, 55)}
    assert {r.decoded for r in result} == {text(i) for i in range(20)}


def test_pipeline_with_clashing_columns_missing_sources_and_a_long_text(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, row_id string, lang_pred int, n_tokens string"
    rows = [(i, text(i), "en" if i % 2 else None, None, "x", 1, None) for i in range(12)] + [(40, text(20, 60_000), None, None, "x", 1, None)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "a" / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path / "a")).collect()
    assert {r.doc_id for r in result} == {*range(12), 40}
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "b" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "b")).count() == 0
