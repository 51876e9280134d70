"""The corpus pipeline on rows made up here."""

from __future__ import annotations

import corpus_pipeline
from test_text_operators import prose


def test_stages_decide_and_pass_on(spark, tmp_path):
    """An address, a benchmark passage, a copy, and a text without letters; all invented."""
    leak, base = " ".join(prose(31, 40)), [" ".join(prose(k, 80)) for k in range(6)]
    texts = [base[0], base[0], f"{base[1]} {leak}", f"{base[2]} a@b.org", "12 34", None, base[3]]
    docs = spark.createDataFrame([(k, t, "de" if k else None, "s", len(t or "")) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {0, 3, 6} and all(r.n_tokens > 0 and r.lang == "de" for r in got)
    read = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        read = stage(spark, read, str(tmp_path))
        assert read.columns == docs.columns
    assert "<EMAIL>" in read.where("doc_id = 3").first().text
