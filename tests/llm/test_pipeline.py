from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, odd_texts


def test_each_stage_takes_what_the_one_before_kept(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.selectExpr("max(offset + length) <= 4096").first()[0]
    assert 0 < packed.select("doc_id").distinct().count() < before


def test_stages_take_odd_rows_and_clashing_names(spark, scratch_dir):
    texts = [*odd_texts(), "One fine day the old man walked along the river and saw a boat with a red sail on it."]
    names = ["_blob", "_size", "_key", "_quality"]
    docs = documents(spark, texts, lang=["en"] * len(texts)).selectExpr("*", *(f"'own' AS {n}" for n in names))
    for table in (docs.unionByName(docs), docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, table, scratch_dir)
            assert after.columns == docs.columns
            assert all(r[n] == "own" for r in after.select(*names).collect() for n in names)
        packed = corpus_pipeline.STAGES[-1][1](spark, table, scratch_dir)
        assert packed.select("doc_id").distinct().count() == table.select("doc_id").distinct().count()
