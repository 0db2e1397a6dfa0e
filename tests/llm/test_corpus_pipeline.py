"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline


def test_pipeline_keeps_whole_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language identification", "near duplicates", "benchmark decontamination", "personal data", "packing"]
    packed = corpus_pipeline.run(spark, folder)
    rows = packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    assert rows and all(r["sum(length)"] == r["max(doc_tokens)"] for r in rows)
    assert {r["doc_id"] for r in rows} < {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
