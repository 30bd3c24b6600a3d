"""The whole corpus preparation on the small table set."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_each_text_once(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf_small)
    kept = docs.join(packed.select("doc_id").distinct(), "doc_id").select("doc_id", "text").collect()
    assert len({r.text for r in kept}) == len(kept) > 0.5 * docs.select("text").distinct().count()


def test_masking_keeps_every_document_and_its_columns(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    masked = corpus_pipeline.mask_secrets(spark, docs, sf_small)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("n_chars != length(text)").count() == 0
