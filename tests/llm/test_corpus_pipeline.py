"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_last_packs_what_is_left(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_tiny)
        assert kept.columns == docs.columns
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    packed = corpus_pipeline.run(spark, sf_tiny)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()
    assert packed.filter("octet_length(ids) = 4 * length").count() == packed.count()
