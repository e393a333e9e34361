"""The stages in order, over a whole table and over odd rows made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        before, after = {r.doc_id for r in docs.select("doc_id").collect()}, [r.doc_id for r in kept.select("doc_id").collect()]
        assert len(after) == len(set(after)) and set(after) <= before and len(after) >= 0.75 * len(before), name
        docs = corpus_pipeline.stored(kept)
    ids = corpus_pipeline.encode(spark, docs, odd_dir)
    assert ids.join(docs, "doc_id").where("decoded_crc32 <=> crc32(cast(text as binary))").count() == docs.count() == ids.count()
