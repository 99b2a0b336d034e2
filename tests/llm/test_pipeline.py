"""The corpus pipeline from documents to subword ids."""

from __future__ import annotations

import corpus_pipeline
from tripfold.session import materialize


def test_stages_keep_the_columns_and_take_effect(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tiny_dir), "stage")
        assert docs.columns == columns
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= kept
        kept = ids
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
    assert ids.count() == docs.count()
