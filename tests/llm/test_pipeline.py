"""The corpus pipeline on the smallest table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = every = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == every.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.count() == docs.count()
