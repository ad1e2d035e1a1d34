"""The stages in a row over the landed tables, and over an awkward table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
        assert result.dtypes == docs.dtypes
        assert 0 < result.count() <= left
        docs, left = result, result.count()
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() == left


def test_stages_cope_with_odd_and_empty_tables(spark, data_root, odd_docs, no_docs):
    for table in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, f"{data_root}/sf0.001").count() <= table.count(), name
