"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_run_on_odd_rows(spark, odd, rows, ranks_path):
    folder = tempfile.mkdtemp(prefix="corpus-")
    odd.write.parquet(f"{folder}/documents.parquet")
    benchmark = max((text for _, text in rows if text and len(text) < 2000), key=len)
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == odd.columns
        docs = kept.checkpoint()
    assert docs.where(F.col("text") == benchmark).count() == 0
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == docs.count() > 0
    assert result.where("not exact").count() == 0
