"""The stages of the corpus pipeline on small and odd tables."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from tests.helpers import data_root


def test_stages_keep_columns_and_clean_documents(spark):
    folder = str(data_root() / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {docs.count()}
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        assert docs.columns == columns
        assert docs.count() == docs.select("doc_id").distinct().count()
        kept.add(docs.count())
    assert min(kept) > 80 and len(kept) > 2
    ids = pipeline.encoded(spark, docs, folder)
    assert ids.count() == docs.count() and ids.where("size(ids) = 0").count() == 0


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_empty_tables(spark, odd_docs, no_docs, rows):
    folder = str(data_root() / "sf0.001")
    docs = odd_docs if rows == "odd" else no_docs
    for name, stage in pipeline.STAGES:
        assert (stage(spark, docs, folder).count() > 0) == (rows == "odd"), name


def test_unlabelled_documents_and_clashing_columns(spark, odd_docs):
    from pyspark.sql import functions as F
    folder = str(data_root() / "sf0.001")
    names = ["line_dedup", "_copy", "_leak", "row", "copy", "leak", "id"]
    docs = odd_docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), *[F.lit(n).alias(n) for n in names])
    for name, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and left.count() > 5, name
        assert {tuple(r[3:]) for r in left.collect()} == {tuple(names)}, name
