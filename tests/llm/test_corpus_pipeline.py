from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.samples import documents, prose


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        left = docs.select("doc_id").distinct().count()
        assert 0.3 * n < left <= n, name
        n = left


def test_run_packs_the_documents(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.where("length > 2048 or offset + length > 2048").count() == 0 < packed.count()


def test_packed_pieces_hold_their_tokens(spark):
    packed = corpus_pipeline.pack_sequences(spark, documents(spark, [prose(1, 50), prose(2, 3000)]), "")
    assert packed.where("size(ids) = length").count() == packed.count() > 2
