from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm.quality_classifier import document_quality, train, with_quality_score
from tests.llm.samples import documents, odd_texts, prose


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    right = rows.predicted == rows.quality
    assert right[rows.quality == 1].mean() > 0.97
    assert right[rows.quality == 0].mean() > 0.9
    # Calibrated: the mean score is near the share of good documents.
    assert abs(rows.score.mean() - rows.quality.mean()) < 0.03


def test_every_row_gets_a_score(spark):
    texts = odd_texts() + [prose(i, 50) for i in range(30)] + [f"buy{i} now!! " * 30 for i in range(30)]
    docs = documents(spark, texts).withColumn("score", F.lit("old"))
    marks = [(i, int(i < len(texts) - 30), 0) for i in range(len(odd_texts()), len(texts))] + [(None, 1, 0), (3, None, 0), (20, 0, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    model = train(docs.select("doc_id", "text"), labels, F.lit(True))
    rows = with_quality_score(docs, model).orderBy("doc_id").collect()
    scores = np.array([r.score for r in rows])
    assert len(rows) == len(texts) and ((scores >= 0) & (scores <= 1)).all()
    assert scores[-30:].mean() < 0.3 < 0.7 < scores[-60:-30].mean()
    assert scores[0] == scores[1] == scores[2]


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, ["some text", None])
    model = train(docs.select("doc_id", "text"), labels, F.lit(True))
    assert with_quality_score(docs, model).count() == 2
    assert with_quality_score(documents(spark, []), train(documents(spark, []).select("doc_id", "text"), labels, F.lit(True))).count() == 0
