from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm.toxicity import document_toxicity, fit, train, with_toxicity
from tests.llm.samples import documents, odd_texts, prose


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    # Some texts marked toxic hold nothing but one repeated word.
    assert (rows.predicted[rows.toxic == 1] == 1).mean() > 0.85
    assert (rows.predicted[rows.toxic == 0] == 0).mean() > 0.995


def test_unconfirmed_toxic_texts_are_found(spark):
    # Made-up insults; only a third of the toxic texts is confirmed.
    rng = random.Random(3)
    texts = [prose(i, 60) + rng.choice([" grobnak!", " Grobnaker", " zwilfig"]) * (i % 4 == 0) for i in range(1200)]
    docs = documents(spark, texts + odd_texts()).withColumn("score", F.lit("old"))
    marks = [(i, int(i % 12 == 0)) for i in range(1200)] + [(None, 1), (1201, None), (0, 0), (12, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    model = train(docs.select("doc_id", "text"), labels, F.lit(True), prior=0.25)
    scores = np.array([r.score for r in with_toxicity(docs, model).orderBy("doc_id").collect()])
    toxic = np.arange(1200) % 4 == 0
    assert (scores[:1200][toxic] > 0.7).all() and (scores[:1200][~toxic] < 0.3).all()
    assert ((scores >= 0) & (scores <= 1)).all() and (scores[1200:] < 0.3).all()


def test_risk_against_plain_logistic_regression():
    """With the whole mixture known, the corrected risk is that of ordinary training."""
    rng = np.random.default_rng(1)
    x = rng.random((600, 3)) < [0.2, 0.5, 0.05]
    y = rng.random(600) < np.where(x[:, 0], 0.9, 0.1)
    rows, stems = np.nonzero(np.vstack([x[y], x]))
    weights, bias = fit(rows, stems, np.ones(len(rows)), np.arange(y.sum() + 600) < y.sum(), y.mean(), 3)
    plain = np.zeros(4)
    full = np.hstack([x, np.ones((600, 1))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-full @ plain))
        plain -= np.linalg.solve((full.T * (p * (1 - p))) @ full / 600 + 1e-6 * np.eye(4), full.T @ (p - y) / 600)
    assert np.allclose([*weights, bias], plain, atol=0.05)


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, ["some text", None])
    assert with_toxicity(docs, train(docs.select("doc_id", "text"), labels, F.lit(True))).where("score < 0.1").count() == 2
    none = documents(spark, [])
    assert with_toxicity(none, train(none.select("doc_id", "text"), labels, F.lit(True))).count() == 0
