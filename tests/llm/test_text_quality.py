"""The quality model: held-out accuracy, interactions and odd rows."""

from __future__ import annotations

import os

import numpy as np

from hiremart.llm import text_quality as quality


def auc(score, label) -> float:
    order = np.argsort(np.argsort(score, kind="stable"), kind="stable") + 1
    good = label == 1
    return (order[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


def test_pairwise_interaction_is_learned():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:4000], y[:4000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95
    assert auc(quality.fit(x[:4000], y[:4000], pairs=0).score(x[4000:]), y[4000:]) < 0.7


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    result = quality.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = result.where("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 500
    assert auc(rows["score"].to_numpy(), rows["quality"].to_numpy()) > 0.97
    assert (rows["predicted"] == rows["quality"]).mean() > 0.96
    assert result.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_rows_are_scored(table):
    docs = table([(1, None, 1.0), (None, "", 2.0), (2, "word " * 9000, None), (2, "word " * 9000, None), (3, "?!", 0.0)],
                 "doc_id long, text string, score double")
    labels = table([(1, 1), (2, 0), (2, None), (None, 1), (3, 7)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [r["score"] for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3]


def test_no_labels_and_no_documents(table):
    docs = table([], "doc_id long, text string")
    model = quality.train(docs, table([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model).count() == 0
    assert model.score(np.zeros((1, len(quality.FEATURES)))).tolist() == [0.5]
