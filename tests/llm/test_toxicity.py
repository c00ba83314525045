import os

import numpy as np

from gigloom.llm import toxicity


def auc(scores, labels):
    """Chance that a toxic text scores higher than another."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    toxic, other = scores[labels == 1], scores[labels == 0]
    return ((toxic[:, None] > other).mean() + (toxic[:, None] >= other).mean()) / 2


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = toxicity.toxicity_report(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert auc([r.score for r in rows], [r.toxic for r in rows]) > 0.8
    wrong = [r for r in rows if r.predicted and not r.toxic]
    right = [r for r in rows if r.predicted and r.toxic]
    assert len(wrong) < len(right) / 2 and len(right) > 0.5 * sum(r.toxic for r in rows)


def test_odd_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("*", "1 AS score", "2 AS row")
    labels = spark.createDataFrame([(1, None), (2, 5), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}
    texts = spark.createDataFrame([(None,), ("",), ("word " * 200_000,)], "text string")
    assert toxicity.score_toxicity(texts, model).count() == 3
    assert toxicity.score_toxicity(texts.limit(0), model).count() == 0
