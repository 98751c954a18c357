"""Classifiers by held-out accuracy, and the fits they are made of."""

import os

import numpy as np
import pytest

from fieldprofile.llm import quality, queries, toxicity


@pytest.mark.parametrize(
    ("query", "label", "least"), [("toxicity_scores", "toxic", 0.9), ("quality_scores", "quality", 0.95)]
)
def test_held_out_accuracy(spark, sf001, query, label, least):
    scored = getattr(queries, query)(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert len(held) > 50
    assert (held.predicted == held[label]).mean() >= least
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    """Most documents are clean, so accuracy alone would not show that those of one language are missed."""
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.toxicity_scores(spark, folder).where("held_out").select("doc_id", "predicted")
    toxic = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic = 1").select("doc_id")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = scored.join(toxic, "doc_id").join(docs, "doc_id").toPandas().groupby("lang").predicted.mean()
    assert len(found) == 4
    assert found.min() > 0.6, found.to_dict()


ODD = [(1, None), (2, ""), (3, "word " * 100000), (4, "fine"), (4, "fine"), (None, "no id")]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in ODD], "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, toxic int, quality int")
    assert max(r.score for r in toxicity.score(docs, toxicity.train(docs, none)).collect()) < 1e-5
    stats = quality.measured(docs)
    assert [r.score for r in quality.score(stats, quality.train(stats, none)).collect()] == [0.0] * len(ODD)
    both = spark.createDataFrame([(1, 0, 0), (2, 0, 0), (3, 1, 1), (4, 0, 1)], "doc_id long, toxic int, quality int")
    assert toxicity.score(docs, toxicity.train(docs, both)).count() == len(ODD)
    assert quality.score(stats, quality.train(stats, both)).count() == len(ODD)
    assert toxicity.without_toxic(docs, toxicity.train(docs, none)).columns == docs.columns


def test_isotonic_pools_neighbours_in_the_wrong_order():
    got = quality.isotonic(np.array([0.0, 0.6, 0.2, 0.9]), np.array([1.0, 1.0, 3.0, 1.0]))
    assert got.tolist() == pytest.approx([0.0, 0.3, 0.3, 0.9])


def test_logistic_regression_ends_where_the_loss_is_level():
    rng = np.random.default_rng(3)
    table = (rng.random((300, 8)) < 0.4) * rng.normal(size=8)
    label = rng.random(300) < 1 / (1 + np.exp(1 - 2 * table.sum(axis=1)))
    row, column = np.nonzero(table)
    size = np.bincount(row, minlength=300)
    weights, bias = toxicity.logistic_regression(size, column, table[row, column], label, 8)
    error = 1 / (1 + np.exp(-(table @ weights + bias))) - label
    assert np.abs(table.T @ error + weights).max() < 1e-3
    assert abs(error.sum()) < 1e-3
