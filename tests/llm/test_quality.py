"""Boosted trees and the quality score: held-out accuracy and odd rows. All small texts are made up."""

import numpy as np

from starweave.llm.boosted_trees import fit
from starweave.llm.quality import fit_quality, quality_report, statistics, with_quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(6000, 5))
    y = ((x[:, 1] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = fit(x[:4000], y[:4000])
    assert ((model.predict(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.95


def test_trees_without_two_labels_are_constant():
    assert fit(np.zeros((0, 3)), np.zeros(0)).predict(np.ones((2, 3))).tolist() == [0.5, 0.5]
    assert (fit(np.ones((9, 3)), np.ones(9)).predict(np.ones((2, 3))) > 0.9).all()


def test_statistics_do_not_depend_on_neighbours():
    texts = [b"One two two.\nOne two two.\n", b"", b"A | B", b"x", "é!\n\n".encode()]
    joined = statistics(np.r_[0, np.cumsum([len(t) for t in texts])], np.frombuffer(b"".join(texts), np.uint8))
    for t, row in zip(texts, joined, strict=True):
        assert np.allclose(statistics(np.array([0, len(t)]), np.frombuffer(t, np.uint8))[0], row)
    assert not joined[1].any()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, "Good words here. " * (i % 5 + 1) if i % 2 else "BAD!! " * (i % 7 + 1), 1) for i in range(200)]
                                 + [(None, None, 1), (300, "", 1), (300, "", 1)], "doc_id long, text string, Score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, 1), (None, 1), (6, None)], "doc_id long, quality int")
    trees = fit_quality(docs, labels)
    rows = with_quality(docs, trees).collect()
    assert len(rows) == 203 and all(0 <= r[3] <= 1 for r in rows)
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.doc_id is not None and r.doc_id < 200)
    assert with_quality(docs.where("false"), fit_quality(docs, labels.where("false"))).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality_report(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.93
