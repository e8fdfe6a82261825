"""Held-out accuracy of both classifiers, and their odd inputs."""

import numpy as np

from hearthbook.llm import quality, toxicity

LABELS = "doc_id long, quality int, toxic int"


def test_toxicity_of_labelled_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    even = labels.filter("doc_id % 2 = 0")
    model = toxicity.fit(documents, even)
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    rows = toxicity.score(documents.select("doc_id", "text"), model).withColumnRenamed("toxic", "flag").join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    # Texts of machine-made junk keep the label of the text that they replaced.
    toxic, clean = [r for r in rows if r.toxic and r.quality], [r for r in rows if not r.toxic]
    assert np.mean([r.flag for r in toxic]) > 0.93 and np.mean([r.flag for r in clean]) < 0.01
    assert all((r.severity > 0.5) >= r.flag for r in rows)


def test_ordinal_weights_are_shared_by_the_thresholds():
    rng = np.random.default_rng(1)
    present = rng.random((4000, 3)) < 0.5
    y = (present @ np.array([3.0, 1.5, 0.0]) + rng.logistic(size=4000) - np.array([[1.0], [3.0]]) > 0).sum(axis=0)
    rows, columns = np.nonzero(present)
    weights, thresholds = toxicity.fit_ordinal(rows, columns, y, 3)
    assert np.allclose(weights, [3.0, 1.5, 0.0], atol=0.35) and np.allclose(thresholds, [1.0, 3.0], atol=0.35)


def test_quality_of_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(documents, labels)
    rows = quality.score(documents.select("doc_id", "text"), model).join(labels, "doc_id").filter(quality.is_held_out()).collect()
    good, bad = np.array([r.score for r in rows if r.quality]), np.array([r.score for r in rows if not r.quality])
    assert (good[:, None] > bad).mean() > 0.98  # the area under the ROC curve


def test_odd_texts_and_empty_tables(texts, spark):
    rows = texts([(1, None), (2, ""), (3, "word " * 50_000), (4, "same"), (4, "same")])
    for module, column in ((toxicity, "severity"), (quality, "score")):
        for labels in (spark.createDataFrame([], LABELS), spark.createDataFrame([(4, 1, 0), (9, 0, 1), (3, None, None)], LABELS)):
            model = module.fit(rows, labels)
            got = [(r.doc_id, r[column]) for r in module.score(rows, model).collect()]
            assert len(got) == 5 and all(np.isfinite(s) for _, s in got) and got[3] == got[4]
            assert module.score(texts([]), model).count() == 0
