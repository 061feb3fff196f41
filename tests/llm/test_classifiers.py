"""Held-out accuracy of the two classifiers, and edge cases. The words standing for abuse are
made up for the tests."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxforge.llm.quality_votes import quality_scores
from wxforge.llm.toxicity import Sample, fit_weights, toxic_share, toxicity_scores, without_toxic

LABELS = "doc_id long, toxic int, quality int, note string"
DOCS = "doc_id long, text string, note string, score string"


@pytest.fixture(scope="module")
def corpus(spark):
    rnd = random.Random(1)
    common = ["".join(rnd.choices("abcdefghij", k=5)) for _ in range(300)]
    docs, labels = [], []
    for i in range(900):
        words = rnd.choices(common, k=rnd.randrange(30, 200))
        toxic, junk = i % 6 == 0, i % 5 == 1
        for _ in range(3 * toxic):
            words[rnd.randrange(len(words))] = rnd.choice(["Grubnak", "VOLZIT!!", "snerkle,"])
        text = "*** ".join(words) if junk else " ".join(words).capitalize() + "."
        docs.append((i, text, None, "x"))
        if i % 10:
            labels.append((i, int(toxic), int(not junk), None))
    docs += [(9000, None, "n", None), (9001, "", None, None), (None, "Grubnak volzit snerkle grubnak", None, None), (0, docs[0][1], None, None)]
    labels += [(None, 1, 1, None), (1, None, None, "n"), (10**9, 1, 0, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


@pytest.mark.parametrize("scores,label", [(toxicity_scores, "toxic"), (quality_scores, "quality")])
def test_held_out_accuracy(corpus, scores, label):
    docs, labels = corpus
    got = scores(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    truth = {r.doc_id: r[label] for r in labels.collect()}
    unseen = [(truth[r.doc_id], r.predicted) for r in got if r.held_out and truth.get(r.doc_id) is not None]
    assert len(unseen) > 100 and sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert len({r.score for r in got if r.doc_id in (9000, 9001)}) == 1


def test_toxic_documents_go(corpus):
    docs, labels = corpus
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert None not in ids and {9000, 9001} <= ids
    assert sum(i % 6 == 0 for i in ids - {9000}) < 5 and len(ids) > 730


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_without_labels_or_documents(corpus, scores):
    docs, labels = corpus
    assert all(0 <= r.score <= 1 for r in scores(docs.limit(5), labels.limit(0)).collect())
    assert scores(docs.limit(0), labels).count() == 0


def test_toxic_documents_that_nobody_marked(corpus):
    """Half of the toxic documents are labelled clean. Learning from all labels as they stand
    would call many like them clean."""
    docs, labels = corpus
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    marked = labels.withColumn("toxic", F.when((F.xxhash64("doc_id") % 2 == 0) & (F.col("toxic") == 1), 0).otherwise(F.col("toxic")))
    got = [(truth[r.doc_id], r.predicted) for r in toxicity_scores(docs, marked).collect() if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(a == b for a, b in got) >= 0.95 * len(got)
    hidden = {r.doc_id for r in marked.where("toxic = 0").collect()} & {i for i, t in truth.items() if t == 1}
    assert len(hidden) > 40


def test_estimated_share_of_toxic_text():
    rng = np.random.default_rng(2)
    for share in (0.02, 0.1, 0.4):
        mixed = rng.normal(size=20_000) + 4 * (rng.random(20_000) < share)
        assert abs(toxic_share(rng.normal(size=2_000) + 4, mixed) - share) < 0.15 * share + 0.005


def test_the_risk_of_clean_text_stays_above_zero():
    """Words that by chance only examples have would drive the corrected risk far below zero."""
    rng = np.random.default_rng(3)
    columns = np.arange(2_000)
    examples, mixed = (Sample([rng.choice(2_000, 20, replace=False) for _ in range(n)], columns) for n in (60, 300))
    w = fit_weights(examples, mixed, 2_000, 0.3)
    risk = np.logaddexp(0, mixed.scores(w)).mean() - 0.3 * np.logaddexp(0, examples.scores(w)).mean()
    assert risk > -0.1


def test_fitting_takes_little_memory_beside_the_texts():
    """The weights are fitted in one process, which holds other things too."""
    rng = np.random.default_rng(4)
    texts = [rng.choice(2_000, 200, replace=False).astype(np.int32) for _ in range(4_000)]
    tracemalloc.start()
    sample = Sample(texts, np.arange(2_000))
    slope = sample.slope(sample.scores(np.ones(2_001)), 2_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert slope[-1] == 4_000 * 201
    assert peak < 5 * sum(t.nbytes for t in texts)
