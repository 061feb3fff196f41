"""Toxicity classifier learnt from confirmed toxic examples and unlabelled text.

Few documents are confirmed toxic and nothing is confirmed clean: a document without a
toxic label may only not have been read closely. Non-negative positive-unlabelled learning
fits such data. The risk of calling clean text toxic can't be measured on clean examples,
but it equals the risk over unlabelled text less the toxic share of it:

    risk = prior * loss(toxic, as toxic) + max(0, loss(unlabelled, as clean)
                                                  - prior * loss(toxic, as clean))

Where the second part would fall below zero the classifier fits the examples by heart, so
the step goes back up instead. The unlabelled sample is drawn from all documents, and the
prior, the share of toxic text among them, is estimated from it: a label 0 teaches nothing,
so toxic documents that nobody has marked do no harm. The classifier is linear in the words
a text contains, with most weights zero.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import describe_texts, held_out
from wxforge.session import read_table

#: Words are hashed to this many features.
FEATURES = 1 << 20
#: Confirmed toxic and unlabelled texts that the model is fitted on at most.
EXAMPLES = 5_000
UNLABELLED = 15_000
#: A word counts if at least so many of the toxic examples contain it.
LEAST_EXAMPLES = 3
#: The share of toxic text assumed until it is estimated.
FIRST_PRIOR = 0.1
#: Fewer examples say too little about that share, so the assumed one stays.
PRIOR_EXAMPLES = 50
#: Standard errors by which shares may be off when the prior is estimated.
MARGIN = 3
#: Entries of a sample that are added up at once.
ENTRIES = 1 << 16

_WORD = re.compile(r"[^\W\d_]+")


def word_features(text: bytes) -> np.ndarray:
    """Hashed features of the distinct words of a text, letters only, lower case."""
    found = {*_WORD.findall(text.decode().lower())}
    return np.array([crc32(w.encode()) % FEATURES for w in found], dtype=np.int32)


class Sample:
    """Texts as a sparse matrix: each entry says that a text (``row``) has a word (``column``).

    Entries take eight bytes and are worked on ``ENTRIES`` at a time, as numpy needs several
    times their memory on the way."""

    def __init__(self, texts: list[np.ndarray], columns: np.ndarray):
        self.size = len(texts)
        known = [found[found >= 0].astype(np.int32) for found in (columns[t] for t in texts)]
        self.row = np.repeat(np.arange(self.size, dtype=np.int32), [len(t) for t in known])
        self.column = np.concatenate([*known, np.zeros(0, dtype=np.int32)])

    def _sums(self, at: np.ndarray, values: np.ndarray, of: np.ndarray, width: int) -> np.ndarray:
        """``values`` of the entries' ``of``, summed by their ``at``."""
        sums = np.zeros(width)
        for start in range(0, len(at), ENTRIES):
            to, source = (x[start : start + ENTRIES].astype(np.intp) for x in (at, of))
            sums += np.bincount(to, values.take(source), minlength=width)
        return sums

    def scores(self, w: np.ndarray) -> np.ndarray:
        """The weights of each text's words and the bias, which stands last, in sum."""
        return self._sums(self.row, w, self.column, self.size) + w[-1]

    def slope(self, by_score: np.ndarray, width: int) -> np.ndarray:
        """The slope of a risk by each weight and the bias, from that by each text's score."""
        return np.r_[self._sums(self.column, by_score, self.row, width), by_score.sum()]


def fit_weights(
    examples: Sample,
    unlabelled: Sample,
    width: int,
    prior: float,
    steps: int = 300,
    rate: float = 0.05,
    sparsity: float = 0.03,
) -> np.ndarray:
    """Weights of ``width`` words and a bias that minimise the non-negative risk by Adam steps."""
    # Chance differences between words fade as the sample grows.
    shrink = sparsity / np.sqrt(examples.size + unlabelled.size)
    w = np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        toxic, mixed = examples.scores(w), unlabelled.scores(w)
        clean_risk = np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, toxic).mean()
        p_toxic, p_mixed = (1 / (1 + np.exp(-np.clip(z, -30, 30))) for z in (toxic, mixed))
        # Slopes of the losses by score: p for "clean", p - 1 for "toxic".
        by_toxic, by_mixed = -prior * p_toxic / examples.size, p_mixed / unlabelled.size
        if clean_risk < 0:
            by_toxic, by_mixed = -by_toxic, -by_mixed
        else:
            by_toxic += prior * (p_toxic - 1) / examples.size
        gradient = examples.slope(by_toxic, width) + unlabelled.slope(by_mixed, width)
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient**2 - spread)
        pace = rate / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        w -= pace * mean / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - pace[:-1] * shrink, 0)
    return w


def toxic_share(examples: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of toxic text in the unlabelled sample, from scores of unseen texts.

    Above any limit the unlabelled sample holds at least the toxic share of what the
    examples hold there. The limit that clean texts hardly reach gives the lowest ratio,
    with a margin for chance. Limits that under a tenth of the examples reach don't count.
    """
    limits = np.sort(examples)[::-1][len(examples) // 10 :]
    of_examples = np.arange(len(examples) // 10 + 1, len(examples) + 1) / len(examples)
    of_mixed = 1 - np.searchsorted(np.sort(unlabelled), limits) / len(unlabelled)
    low = of_examples - MARGIN * np.sqrt(of_examples * (1 - of_examples) / len(examples))
    high = of_mixed + MARGIN * np.sqrt(of_mixed * (1 - of_mixed) / len(unlabelled))
    best = np.argmin(high / np.maximum(low, 1e-9))
    return float(np.clip(of_mixed[best] / of_examples[best], 1e-3, 0.9))


def fit_pu_classifier(texts: list[np.ndarray], confirmed: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by feature and bias, learnt from ``confirmed`` toxic texts and the others,
    which are a sample of all texts.

    For the prior, each ``half`` of the texts is scored by a model of the other one.
    Shrinking the weights pulls scores towards the clean side, so the bias is then raised
    until the line runs midway between the texts that make up the prior's share of the
    sample and the next ones. Without examples every score is near 0.
    """
    weights = np.zeros(FEATURES, dtype=np.float32)
    if not confirmed.any() or confirmed.all():
        return weights, -20.0
    found = np.bincount(np.concatenate([t for t, c in zip(texts, confirmed) if c]), minlength=FEATURES)
    used = np.flatnonzero(found >= min(LEAST_EXAMPLES, confirmed.sum()))
    columns = np.full(FEATURES, -1)
    columns[used] = np.arange(len(used))

    def sample(chosen: np.ndarray) -> Sample:
        return Sample([texts[i] for i in np.flatnonzero(chosen)], columns)

    parts = [(sample(confirmed & part), sample(~confirmed & part)) for part in (half, ~half)]
    prior = FIRST_PRIOR
    if confirmed.sum() >= PRIOR_EXAMPLES and all(s.size for pair in parts for s in pair):
        fitted = [fit_weights(*pair, len(used), prior) for pair in parts]
        prior = toxic_share(*(np.concatenate([a.scores(fitted[1]), b.scores(fitted[0])]) for a, b in zip(*parts)))
    del parts  # the whole sample follows, as large as both halves
    unlabelled = sample(~confirmed)
    w = fit_weights(sample(confirmed), unlabelled, len(used), prior)
    weights[used] = w[:-1]
    ranked, n = np.sort(unlabelled.scores(w))[::-1], unlabelled.size
    inside, outside = ranked[int(0.95 * prior * n)], ranked[min(int(1.05 * prior * n) + 1, n - 1)]
    return weights, float(w[-1] - min((inside + outside) / 2 + 1e-3, 0))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fits the classifier on at most ``EXAMPLES`` documents confirmed by label 1 and
    ``UNLABELLED`` ones of any label or none, all outside the held-out fifth: those whose
    ids hash lowest, so the choice is random but repeatable."""

    def chosen(ids: DataFrame, limit: int, confirmed: bool) -> DataFrame:
        open_ids = ids.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct()
        return open_ids.orderBy(F.xxhash64("doc_id")).limit(limit).withColumn("confirmed", F.lit(confirmed))

    ids = chosen(labels.where("toxic = 1"), EXAMPLES, True).union(chosen(docs, UNLABELLED, False))
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    sample = (
        describe_texts(texts, lambda found: {"features": [word_features(t) for t in found]}, "features array<int>")
        .select("doc_id", "confirmed", "features", (F.xxhash64("doc_id", F.lit("half")) % 2 == 0).alias("half"))
        .limit(EXAMPLES + UNLABELLED)  # only reached where rows repeat an id
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("confirmed", "ascending")])
    )
    lists = sample["features"].combine_chunks()
    features = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    confirmed, half = (np.array(sample[c].to_pylist(), dtype=bool) for c in ("confirmed", "half"))
    return fit_pu_classifier(features, confirmed, half)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5).

    Null, empty and wordless texts score what the model gives a text without words. Rows
    repeating an id are scored each; their label may be learnt from once per row.
    """
    weights, bias = train(docs, labels)

    def score(texts: list[bytes]) -> dict:
        z = np.array([weights[word_features(t)].sum(dtype=np.float64) for t in texts]) + bias
        return {"score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))}

    return describe_texts(docs.select("doc_id", "text"), score, "score double").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't call toxic, with all columns."""
    weights, bias = train(docs, labels)

    def toxic(texts: list[bytes]) -> dict:
        return {"_toxic": [bool(weights[word_features(t)].sum(dtype=np.float64) + bias >= 0) for t in texts]}

    copied = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    return describe_texts(copied, toxic, "_toxic boolean").where("NOT _toxic").select("doc.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
