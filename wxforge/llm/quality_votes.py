"""Quality classifier by nearest-neighbour voting in a latent-semantic space.

What sets junk apart from prose is the make-up of a text more than its subject, so a text's
terms are pairs of neighbouring characters by class (letters by case, digits, each mark)
plus how words and lines repeat. Term weights are reduced to a few latent dimensions by a
singular value decomposition of the labelled texts. Every document is then compared with all
labelled vectors, block by block, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import describe_texts, held_out, training_rows
from wxforge.session import read_table

#: Labelled vectors sent to every task: 4,096 rows of 48 numbers are under 1 MB.
LABELLED_ROWS = 4_096
DIMENSIONS = 48
NEIGHBOURS = 25
#: Similarities are raised to this power, so that close neighbours count for more.
SHARPNESS = 8


def _classes() -> np.ndarray:
    """Class of each byte: lower case and all beyond ASCII, capitals, digits, line ends, other
    white space, and each mark by itself."""
    of = np.zeros(256, dtype=np.int64)
    n = 5
    for b in range(128):
        c = chr(b)
        if c.isspace():
            of[b] = 3 if c == "\n" else 4
        elif c.isalnum():
            of[b] = 2 if c.isdigit() else int(c.isupper())
        elif b > 32:
            of[b], n = n, n + 1
    return of


CLASSES = _classes()
KINDS = int(CLASSES.max()) + 1
PAIRS = KINDS * KINDS
#: Pairs of classes; eight terms for how often words and lines repeat; twelve for length.
TERMS = PAIRS + 8 + 12


def terms(text: bytes) -> np.ndarray:
    """Square roots of the terms' shares of a text; all zero but one for an empty text."""
    out = np.zeros(TERMS, dtype=np.float32)
    codes = CLASSES[np.frombuffer(text, dtype=np.uint8)]
    if len(codes) > 1:
        out[:PAIRS] = np.bincount(codes[:-1] * KINDS + codes[1:], minlength=PAIRS)
        out[:PAIRS] /= len(codes) - 1
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    n = max(len(words), 1)
    repeated = (
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1) if len(words) > 2 else 0,
        1 - len(set(lines)) / max(len(lines), 1),
    )
    for i, share in enumerate(repeated):
        out[PAIRS + 2 * i : PAIRS + 2 * i + 2] = share, share > 0.1
    out[PAIRS + 8 + min(int(np.log2(len(words) + 1)), 11)] = 0.1
    return np.sqrt(out)


class NeighbourVotes:
    """Labelled latent vectors and the way from terms to them."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.mean = rows.mean(axis=0) if len(rows) else np.zeros(TERMS, dtype=np.float32)
        # Rare terms weigh more, as inverse document frequencies do.
        self.weight = 1 / (0.02 + rows.std(axis=0)) if len(rows) else np.ones(TERMS, dtype=np.float32)
        centred = (rows - self.mean) * self.weight
        _, axes = np.linalg.eigh(centred.T @ centred)
        self.axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        self.vectors = self.latent(rows)

    def latent(self, rows: np.ndarray) -> np.ndarray:
        v = ((rows - self.mean) * self.weight).astype(np.float32) @ self.axes
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def vote(self, rows: np.ndarray) -> np.ndarray:
        """Share of label 1 among each row's neighbours, by similarity; 0.5 without any."""
        k = min(NEIGHBOURS, len(self.labels))
        if not k:
            return np.full(len(rows), 0.5)
        cosines = self.latent(rows) @ self.vectors.T
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3).astype(np.float64) ** SHARPNESS
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> NeighbourVotes:
    """Vectors of at most ``LABELLED_ROWS`` documents labelled 0 or 1 outside the held-out
    fifth."""
    sample = describe_texts(
        training_rows(docs, labels.where(F.col(label).isin(0, 1)), label, LABELLED_ROWS),
        lambda texts: {"terms": [terms(t) for t in texts]},
        "terms array<float>",
    ).toArrow()
    rows = sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)
    return NeighbourVotes(rows, sample["label"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, high for good text) and predicted
    (1 from 0.3). Null texts count as empty, rows repeating an id are scored each."""
    model = train(docs, labels)

    def score(texts: list[bytes]) -> dict:
        return {"score": model.vote(np.stack([terms(t) for t in texts]))}

    return describe_texts(docs.select("doc_id", "text"), score, "score double").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
