"""Language-model scores against plain counts and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxforge.llm.common import packed, unpacked
from wxforge.llm.language_model import gather_counts, learn_weights, text_scores

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w.decode() for w in lowered.encode().split()] + [None]


def made_up_texts(n, seed):
    """Each word is mostly followed by one of two others, so the word before tells much."""
    rnd = random.Random(seed)
    texts = []
    for _ in range(n):
        w, words = rnd.randrange(80), []
        for _ in range(rnd.randrange(60)):
            words.append(rnd.choice(["Word", "wort", "mÖt"]) + str(w) if rnd.random() < 0.1 else f"w{w}")
            w = (2 * w + rnd.randrange(2)) % 80 if rnd.random() < 0.9 else rnd.randrange(80)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block_bytes", [500, 1 << 20])
def test_scores_follow_the_counts(spark, block_bytes):
    texts = [None, "", " \n", "Never seen before", "a" * 30_000, *made_up_texts(400, 3)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "w1 w2", None), (7, texts[7], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    trains = F.col("doc_id") % 4 != 3
    weights = learn_weights(gather_counts(docs, trains, block_bytes))
    got = text_scores(docs, trains, block_bytes).collect()

    trained = [tokens(t) for i, t, _ in rows if i is None or i % 4 != 3]
    words, pairs = Counter(w for t in trained for w in t), Counter(p for t in trained for p in zip([None, *t], t))
    n, v = sum(words.values()), len(words)
    want = []
    for doc_id, text, _ in rows:
        t, score = tokens(text), 0.0
        for before, w in zip([None, *t], t):
            of = weights.by_bucket[words[before].bit_length()]
            score += math.log10(of[0] * pairs[before, w] / max(words[before], 1) + of[1] * words[w] / n + of[2] / (v + 1))
        base = sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        want.append((doc_id or -1, doc_id is not None and doc_id % 4 == 3, len(t), sum(w in words for w in t), n, base, score))
    assert np.allclose(
        np.array(sorted((r.doc_id or -1, *r[1:]) for r in got), dtype=float), np.array(sorted(want), dtype=float), rtol=1e-9
    )
    assert np.allclose(weights.by_bucket.sum(axis=1), 1)


def test_held_out_texts_are_likelier_than_by_single_words(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(made_up_texts(1500, 5))], SCHEMA)
    held = text_scores(docs, F.col("doc_id") % 10 != 0).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] / held[2] > held[1] / held[2] + 0.5


def test_empty_table_and_packing(spark):
    assert text_scores(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    for values in ([], [0], [1, 255, 256], [2**40, 3]):
        assert unpacked(packed(np.array(values, dtype=np.int64))).tolist() == values
