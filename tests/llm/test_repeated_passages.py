"""Removed words against a dictionary of all windows, with buckets of a few documents."""

import random

import pytest

from wxforge.llm import repeated_passages
from wxforge.llm.repeated_passages import without_repeated_passages


def plain(rows):
    first = {}
    split = [(i if i is not None else 2**63, (t or "").encode().split()) for i, t, _ in rows]
    for i, words in split:
        for j in range(len(words) - 12):
            key = tuple(words[j : j + 13])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for j in range(len(words) - 12):
            if first[tuple(words[j : j + 13])] < i:
                gone.update(range(j, j + 13))
        out.append((i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("bucket_bytes", [2_000, 1 << 22])
def test_removed_words(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_passages, "BUCKET_TEXT_BYTES", bucket_bytes)
    rnd = random.Random(9)
    word = lambda: rnd.choice("abcdeé") + str(rnd.randrange(30))
    passages = [[word() for _ in range(rnd.randrange(13, 40))] for _ in range(8)]
    rows = []
    for i in rnd.sample(range(1000), 150):
        words = [word() for _ in range(rnd.randrange(30))]
        for _ in range(rnd.randrange(4)):
            p = rnd.choice(passages)
            a = rnd.randrange(len(p) - 12)
            words += p[a : rnd.randrange(a + 13, len(p) + 1)] + [word()] * rnd.randrange(20)
        rows.append((i, rnd.choice([" ", "\n", " \t"]).join(words), 0))
    rows += [rows[3], rows[4], (None, rows[5][1], 0), (2000, None, 0), (2001, "", 0), (2002, " ".join("x" * 40), 0), (2003, " ".join("x" * 14), 0)]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, bucket int")).collect()
    assert sorted((r.doc_id if r.doc_id is not None else 2**63, *r[1:]) for r in got) == plain(rows)


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_of_one_id_are_dealt_over_buckets(spark):
    docs = spark.range(4000).selectExpr("IF(id % 2 = 0, NULL, 7L) AS doc_id", "'same words' AS text")
    sizes = [r["count"] for r in repeated_passages._dealt(docs, 20).groupBy("bucket").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 300
