"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from wxforge.llm.collocations import collocations


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_collocations(rows, top, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        for p, a in often.items():
            inside = any(
                100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in often.items()
                if len(q) > len(p)
            )
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group_suffixes", [3, 200, 1 << 18])
def test_same_as_plain_count(spark, group_suffixes):
    rnd = random.Random(11)
    phrases = ["New York city", "été à la", "of the", "a a a a a", "x;y", "one two three four five", "the", "\x00 odd"]
    rows = [(rnd.choice(["en", "en", None, "fr"]), None), ("en", ""), ("xx", ". , \n")]
    for _ in range(150):
        text = "".join(rnd.choice(phrases) + rnd.choice([" ", " ", " ", "\t", ". ", "\n", "  "]) for _ in range(rnd.randrange(40)))
        rows.append((rnd.choice(["en", "en", None, "fr"]), text))
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = [tuple(r) for r in collocations(docs, top=25, least=30, group_suffixes=group_suffixes).collect()]
    assert sorted(got) == plain_collocations(rows, 25, 30)


def test_empty_table_and_long_text(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    rows = [("en", "word " * 20_000 + "w" * 100_000)]
    got = [tuple(r) for r in collocations(spark.createDataFrame(rows, schema)).collect()]
    assert got == plain_collocations(rows, 2000, 30)
