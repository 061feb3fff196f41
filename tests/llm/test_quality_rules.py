"""Measures against plain counting, and verdicts on texts made up for the tests."""

import random

from wxforge.llm.quality_rules import measure, rule_verdicts


def plain(text):
    words = text.split()
    marked = set()
    for i in range(len(words) - 7):
        for j in range(len(words) - 7):
            if i != j and words[i : i + 8] == words[j : j + 8]:
                marked.update(range(i, i + 8))
    lines = text.split("\n")
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(bool(x.strip()) and x in lines[:i] for i, x in enumerate(lines)),
        len(marked),
    )


def test_measures():
    rnd = random.Random(2)
    for _ in range(300):
        text = "".join(rnd.choice(["a", "é ", "b ", "#", "\n", "* ", "a b a b a b a b ", "🙂 "]) for _ in range(rnd.randrange(40)))
        assert measure(text.encode())[:5] == plain(text), text


def test_verdicts(spark):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    rows = []
    for i in range(600):
        words = [word() for _ in range(80)]
        kind = i % 10
        text = " ".join(words)
        if kind == 0:
            text = text.replace(" ", "*** ")
        if kind == 1:
            text = text.upper()
        if kind == 2:
            text = " ".join(w for w in words for _ in range(2))
        if kind == 3:
            text = " ".join(words[:10])
        rows.append((i, text, kind > 3))
    docs = spark.createDataFrame([r[:2] + (0,) for r in rows] + [(None, None, 1), (1000, "", 1), (5, rows[5][1], 1)], "doc_id long, text string, n_words int")
    got = rule_verdicts(docs).collect()
    assert len(got) == 603
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] == good for i, _, good in rows)
    assert not kept[None] and not kept[1000]
    assert rule_verdicts(docs.limit(0)).count() == 0
