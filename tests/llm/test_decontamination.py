"""Benchmark questions, all made up, are found in documents under other numbers and names."""

import random

from wxforge.llm.decontamination import benchmark_leaks, without_leaks

ITEMS = [
    (1, "The baker Anna sold 12 loaves before noon and 30 loaves after noon. How many loaves did Anna sell that day in total?"),
    (2, "Water boils at a lower temperature on high mountains because the air pressure there is much lower than at sea"),
    (3, "too short to tell"),
    (4, None),
    (None, "Water boils at a lower temperature on high mountains because the air"),
]
FILLER = "some clean words that stand before and after, "
DOCS = [
    (10, FILLER + ITEMS[0][1] + " " + FILLER, True),
    (11, FILLER + "The baker Boris sold 7 loaves before noon and 9 loaves after noon. How many loaves did Boris sell that day in total?", True),
    (12, "The baker Boris sold 7 loaves before noon and 9 loaves after noon. How many loaves did Carla sell that day in total?", False),
    (13, (FILLER + ITEMS[1][1]).upper().replace(" ", "!! "), True),
    (14, "water boils at a lower temperature on high mountains, said nobody", False),
    (15, FILLER * 30, False),
    (16, "", False),
    (17, None, False),
    (18, "too short to tell", True),
    (10, FILLER + ITEMS[0][1] + " " + FILLER, True),
]


def test_leaks(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t, _ in DOCS] + [(None, ITEMS[0][1], None)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    leaks = benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(10, 1), (11, 1), (13, 2), (18, 3)]
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(i for i, _, bad in DOCS if not bad)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEMS[0][1])], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def leaks(spark, items, docs):
    frames = [spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string") for key, texts in (("doc_id", docs), ("item_id", items))]
    return sorted((r.doc_id, r.item_id) for r in benchmark_leaks(*frames).collect())


def test_equal_values_may_change_apart(spark):
    bag = "There are {} red and {} blue balls in the bag and one of them is taken out at random"
    long = "The baker {} sold bread before noon and more of it after noon, so how many loaves did {} sell on that day in total if none was left over"
    docs = [bag.format(4, 5), long.format("Anna", "Carla"), long.format("Boris", "Boris")]
    assert leaks(spark, [bag.format(3, 3), long.format("Anna", "Anna")], docs) == [(0, 0), (1, 1), (2, 1)]


def test_questions_of_few_plain_words(spark):
    items = ["12 7 19 26 33 40 47 54 61 68 what next", "What is 17 times 23?", "Say, Anna Boris Carla David Emil Frida Gustav Hanna Ida"]
    docs = [FILLER + item + " " + FILLER for item in items]
    docs += ["1 2 3 4 5 6 7 8 9 10 what next", "What is 18 times 23?", "Say, Otto Boris Carla Xaver Emil Frida Yusuf Hanna Ida"]
    assert leaks(spark, items, docs) == [(0, 0), (1, 1), (2, 2)]


def test_short_questions_must_stand_alone(spark):
    items = ["The?", "What is", "Who wrote Hamlet?", "Is 3.5 more than 3, or less?"]
    docs = [
        "The cat sat on the mat. What is it? The, what is",
        "Nobody knows. Who wrote Hamlet? (Shakespeare.)",
        "they asked who wrote hamlet and why",
        "the",
        "WHAT IS?!",
        "Line one\nis 3.5 more than 3 - or less\nline three",
        "Who\nwrote: Hamlet",
        "?! ...",
    ]
    assert leaks(spark, items, docs) == [(1, 2), (3, 0), (4, 1), (5, 3), (6, 2)]


def plain_search(items, docs):
    """Copies of questions, searched place by place: 13 running words or the whole question."""
    found = set()
    for d, doc in enumerate(docs):
        words = doc.split()
        for i, item in enumerate(items):
            asked = item.split()
            n = min(13, len(asked))
            runs = {tuple(asked[k : k + n]) for k in range(len(asked) - n + 1)}
            if any(tuple(words[k : k + n]) in runs for k in range(len(words) - n + 1)):
                found.add((d, i))
    return sorted(found)


def test_copies_match_a_plain_search(spark):
    # Made-up words without numbers, names or units, so a template is the text itself.
    rng = random.Random(3)
    words = [a + b for a in ("ba", "ko", "lu", "mi") for b in ("ra", "ne", "to", "su", "vi")]
    items = [" ".join(rng.choices(words, k=rng.randrange(8, 30))) for _ in range(25)]
    docs = []
    for _ in range(60):
        asked, around = rng.choice(items).split(), rng.choices(words, k=400)
        start = rng.randrange(len(asked))
        docs.append(" ".join(around[:200] + asked[start : start + rng.randrange(5, 30)] + around[200:]))
    docs[0] = " ".join(rng.choices(words, k=30_000) + items[0].split())
    want = plain_search(items, docs)
    assert 10 < len(want) < 60
    assert leaks(spark, items, docs) == want
