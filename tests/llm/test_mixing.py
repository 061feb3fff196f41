"""Mixing against a plain-Python water-filling and prefix cut."""

from wxforge.llm.mixing import mixed_documents, mixed_shares

SCHEMA = "doc_id long, text string, source string, key string"


def make(spark, sizes):
    rows = [(i, " ".join(["w"] * n) if n is not None else None, s, "x") for i, (n, s) in enumerate(sizes)]
    return spark.createDataFrame(rows, SCHEMA)


def targets(size_of, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted([s for s in size_of if s is not None]) + [s for s in size_of if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = share * sum(size_of.values()), set(names), {}
    while True:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * size_of[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = most * size_of[s]
            left -= out[s]
            open_.remove(s)


def test_targets_and_taken_words(spark):
    sizes = [(7 + i % 50, "abcdefg"[min(i % 11, 6)]) for i in range(400)] + [(None, "a"), (0, "b"), (300, None), (5, "zero"), (0, "void")]
    docs = make(spark, sizes)
    got = mixed_shares(docs).collect()
    assert len(got) == len(sizes)
    size_of = {}
    for n, s in sizes:
        size_of[s] = size_of.get(s, 0) + (n or 0)
    want = targets(size_of)
    taken = dict.fromkeys(size_of, 0)
    for r in got:
        assert r.source_size == size_of[r.source] and abs(r.target - want[r.source]) < 1e-6
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for s, n in taken.items():
        assert abs(n - want[s]) <= 0.5 + 1e-6, (s, n, want[s])
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixed_shares(docs).collect()), key=str)


def test_mixed_documents_hold_the_taken_words(spark):
    docs = make(spark, [(9 + i % 40, "ab"[i % 7 == 0]) for i in range(60)])
    want = {r.doc_id: r.taken for r in mixed_shares(docs).collect()}
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    got = dict.fromkeys(want, 0)
    for r in out.collect():
        got[r.doc_id] += len(r.text.split())
    assert got == want


def test_repeated_rows_and_empty_table(spark):
    docs = make(spark, [(10, "a"), (20, "b"), (0, "c")])
    twice = docs.union(docs)
    assert sum(r.taken for r in mixed_shares(twice).collect()) in range(85, 92)
    assert mixed_shares(docs.limit(0)).count() == 0
    assert mixed_documents(docs.limit(0)).count() == 0
