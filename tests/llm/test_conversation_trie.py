"""The conversation trie against one built from all prefixes in plain Python."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from wxforge.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(rows, others=()):
    turns = defaultdict(list)
    for c in others:
        turns[c] = []
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(ts, key=lambda t: t[:2])) for c, ts in turns.items()}
    members = defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    nodes = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        nodes.add((
            convs[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            sha256(",".join(str(c) for c in convs if paths[c] == node).encode()).hexdigest(),
        ))
    return nodes


# Made-up turns: short letters and a few odd values.
@pytest.mark.parametrize("container_paths", [1, 3, 1000])
def test_random_conversations(spark, container_paths):
    rnd = random.Random(7)
    rows = []
    for conv in range(-3, 60):
        start = [("user", "same beginning"), ("assistant", "é")] * rnd.choice([0, 3, 3])
        turns = start + [(rnd.choice(["user", None]), rnd.choice(["a", "b", "", None])) for _ in range(rnd.randrange(5))]
        rows += [(conv, i if i else None, r, t, "extra") for i, (r, t) in enumerate(turns)]
    rows += [(100 + c, i, "user", "copy", None) for c in range(20) for i in range(3)]
    rows += [(None, 0, "user", "of no conversation", None)]
    rnd.shuffle(rows)
    others = [5, 200, 201]
    got = conversation_trie(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in others], "conv_id long"), container_paths
    )
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(rows, others)


def test_empty_and_single(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(9, 0, "user", "x" * 50_000, None), (9, 0, "user", "x" * 50_000, None)]
    assert {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == plain_trie(rows)
