"""Near duplicates against a comparison of all pairs of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from wxforge.llm import simhash as simhash_module
from wxforge.llm.simhash import MASKS, _enough_shared, fingerprint_links, near_duplicates, simhash, without_near_duplicates
from wxforge.operators.components import connected_components


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest position reachable over links of three bits at most."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (1 << 64) - 1).count("1") <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_documents(spark):
    rnd = random.Random(3)
    base = [" ".join(rnd.choice("Abcdefgh ÄÉ ") + str(rnd.randrange(99)) for _ in range(200)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one two", "a b\tc", "A B C"]
    for t in base:
        texts += [t, t]
        for _ in range(6):
            w = t.split(" ")
            w[rnd.randrange(len(w))] = "new"
            texts.append(" ".join(w))
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = [plain_simhash(t) for t in texts]
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
        i: (p, c) for i, (p, c) in enumerate(zip(prints, classes(prints)))
    }


@pytest.mark.parametrize("long_list", [10_000, 5])
def test_large_and_chained_groups(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash_module, "LONG_LIST", long_list)
    rnd = random.Random(5)
    prints = [rnd.getrandbits(64) for _ in range(60)]
    ball, chain = rnd.getrandbits(64), rnd.getrandbits(64)
    prints += [ball ^ sum(1 << rnd.randrange(64) for _ in range(2)) & (1 << 64) - 1 for _ in range(200)]
    for _ in range(80):
        chain ^= 1 << rnd.randrange(64) | 1 << rnd.randrange(64) | 1 << rnd.randrange(64)
        prints.append(chain)
    prints = sorted(set(np.array(prints, dtype=np.uint64).astype(np.int64).tolist()))
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    root = {r.node: r.root for r in connected_components(links).collect()}
    assert [root.get(p, p) for p in prints] == [prints[c] for c in classes(prints)]


def test_any_three_differing_bytes_leave_a_common_posting():
    for places in combinations(range(8), 3):
        differing = sum(0xFF << 8 * i for i in places)
        assert sum(m & (1 << 64) - 1 & differing == 0 for m in MASKS) == 1


def test_counting_shared_bytes_rejects_pairs_that_meet():
    rnd = random.Random(8)
    prints = np.array([rnd.getrandbits(32) for _ in range(500)], dtype=np.int64)  # all meet by four zero bytes
    enough = _enough_shared(prints[1:] ^ prints[0])
    plain = [sum(a == b for a, b in zip(int(p).to_bytes(8), int(prints[0]).to_bytes(8))) >= 5 for p in prints[1:]]
    assert enough.tolist() == plain and 0 < sum(plain) < 30


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [(5, "x y z", "p"), (3, "X Y Z", None), (3, "X Y Z", None), (None, "lone text here", "q"), (7, None, "r"), (8, "", "s")],
        "doc_id long, text string, _key string",
    )
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, "X Y Z", None), (None, "lone text here", "q"), (7, None, "r")], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
    assert simhash(b"") == 0


def test_unrelated_documents_with_null_or_repeated_ids_stay(spark):
    texts = ["one lone text here", "quite another story", "the third of them all"]
    docs = spark.createDataFrame([(i, t) for t in texts for i in (None, None)] + [(4, t + " " + t[::-1]) for t in texts], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in without_near_duplicates(docs).collect())
    assert kept == sorted([(0, t) for t in texts] + [(4, t + " " + t[::-1]) for t in texts])
