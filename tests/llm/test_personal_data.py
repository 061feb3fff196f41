"""Formats against Python's re; contexts on made-up personnel numbers. No address, card or
number in here belongs to anyone."""

import hashlib
import random
import re

from wxforge.llm.personal_data import personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(d):
    return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_formats(spark):
    rnd = random.Random(6)
    pieces = ["a.b@c.de", "@", ".", "x", "é🙂", " ", "-", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "+49", "10.0.0.255", "256.1.1.1", "1", "22.", "_", "\n", "a@b.c_d@e.f", "007.1.02.3"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(25))) for _ in range(1500)]
    texts += [None, "", "1 " * 9000 + "+1 5550109999", "7" * 20000, "a" * 20000 + "@b." + "c." * 1500 + "d"]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text[:200], want, got[i].spans)
        assert got[i].n_phone == sum(w.startswith("phone") for w in want)
        assert got[i].spans.startswith(",".join(want))


def test_contexts_find_identifiers(spark):
    rows = [(i, f"Please note: reach me at user{i}@made-up.example today.") for i in range(8)]
    rows += [(100, "Or reach me at QX-77120-B, please"), (101, "see paragraph 12345678 there"), (101, "see paragraph 12345678 there"), (None, "reach me at QX-99")]
    got = sorted((r.doc_id or 0, r.spans) for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got[-3:] == [(100, "id:15:25"), (101, ""), (101, "")] and len(got) == 12
    assert personal_data(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def found(spark, texts):
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    ids = {r.doc_id: [s.split(":")[1:] for s in r.spans.split(",") if s.startswith("id:")] for r in rows}
    return [[text[int(a) : int(b)] for a, b in ids[i]] for i, text in enumerate(texts)]


def test_unknown_identifiers_do_not_weaken_a_context(spark):
    numbers = [f"QX-7712{i}-B" for i in range(9)]
    texts = [f"Please reach me at user{i}@made-up.example today." for i in range(4)]
    texts += [f"Please reach me at {n} today." for n in numbers]
    # Each context is trusted only through the values of the one before it.
    for step in ("badge of", "desk by", "locker for", "parking under"):
        texts += [f"The {step} {n} is taken." for n in numbers[:3]] + [f"The {step} {step[:2]}-90{len(step)}{i}-C is free." for i in range(3)]
        numbers = [f"{step[:2]}-90{len(step)}{i}-C" for i in range(3)]
    # Order numbers of which some have a card's check digit by chance, and dates.
    texts += [f"See order number {n} there." for n in ("4111111111111111", "5500005555555559", "4012888888881881")]
    texts += [f"See order number {n} there." for n in ("4111111111111112", "4111111111111113", "2020-05-17", "AB-12345")]
    got = found(spark, texts)
    assert got[:4] == [[]] * 4 and got[-7:] == [[]] * 7
    assert all(len(ids) == 1 for ids in got[4:-7]), got


def test_listed_identifiers(spark):
    texts = [f"Please reach me at user{i}@made-up.example today." for i in range(4)]
    texts += [
        "Please reach me at QX-77120-B, QX-77121-B and QX-77122-B today.",
        "Please reach me at longer10@made-up.example, QX-77123-B today.",
        "Of AB-123456 say: reach me at QX-77124-B",
        "QX-77125-B at QX-77126-B",
    ]
    assert found(spark, texts)[4:] == [["QX-77120-B", "QX-77121-B", "QX-77122-B"], ["QX-77123-B"], ["QX-77124-B"], []]


def test_secrets_lead_to_others(spark):
    # Made-up keys; the last ones are too short to be seeds, or follow other words.
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(5)]
    long_word = "x" * 300
    texts = [f'Then they set token = "{key}" and went on.' for key in keys]
    texts += ['They set token = "ab12cd34"', f"{'prefix' * 20}7 is no key, and neither is {'word' * 300}", f"chapter 12-{keys[0][:5]}"]
    texts += [f"{long_word} {key}" for key in keys] + [f"{long_word} {'letters' * 9}-77"]
    got = found(spark, texts)
    assert got[:6] == [[key] for key in keys] + [["ab12cd34"]]
    assert got[6:8] == [[], []]
    assert got[8:] == [[key] for key in keys] + [["letters" * 9 + "-77"]]
