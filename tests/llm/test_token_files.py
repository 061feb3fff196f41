"""Token files read back exactly. Texts are made up, with control strings of tokenizers."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from wxforge.llm import token_files
from wxforge.llm.token_files import PerfectHash, ShardFile, tokenized_documents, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["don't", "I'LL", " ", "\n\t", "É", "é", " ́", " ", "<|endoftext|>", "<|end", "oftext|>", "12", "x9,5%", "ΣΑΣ", "🙂🙂", "ﬁ", "!!", "'", "s", "\x0b", "\x1c", " ", "İ", "word"]


def made_up_texts(n):
    rnd = random.Random(8)
    return ["".join(rnd.choices(PIECES, k=rnd.randrange(60))) for _ in range(n)] + [None, "", "  "]


def test_read_back(spark):
    texts = made_up_texts(400)
    rows = [(7 * i % 1009, t, 0) for i, t in enumerate(texts)]
    got = sorted(tokenized_documents(spark.createDataFrame(rows, "doc_id long, text string, start int"), FILE).collect())
    tokenizer, start = Tokenizer.from_file(FILE), 0
    for r, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())), text
        start += len(ids)


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(2, "b c"), (2, "b c"), (None, "a"), (1, None)], "doc_id long, text string")
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in tokenized_documents(docs, FILE).collect())
    assert got == [(0, None, 2), (2, 1, 1), (3, 2, 3), (6, 2, 3)]
    assert tokenized_documents(docs.limit(0), FILE).count() == 0


def test_rows_of_one_id_go_on_in_the_next_file(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "SHARD_TEXT_BYTES", 1000)
    docs = spark.range(2000).selectExpr("IF(id < 1000, NULL, 7L) AS doc_id", "'a b c' AS text")
    width = write_token_files(docs, FILE, str(tmp_path / "ids"))
    sizes = [len(ShardFile(p.read_bytes(), width).keys) for p in (tmp_path / "ids").iterdir() if p.name.startswith("part")]
    assert sum(sizes) == 2000 and max(sizes) < 1000
    got = sorted((r.start, r.doc_id) for r in token_files.read_token_files(spark, str(tmp_path / "ids"), width).collect())
    assert got == [(4 * i, None if i < 1000 else 7) for i in range(2000)]


def test_keyed_access(spark, tmp_path):
    docs = spark.range(500).selectExpr("id * 3 AS doc_id", "concat('text ', id) AS text")
    width = write_token_files(docs, FILE, str(tmp_path / "ids"))
    (file,) = (p for p in (tmp_path / "ids").iterdir() if p.name.startswith("part"))
    shard = ShardFile(file.read_bytes(), width)
    found = shard.records(np.arange(1500))
    assert (found[::3] == np.arange(500)).all()
    assert (np.delete(found, np.s_[::3]) == -1).all()
    assert shard.document(found[36])[-1] == 1


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50_000)
    assert (np.sort(PerfectHash.of(keys).slots(keys)) == np.arange(len(keys))).all()
