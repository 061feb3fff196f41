"""Token ids in binary shard files with keyed access.

A shard file holds documents in ascending order of their ids: first the raw token ids of
one document after another, each closed by the end id, as little-endian unsigned integers
of two bytes (four for vocabularies over 65,536), then an index and the index's length.
The index answers where a document starts in constant time. A minimal perfect hash gives
every key of the file a slot of its own, without storing keys; the slot holds a fingerprint
that exposes keys the file doesn't have, and the number of the document's first record.

Spark's text writer writes the files, so they may lie on any file system Spark reaches and
a lost task leaves nothing behind: a document is a "line" and the end id is the line end.
"""

from __future__ import annotations

import io
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge.llm.common import BLOCK_ROWS, stored
from wxforge.session import new_work_dir, read_table

END_ID = 1
#: Text bytes that make up a shard file, roughly.
SHARD_TEXT_BYTES = 16 << 20
#: Words that a Python worker remembers before it forgets those it hasn't met for as long.
REMEMBERED_WORDS = 300_000
#: New words that go to the tokenizer as one text, and such texts in one call.
JOINED_WORDS, JOINED_TEXTS = 512, 8
#: Closing marks that are tokens apart from a letter before them.
MARKS = b".,;:!?"
#: The key of documents whose id is null.
NULL_KEY = -(1 << 63)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread unsigned hashes of long keys (the finisher of a splitmix generator)."""
    with np.errstate(over="ignore"):
        h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash over distinct long keys, about three bits a key.

    On each level keys fall on twice as many places as there are keys. Places hit once are
    marked and settle their key; the others go on to the next level. A key's slot is the
    number of marks before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level) - 1 for level in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = (_mixed(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
            hits = np.bincount(places, minlength=2 * len(keys))
            levels.append(hits == 1)
            keys = keys[hits[places] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; any slot, or -1, for keys that aren't in the set."""
        slots = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            places = (_mixed(keys[open_], i) % np.uint64(len(level))).astype(np.int64)
            hit = level[places]
            slots[open_[hit]] = self.before[i] + self.ranks[i][places[hit]]
            open_ = open_[~hit]
        return slots


FINGERPRINT_SEED = 1000


def _index(keys: np.ndarray, lengths: np.ndarray) -> bytes:
    """The index of a file whose records have these ascending keys and numbers of ids."""
    distinct, first = np.unique(keys, return_index=True)
    perfect = PerfectHash.of(distinct)
    slot = perfect.slots(distinct)
    prints, record = np.empty(len(distinct), dtype=np.uint32), np.empty(len(distinct), dtype=np.int64)
    prints[slot] = _mixed(distinct, FINGERPRINT_SEED).astype(np.uint32)
    record[slot] = first
    out = io.BytesIO()
    np.savez(
        out,
        keys=keys,
        starts=np.cumsum(np.r_[0, lengths]),
        sizes=np.array([len(level) for level in perfect.levels], dtype=np.int64),
        marks=np.packbits(np.concatenate([*perfect.levels, np.zeros(0, dtype=bool)])),
        prints=prints,
        record=record,
    )
    block = out.getvalue()
    return block + len(block).to_bytes(8, "little")


class ShardFile:
    """A shard file's content, with its documents by key."""

    def __init__(self, content: bytes, width: int):
        end = len(content) - width  # the writer closes the index like any line
        size = int.from_bytes(content[end - 8 : end], "little")
        index = np.load(io.BytesIO(content[end - 8 - size : end - 8]))
        self.keys, self.starts = index["keys"], index["starts"]
        self._prints, self._record = index["prints"], index["record"]
        sizes = index["sizes"]
        marks = np.unpackbits(index["marks"], count=int(sizes.sum())).astype(bool)
        self._hash = PerfectHash(np.split(marks, np.cumsum(sizes)[:-1]) if len(sizes) else [])
        self.ids = np.frombuffer(content, dtype=f"<u{width}", count=int(self.starts[-1]))

    def records(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key's first record, -1 for keys the file doesn't have."""
        slots = self._hash.slots(keys)
        known = slots >= 0
        known[known] = self._prints[slots[known]] == _mixed(keys[known], FINGERPRINT_SEED).astype(np.uint32)
        return np.where(known, self._record[slots], -1) if len(self._record) else slots

    def document(self, record: int) -> np.ndarray:
        return self.ids[self.starts[record] : self.starts[record + 1]]


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    For tokenizers that ignore case and never join text across ASCII white space or between a
    letter and a closing mark, as lower-case ones with word ends, this gives the ids of the
    whole text at a fraction of the time. New words of letters alone are encoded many at a
    time and told apart by the ids that end a word.
    """

    def __init__(self, tokenizer_json: str, width: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.width, self.type = width, f"<u{width}"
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or "</w>"
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.marks: dict[bytes, bytes] = {b"": b""}

    def _each(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(f.ids, dtype=self.type) for f in found]

    def _encode_letters(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word, which consists of letters."""
        texts = [b" ".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        for i in range(0, len(texts), JOINED_TEXTS):
            for ids in self._each(texts[i : i + JOINED_TEXTS]):
                block, start = ids.tobytes(), 0
                for end in ((np.flatnonzero(self.ends_word[ids]) + 1) * self.width).tolist():
                    yield block[start:end]
                    start = end

    def _learn(self, words: list[bytes]) -> None:
        """Adds new words. Those that differ in closing marks alone, or in case, are encoded once."""
        letters, other = {}, []
        for word in words:
            core = word.rstrip(MARKS)
            if core.isalpha():  # of ASCII letters
                letters[word] = core.lower()
            elif not word.isascii() and core.decode().lower().isalpha():
                letters[word] = core
            else:
                other.append(word)
        new = list(set(letters.values()).difference(self.known))
        ids = dict(zip(new, self._encode_letters(new), strict=True))
        marks, known = self.marks, self.known
        for word, core in letters.items():
            tail = word[len(core) :]
            if tail not in marks:
                marks[tail] = self._each([tail])[0].tobytes()
            known[word] = (ids.get(core) or known[core]) + marks[tail]
        for i in range(0, len(other), JOINED_WORDS):
            block = other[i : i + JOINED_WORDS]
            known.update(zip(block, (x.tobytes() for x in self._each(block))))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.earlier, self.marks = {}, self.known, {b"": b""}
        new = []
        for word in {w for words in split for w in words}.difference(self.known):
            if word in self.earlier:
                self.known[word] = self.earlier.pop(word)
            else:
                new.append(word)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, width: int) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json, width)


def _id_width(tokenizer_json: str) -> int:
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> int:
    """Writes the token ids of ``docs`` (doc_id, text) under ``path``, a folder that doesn't
    exist yet, and returns the bytes per id.

    Null texts count as empty and have the end id alone. Null ids come first. Rows repeating
    an id are stored one after the other. An empty table gives files without documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    width = _id_width(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, width)
        keys, lengths = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                encoded = encoder.encode(part.column(1).cast(pa.binary()).fill_null(b"").to_pylist())
                keys.append(part.column(0).fill_null(NULL_KEY).to_numpy(zero_copy_only=False))
                lengths.append(np.array([len(e) // width + 1 for e in encoded]))
                yield pa.RecordBatch.from_arrays([pa.array(encoded, pa.binary())], names=["record"])
        index = _index(np.concatenate(keys), np.concatenate(lengths))
        yield pa.RecordBatch.from_arrays([pa.array([index], pa.binary())], names=["record"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
        # The row's number lets the rows of one id go on in the next file.
        .repartitionByRange(1 + size // SHARD_TEXT_BYTES, F.col("doc_id").asc_nulls_first(), "row")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
        .select("doc_id", "text")
        .mapInArrow(run, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", chr(END_ID) + "\0" * (width - 1))
        .text(path)
    )
    return width


def read_token_files(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens with the
    end id, and ids_crc32 over the ids as unsigned integers of four bytes. Each document is
    looked up by its key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                shard = ShardFile(content.as_py(), width)
                copy = np.arange(len(shard.keys)) - np.searchsorted(shard.keys, shard.keys)
                records = shard.records(shard.keys) + copy
                sums = [zlib.crc32(shard.document(r).astype("<u4").tobytes()) for r in records]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name.as_py()] * len(records), pa.string()),
                        pa.array(shard.keys, pa.int64()),
                        pa.array(shard.starts[records], pa.int64()),
                        pa.array(shard.starts[records + 1] - shard.starts[records], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["file", "key", "offset", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    found = stored(
        files.mapInArrow(run, "file string, key long, offset long, n_tokens long, ids_crc32 long"), "token-digests"
    )
    # One row per file: its ids follow those of all files with smaller keys.
    totals = found.groupBy("file").agg(F.min("key").alias("first"), F.sum("n_tokens").alias("n"))
    order = Window.orderBy("first", "file")
    bases = totals.select("file", (F.sum("n").over(order) - F.col("n")).alias("base"))
    return found.join(bases, "file").select(
        F.when(F.col("key") != NULL_KEY, F.col("key")).alias("doc_id"),
        (F.col("base") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )


def tokenized_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files to a fresh folder in the shared one and reads them back.
    The tokenizer defaults to the lower-case word BPE in the folder $TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_work_dir(docs.sparkSession, "token-files")
    width = write_token_files(docs, tokenizer_file, path)
    return read_token_files(docs.sparkSession, path, width)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return tokenized_documents(read_table(spark, tables_dir, "documents"))
