"""Removing passages that earlier documents already have.

Documents are dealt into buckets of a few megabytes. Each bucket sends the hashes of its
13-word windows, each once, to shards by hash; a shard confirms which of them an earlier
document of another bucket has too. Back in the bucket the confirmed windows are merged into
the recurring passages they cover, and an Aho-Corasick automaton over words, one per bucket,
is compiled from these. All the bucket's documents stream through it, which locates every
occurrence. Automata thus stay as small as a bucket however large the corpus is, and a
passage that most documents share costs each bucket one hash per window, not one per copy.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.session import read_table

WINDOW = 13
BUCKET_TEXT_BYTES = 4 << 20
#: Where documents without an id stand in the order: last.
NULL_ID = (1 << 63) - 1

_FACTORS = np.array([xxhash.xxh64_intdigest(bytes([i])) | 1 for i in range(WINDOW)], dtype=np.uint64)


class Bucket:
    """The words of some documents, in ascending order of their ids, as numbers.

    ``codes`` are the words of all documents one after the other and ``starts`` says where
    each document begins. ``at`` lists the windows by their first word, ``hashes`` their
    hashes and ``owner`` the number of their document.
    """

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].fill_null(NULL_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.order, self.ids = order, ids[order]
        texts = table["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        known: dict[bytes, int] = {}
        codes, lengths = [], []
        for i in order:
            words = texts[i].split()
            lengths.append(len(words))
            codes.append(np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64))
        self.words = list(known)
        self.starts = np.cumsum([0, *lengths])
        self.codes = np.concatenate(codes) if codes else np.zeros(0, dtype=np.int64)

        of_word = np.array([xxhash.xxh64_intdigest(w) for w in self.words], dtype=np.uint64)
        windows = np.maximum(np.array(lengths) - WINDOW + 1, 0)
        self.owner = np.repeat(np.arange(len(lengths)), windows)
        self.at = np.arange(len(self.owner)) + (self.starts[:-1] - np.cumsum(windows) + windows)[self.owner]
        self.hashes = np.zeros(len(self.at), dtype=np.uint64)
        if len(self.at):
            hashed = of_word[self.codes]
            for i, factor in enumerate(_FACTORS):
                self.hashes += hashed[self.at + i] * factor
            self.hashes ^= self.hashes >> np.uint64(29)


def _asked(table: pa.Table, shards: int) -> pa.Table:
    """A bucket's windows by shard. Hashes stand in the order of the first document that has
    them, so that ``ids`` and ``counts`` say which that is."""
    bucket = Bucket(table)
    hashes, first = np.unique(bucket.hashes, return_index=True)
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((first, shard))
    hashes, first, shard = hashes[order], first[order], shard[order]
    rows = []
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else []
    for a, b in zip(cuts, [*cuts[1:], len(shard)]):
        owners, counts = np.unique(bucket.owner[first[a:b]], return_counts=True)
        rows.append((int(shard[a]), hashes[a:b].tobytes(), bucket.ids[owners].tobytes(), counts.tobytes()))
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.table(
        {
            "shard": pa.array(columns[0], pa.int64()),
            "bucket": pa.array([table["bucket"][0].as_py()] * len(rows), pa.int64()),
            "hashes": pa.array(columns[1], pa.binary()),
            "ids": pa.array(columns[2], pa.binary()),
            "counts": pa.array(columns[3], pa.binary()),
        }
    )


def _confirmed(table: pa.Table) -> pa.Table:
    """For each bucket the hashes of a shard that a smaller id in another bucket has too."""
    parts = [np.frombuffer(x, dtype=np.uint64) for x in table["hashes"].to_pylist()]
    firsts = [
        np.repeat(np.frombuffer(i, dtype=np.int64), np.frombuffer(n, dtype=np.int64))
        for i, n in zip(table["ids"].to_pylist(), table["counts"].to_pylist())
    ]
    hashes, first = np.concatenate(parts), np.concatenate(firsts)
    order = np.lexsort((first, hashes))
    group = np.cumsum(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) - 1
    least = first[order][np.flatnonzero(np.r_[True, group[1:] != group[:-1]])]
    earlier = np.empty(len(hashes), dtype=bool)
    earlier[order] = least[group] < first[order]
    ends = np.cumsum([len(p) for p in parts])
    found = [p[earlier[end - len(p) : end]].tobytes() for p, end in zip(parts, ends)]
    return pa.table({"bucket": table["bucket"], "hashes": pa.array(found, pa.binary())})


def _located(bucket: Bucket, confirmed: np.ndarray) -> np.ndarray:
    """Marks the words of every occurrence of a recurring passage after its first document."""
    removed = np.zeros(len(bucket.codes), dtype=bool)
    if not len(bucket.at):
        return removed
    distinct, where, kind = np.unique(bucket.hashes, return_index=True, return_inverse=True)
    first = bucket.ids[bucket.owner[where]]
    first[np.isin(distinct, confirmed)] = -(1 << 63)
    first = first[kind]  # the document, if it is in this bucket, that keeps the window
    again = np.flatnonzero((first < bucket.ids[bucket.owner]))
    if not len(again):
        return removed
    # Windows that follow each other in a document make one passage.
    new = np.r_[True, (np.diff(bucket.at[again]) > 1) | (np.diff(bucket.owner[again]) > 0)]
    begins = np.flatnonzero(new)
    keeper = np.maximum.reduceat(first[again], begins)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for a, b, kept_by in zip(begins, [*begins[1:], len(again)], keeper.tolist()):
        passage = tuple(bucket.codes[bucket.at[again[a]] : bucket.at[again[b - 1]] + WINDOW].tolist())
        automaton.add_word(passage, (len(passage), kept_by))
    automaton.make_automaton()
    for doc_id, start, end in zip(bucket.ids.tolist(), bucket.starts[:-1].tolist(), bucket.starts[1:].tolist()):
        if end - start >= WINDOW:
            for last, (length, kept_by) in automaton.iter(tuple(bucket.codes[start:end].tolist())):
                if kept_by < doc_id:
                    removed[start + last + 1 - length : start + last + 1] = True
    return removed


def _cleaned(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a bucket without their recurring passages."""
    bucket = Bucket(docs)
    confirmed = np.frombuffer(b"".join(answers["hashes"].to_pylist()), dtype=np.uint64)
    removed = _located(bucket, confirmed)
    kept = []
    for start, end in zip(bucket.starts[:-1], bucket.starts[1:]):
        codes = bucket.codes[start:end][~removed[start:end]]
        kept.append(b" ".join([bucket.words[c] for c in codes.tolist()]))
    before = np.r_[0, np.cumsum(removed)]
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(pa.array(bucket.order)),
            "n_words": pa.array(np.diff(bucket.starts), pa.int64()),
            "n_removed": pa.array(before[bucket.starts[1:]] - before[bucket.starts[:-1]], pa.int64()),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )


def _dealt(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, text and bucket. The row's number takes part in the choice, so that rows whose
    ids are null or repeated don't meet in one bucket."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"),
    ).repartition(buckets, "bucket")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and ``kept``, the words that stay, joined by
    one space.

    A word goes if a window of 13 running words covers it that also starts in a document
    with a smaller id; windows are those of the input. Documents under 13 words and null
    texts stay as they are, rows repeating an id don't count as earlier than each other, and
    null ids come last. Windows of different buckets are compared by 64-bit hashes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_TEXT_BYTES
    # Both uses below share one exchange, so each text is shuffled once.
    dealt = _dealt(docs, buckets)
    answers = (
        dealt.groupBy("bucket")
        .applyInArrow(lambda t: _asked(t, buckets), "shard long, bucket long, hashes binary, ids binary, counts binary")
        .groupBy("shard")
        .applyInArrow(_confirmed, "bucket long, hashes binary")
    )
    return (
        dealt.groupBy("bucket")
        .cogroup(answers.groupBy("bucket"))
        .applyInArrow(_cleaned, "doc_id long, n_words long, n_removed long, kept string")
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest."""
    done = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
