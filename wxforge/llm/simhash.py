"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits in eight bytes. Two fingerprints that differ in at most three
bits differ in at most three bytes, so they share at least five bytes at equal positions.
An inverted index finds them: each distinct fingerprint is posted under 14 choices of four
of its positional bytes, made so that any five positions hold one of the choices. Pairs that
meet in a posting list have their shared positional bytes counted; those that reach the
guaranteed minimum of five have their bit distance verified.

Exact copies have one fingerprint, so only different ones fill a list. A list that still
grows long is split by a fifth byte, which its close pairs must share too. Lists give the
links of a spanning forest rather than all their pairs, which keeps every component whole
while large groups of near copies cost links in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import describe_texts, row_key, stored
from wxforge.operators.components import connected_components
from wxforge.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS
SEED = 42


def _mask(places: tuple[int, ...]) -> int:
    """The bits of the bytes at these places, as a signed long."""
    return int(np.array(sum(0xFF << 8 * i for i in places), dtype=np.uint64).astype(np.int64))


#: The choices of bytes. Any three of the eight places have exactly one fourth that makes
#: their numbers cancel out under XOR. The four places left over cancel out as well, so
#: whichever three bytes differ, one choice avoids them.
MASKS = [_mask(p) for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
BYTES = [_mask((i,)) for i in range(8)]

#: Longer lists are split by a fifth byte.
LONG_LIST = 10_000
#: Lists up to this length are compared at once, longer ones by search from node to node.
SHORT_LIST = 8


def _bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, highest bit first."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return counts


def simhash(text: bytes) -> int:
    """The fingerprint of a text as a signed long. Words are split at ASCII white space and
    A-Z lower-cased; a text of fewer than three words is one shingle, one of none gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=np.uint64)
    majority = np.packbits(2 * _bits(hashes) > len(hashes))
    return int(majority.view(">i8")[0])


def _enough_shared(differing: np.ndarray) -> np.ndarray:
    """Counts the positional bytes that pairs share, given the XOR of their fingerprints, and
    marks the pairs that reach the minimum."""
    shared = 8 - np.count_nonzero(differing.view(np.uint8).reshape(-1, 8), axis=1)
    return shared >= SHARED_BYTES


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Marks the pairs that share enough bytes and whose bit distance is small enough."""
    differing = a ^ b
    close = _enough_shared(differing)
    close[close] = np.bitwise_count(differing[close].view(np.uint64)) <= MAX_BITS
    return close


def _forest(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest over one posting list: a search that compares each
    fingerprint it reaches only with those not reached yet."""
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = _close(left, np.full_like(left, node))
            if near.any():
                found, left = left[near], left[~near]
                yield np.full_like(found, node), found
                reached.extend(found)


def _list_links(masks: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each posting list; the arrays are sorted by list."""
    listed = prints & masks
    starts = np.flatnonzero(np.r_[True, (listed[1:] != listed[:-1]) | (masks[1:] != masks[:-1])])
    lengths = np.diff(np.r_[starts, len(prints)])
    run = np.repeat(np.arange(len(starts)), lengths)
    short = (lengths <= SHORT_LIST)[run]
    for apart in range(1, SHORT_LIST):
        first = np.flatnonzero((run[apart:] == run[:-apart]) & short[apart:])
        a, b = prints[first], prints[first + apart]
        near = _close(a, b)
        yield a[near], b[near]
    for i in np.flatnonzero(lengths > SHORT_LIST):
        yield from _forest(prints[starts[i] : starts[i] + lengths[i]])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def linked(held):
        for a, b in _list_links(*map(np.concatenate, zip(*held))):
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []  # the list that may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        masks, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        listed = prints & masks
        if held and (held[-1][0][-1] != masks[0] or held[-1][1][-1] & masks[0] != listed[0]):
            yield from linked(held)
            held = []
        others = np.flatnonzero((masks != masks[-1]) | (listed != listed[-1]))
        if len(others):
            cut = int(others[-1]) + 1
            yield from linked([*held, (masks[:cut], prints[:cut])])
            held, masks, prints = [], masks[cut:], prints[cut:]
        held.append((masks, prints))
    if held:
        yield from linked(held)


def _shared_lists(posted: DataFrame) -> DataFrame:
    """The postings (mask, fingerprint) of lists with two or more entries, with the bytes
    that the list has in common and its length."""
    listed = posted.withColumn("shared", F.col("mask").bitwiseAND(F.col("fingerprint")))
    lengths = listed.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    return listed.join(lengths, ["mask", "shared"])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within three bits."""
    masks, single = (F.array(*[F.lit(m) for m in values]) for values in (MASKS, BYTES))
    lists = stored(_shared_lists(prints.select(F.explode(masks).alias("mask"), "fingerprint")), "posting-lists")
    split = lists.where(F.col("length") > LONG_LIST).select(
        F.explode(F.transform(F.filter(single, lambda m: F.col("mask").bitwiseAND(m) == 0), lambda m: F.col("mask").bitwiseOR(m))).alias("mask"),
        "fingerprint",
    )
    return (
        lists.where(F.col("length") <= LONG_LIST)
        .unionByName(_shared_lists(split))
        .select("mask", "fingerprint", "shared")
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .mapInArrow(_links, "a long, b long")
    )


def _printed(docs: DataFrame) -> DataFrame:
    """The fingerprint of each text beside the other columns."""
    return stored(
        describe_texts(docs, lambda texts: {"fingerprint": list(map(simhash, texts))}, "fingerprint long"),
        "fingerprints",
    )


def _rooted(distinct: DataFrame) -> DataFrame:
    """Adds ``root``, one fingerprint of each component, to distinct fingerprints."""
    roots = connected_components(fingerprint_links(distinct))
    return distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        *distinct.columns, F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id that links
    of at most three differing bits can reach, the document's own included.

    Texts without words, null among them, have fingerprint 0 and link like any other. Rows
    repeating an id are separate documents, each in the component of its own text. Ids that
    are null take part but never name a component unless all its ids are null.
    """
    printed = _printed(docs.select("doc_id", "text"))
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    rooted = _rooted(distinct)
    named = stored(
        rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(
            "fingerprint", "component_id"
        ),
        "fingerprint-components",
    )
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with all columns. Null
    ids come last; documents whose ids are null or repeated are told apart by their texts."""
    printed = _printed(docs.select("doc_id", row_key().alias("key"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    kept = stored(_rooted(distinct).groupBy("root").agg(F.min("first").alias("first")).select("first.key"), "kept-documents")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row_key().alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
