"""Collocations: phrases of several words that occur far more often than by chance.

Phrases are counted in suffix trees cut at the longest phrase's length. The tree of all texts
doesn't fit one task, so it is split by the word prefixes at its top: pairs that start no more
suffixes than a task may hold are prefixes, more frequent ones go on with the words behind
them. A prefix can't be more frequent than its rarest pair, so pair counts alone show where
to split. Prefixes are dealt into groups, and each group builds its subtrees on its own:
it sorts its suffixes, whose totals are the leaves, and sums them up for the nodes above.

Pairs are counted first, by hash. A suffix ends where two words follow each other too rarely for
any phrase. Tasks recognise frequent pairs by a bit table of bounded size; where it
errs, a rare pair is kept and its phrases are dropped once they are counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge.llm.common import packed, stored, unpacked
from wxforge.session import read_table

#: Suffixes that a group is meant to hold, repeats included.
GROUP_SUFFIXES = 1 << 18
#: Text bytes that a task handles at once.
BLOCK_TEXT_BYTES = 4 << 20
#: Bits of the largest bit table (16 MB).
MOST_BITS = 1 << 27

#: Lower-cases A-Z; full stops and the like, line breaks among them, become a byte that UTF-8 never has.
BREAK = b"\xff"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
_U = np.uint64


class Block:
    """The words of some texts as numbers, 0 standing between pieces and after each text.
    ``pairs`` are hashes of each word with the next one, and 0 where a piece ends."""

    def __init__(self, texts: list[bytes]):
        known: dict[bytes, int] = {BREAK: 0}
        codes = []
        for text in texts:
            words = (text + BREAK).translate(_LOWER).replace(BREAK, b" \xff ").split()
            codes.append(np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64))
        self.codes = np.concatenate(codes)
        self.words = list(known)
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in known], dtype=_U)
        hashed = self.hashes[self.codes]
        pairs = hashed[:-1] * _U(0x9E3779B97F4A7C15) + hashed[1:]
        pairs = (pairs ^ (pairs >> _U(32))) * _U(0xD6E8FEB86659FD93)
        inside = (self.codes[:-1] > 0) & (self.codes[1:] > 0)
        self.pairs = np.where(inside, (pairs ^ (pairs >> _U(32))) | _U(1 << 63), _U(0))


def _per_block(docs: DataFrame, describe: Callable[[str, Block], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``describe`` tells of blocks of texts in one language. Null languages are ``und``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts[lang].append(text.as_py())
                size += len(texts[lang][-1])
                if size > BLOCK_TEXT_BYTES:
                    while texts:
                        lang, of_lang = texts.popitem()
                        yield describe(lang, Block(of_lang))
                    size = 0
        for lang, of_lang in texts.items():
            yield describe(lang, Block(of_lang))

    lang, text = F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(lang.alias("lang"), text.alias("text")).mapInArrow(run, schema)


COUNTS = "lang string, word string, n long, shard long, first long, steps binary, counts binary"


def count_words_and_pairs(docs: DataFrame) -> DataFrame:
    """Per block of texts one row for each word (lang, word, n), and its pairs for each shard:
    their hashes in order, as the first one and steps, and how often they occur."""
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * BLOCK_TEXT_BYTES)

    def describe(lang: str, block: Block) -> pa.RecordBatch:
        n = np.bincount(block.codes)[1:]
        keys, counts = np.unique(block.pairs[block.pairs > 0], return_counts=True)
        shard = ((keys << _U(1) >> _U(32)) * _U(shards) >> _U(32)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(keys) else np.zeros(1, dtype=np.int64)
        steps, ranges = np.diff(keys, prepend=_U(0)), list(zip(cuts[:-1], cuts[1:]))
        none = [None] * len(n)
        columns = [
            pa.array([lang] * len(n) + [None] * len(ranges), pa.string()),
            pa.array(block.words[1:] + [None] * len(ranges), pa.binary()).cast(pa.string()),
            pa.array(n.tolist() + [None] * len(ranges), pa.int64()),
            pa.array(none + shard[cuts[:-1]].tolist(), pa.int64()),
            pa.array(none + keys[cuts[:-1]].astype(np.int64).tolist(), pa.int64()),
            pa.array(none + [packed(steps[a + 1 : b]) for a, b in ranges], pa.binary()),
            pa.array(none + [packed(counts[a:b]) for a, b in ranges], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in COUNTS.split(", ")])

    return _per_block(docs, describe, COUNTS)


def frequent_pairs(counts: DataFrame, least: int) -> DataFrame:
    """``key``, the hash, and ``n`` of each pair that occurs at least ``least`` times."""

    def run(table: pa.Table) -> pa.Table:
        keys = [
            np.cumsum(np.r_[np.int64(first), unpacked(steps)].view(_U), dtype=_U)
            for first, steps in zip(table["first"].to_pylist(), table["steps"].to_pylist())
        ]
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, weights=np.concatenate([unpacked(x) for x in table["counts"].to_pylist()]))
        return pa.table({"key": keys[n >= least].astype(np.int64), "n": n[n >= least].astype(np.int64)})

    pairs = counts.where("shard IS NOT NULL").select("shard", "first", "steps", "counts")
    return pairs.groupBy("shard").applyInArrow(run, "key long, n long")


def bit_table(keys: DataFrame) -> bytes:
    """A bit table with the bits of each ``key`` set; it grows with them up to ``MOST_BITS``."""
    size, n = 1 << 16, keys.count()
    while size < min(16 * n, MOST_BITS):
        size *= 2
    place = F.col("key").bitwiseAND(F.lit(size - 1))
    ones = (
        keys.groupBy(F.shiftright(place, 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 AS int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(size // 64, dtype=np.int64)
    table[ones["at"].to_numpy()] = ones["bits"].to_numpy()
    return table.tobytes()


def _known(pairs: np.ndarray, table: bytes, longest: int) -> np.ndarray:
    """Whether the table has each pair; False for ``longest`` places more."""
    bits = np.frombuffer(table, dtype=np.uint8)
    place = (pairs & _U(8 * len(bits) - 1)).astype(np.int64)
    known = bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
    return np.r_[known & (pairs > 0), np.zeros(longest, dtype=bool)]


def _suffixes(docs: DataFrame, longest: int, groups: int, frequent, hot) -> DataFrame:
    """The suffixes of pieces that start with a frequent pair, cut to ``longest`` words or
    before the first rare pair. ``depth`` is the length of a suffix's prefix, or beyond
    ``longest`` if all of its pairs are too frequent for a group."""

    def describe(lang: str, block: Block) -> pa.RecordBatch:
        goes_on, is_hot = (_known(block.pairs, table.value, longest) for table in (frequent, hot))
        at = np.flatnonzero(goes_on)
        going, splits = np.ones(len(at), dtype=bool), is_hot[at]
        path, depth = [block.codes[at], block.codes[at + 1]], np.where(splits, longest + 1, 2)
        for i in range(2, longest):
            going = going & goes_on[at + i - 1]
            path.append(np.where(going, block.codes[np.where(going, at + i, 0)], 0))
            depth[splits & going & ~is_hot[at + i - 1]] = i + 1
            splits = splits & going & is_hot[at + i - 1]
        path = np.stack([*path, depth], axis=1)
        order = np.lexsort(path.T[::-1])
        path = path[order]
        first = np.flatnonzero(np.r_[True, (path[1:] != path[:-1]).any(axis=1)]) if len(path) else order
        n = np.diff(np.r_[first, len(path)])
        path, depth = path[first, :-1], path[first, -1]

        prefix = np.zeros(len(path), dtype=_U)
        for i in range(longest):
            prefix = np.where(i < depth, prefix * _U(0x9E3779B97F4A7C15) + block.hashes[path[:, i]], prefix)
        group = ((prefix ^ (prefix >> _U(32))) % _U(groups)).astype(np.int64)
        words = block.words
        suffixes = [b" ".join([words[c] for c in codes if c]) for codes in path.tolist()]
        columns = [
            pa.array(group), pa.array([lang] * len(n), pa.string()), pa.array(suffixes, pa.binary()).cast(pa.string()),
            pa.array(depth, pa.int64()), pa.array(n, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["grp", "lang", "suffix", "depth", "n"])

    return _per_block(docs, describe, "grp long, lang string, suffix string, depth long, n long")


def _subtrees(longest: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Counts the nodes of a group's subtrees. Nodes that other groups share are all kept."""

    def run(rows: pa.Table) -> pa.Table:
        split = pc.split_pattern(rows["suffix"].combine_chunks(), " ")
        ends = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        path = np.full((len(rows), longest + 1), -1, dtype=np.int64)
        path[:, 0] = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
        at = np.repeat(np.arange(len(rows)), np.diff(ends))
        path[at, 1 + np.arange(len(at)) - (ends[:-1] - ends[0])[at]] = words.indices.to_numpy()
        names = words.dictionary.to_pylist()

        order = np.lexsort(path.T[::-1])
        path, n, prefix = path[order], rows["n"].to_numpy()[order], rows["depth"].to_numpy()[order]
        changed = np.ones(len(path), dtype=bool)
        changed[1:] = path[1:, 0] != path[:-1, 0]
        out = []
        for depth in range(1, longest + 1):
            changed[1:] |= path[1:, depth] != path[:-1, depth]
            if depth == 1:
                continue
            first = np.flatnonzero(changed)
            total = np.add.reduceat(n, first)
            kept = (path[first, depth] >= 0) & ((total >= least) | (prefix[first] > depth))
            phrases = [" ".join([names[w] for w in p]) for p in path[first[kept], 1 : depth + 1].tolist()]
            langs = rows["lang"].take(pa.array(order[first[kept]]))
            out.append(pa.table({"lang": langs, "phrase": pa.array(phrases, pa.string()), "words": pa.array([depth] * len(phrases), pa.int32()), "n": pa.array(total[kept], pa.int64())}))
        return pa.concat_tables(out)

    return run


def phrase_counts(
    docs: DataFrame, counts: DataFrame, words: DataFrame, longest: int, least: int, group_suffixes: int
) -> DataFrame:
    """lang, phrase, words (its length, 2 to ``longest``) and ``n``, for all phrases that occur
    at least ``least`` times within pieces of ``docs``."""
    context = docs.sparkSession.sparkContext
    pairs = stored(frequent_pairs(counts, least), "frequent-pairs")
    frequent, hot = (context.broadcast(bit_table(p)) for p in (pairs, pairs.where(F.col("n") > group_suffixes)))
    groups = 1 + (words.agg(F.sum("n")).first()[0] or 0) // group_suffixes
    return (
        _suffixes(docs, longest, groups, frequent, hot)
        .groupBy("grp")
        .applyInArrow(_subtrees(longest, least), "lang string, phrase string, words int, n long")
        .groupBy("lang", "phrase", "words")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least)
    )


def _weakest_cuts(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Adds l, r and score of the cut that holds a phrase together least."""
    def part(first, n):
        return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        # In decimals, as the product may not fit a long.
        .withColumn("score", F.expr("(cast(n AS decimal(19, 0)) * 2000000) div (cast(l AS decimal(19, 0)) + r)"))
    )
    least = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "words", "n").agg(least).select("lang", "phrase", "words", "n", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (lang, text).

    Texts are lower-cased (A-Z) and split at punctuation and line breaks; phrases don't reach
    across. Returned are lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts at the weakest cut), n (words of the language) and score, two million times a
    over l + r, rounded down: a million if the parts never occur apart. Phrases that occur
    within one longer phrase in four of five cases are left to it. Ties go by a, then phrase.

    Null languages count as ``und``, null texts as empty; an empty table has no phrases.
    """
    counts = stored(count_words_and_pairs(docs), "word-and-pair-counts")
    words = stored(counts.where("shard IS NULL").groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    phrases = stored(phrase_counts(docs, counts, words, longest, least, group_suffixes), "phrase-counts")
    parts = phrases.select("lang", "phrase", "n").union(words.where(F.col("n") >= least).select("lang", "word", "n"))

    length = F.explode(F.expr("sequence(2, words - 1)")).alias("length")
    inner = (
        phrases.where("words > 2")
        .select("lang", "phrase", "words", "n", length)
        .withColumn("start", F.explode(F.expr("sequence(1, words - length + 1)")))
        .select("lang", F.array_join(F.slice(F.split("phrase", " "), F.col("start"), F.col("length")), " ").alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    free = phrases.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * n").drop("longer")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = _weakest_cuts(free, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
