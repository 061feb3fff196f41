"""Language-model scores of texts by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word before it, how
often it occurs at all, and one share for each known word. How far the first can be trusted
depends on how often the word before was seen, so contexts are put in buckets by frequency
and each bucket has weights of its own. The weights are learned by expectation-maximisation
on a tenth of the training texts, against counts from which this tenth has been deleted.

Counts of all words and pairs take far more room than one machine has. Texts are dealt into
blocks. A block asks for the counts of its words and pairs, by 56-bit hashes in order, at
shards that each keep a range of the hashes; a shard adds up what all blocks have counted and
answers them in the same order. So a word pair crosses the network once for each block that
has it, in about five bytes, and a frequent one weighs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxforge.llm.common import packed, stored, unpacked
from wxforge.session import read_table

BLOCK_TEXT_BYTES = 8 << 20
#: Closes every text and counts as a word; the bytes of no text contain it.
END = b"\xff"
#: Part of a text: scored only, counted, or counted and used to learn the weights.
SCORED, COUNTED, DELETED = 0, 1, 2
#: Rows with the totals of shards are spread over so many groups.
TOTAL_GROUPS = 64
#: Steps in which the weights' learner tells ratios apart, per doubling.
STEPS = 8

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_U = np.uint64

COUNTS = (
    "doc_id long, part int, n_tokens long, n_known long, base double, words binary, pairs binary, "
    "other_words binary, other_pairs binary, other_tokens long, other_types long"
)


class Block:
    """Some texts as words and pairs, each by its place in the sorted ``keys``."""

    def __init__(self, texts: list[bytes], parts: np.ndarray):
        known: dict[bytes, int] = {END: 0}
        codes, lengths = [np.zeros(1, dtype=np.int64)], []  # the first text follows an end, too
        for text in texts:
            words = text.translate(_LOWER).split()
            lengths.append(len(words) + 1)
            codes.append(np.array([*[known.setdefault(w, len(known)) for w in words], 0], dtype=np.int64))
        self.starts = np.cumsum([0, *lengths])
        code = np.concatenate(codes)
        hashed = np.array([xxhash.xxh64_intdigest(w) for w in known], dtype=_U)
        follows = hashed[code[:-1]] * _U(0x9E3779B97F4A7C15) + hashed[code[1:]]
        follows = (follows ^ (follows >> _U(32))) * _U(0xD6E8FEB86659FD93)
        pairs, pair = np.unique(follows ^ (follows >> _U(32)), return_inverse=True)

        # Words have odd keys and pairs even ones, of 56 bits.
        keys = np.concatenate([hashed | _U(1 << 8), pairs & ~_U(1 << 8)]) >> _U(8)
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(keys), dtype=np.int64)
        place[order] = np.arange(len(keys))
        self.keys = keys[order]
        self.word, self.pair = place[code[1:]], place[len(hashed) + pair]
        self.part = np.repeat(parts, lengths)

    def counts(self, parts: tuple[int, ...]) -> np.ndarray:
        """How often the texts of these parts have each key."""
        chosen = np.isin(self.part, parts)
        n = len(self.keys)
        return np.bincount(self.word[chosen], minlength=n) + np.bincount(self.pair[chosen], minlength=n)


def _block(table: pa.Table) -> Block:
    return Block(table["text"].cast(pa.binary()).to_pylist(), table["part"].to_numpy())


def _asked(shards: int):
    """A block's keys and counts, for each shard that has some of them."""

    def run(table: pa.Table) -> pa.Table:
        block = _block(table)
        counted, deleted = block.counts((COUNTED, DELETED)), block.counts((DELETED,))
        shard = ((block.keys >> _U(24)) * _U(shards) >> _U(32)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
        steps = np.diff(block.keys, prepend=_U(0))
        rows = list(zip(cuts[:-1], cuts[1:]))
        return pa.table(
            {
                "shard": pa.array(shard[cuts[:-1]], pa.int64()),
                "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int64()),
                "first": pa.array(block.keys[cuts[:-1]].astype(np.int64), pa.int64()),
                "steps": pa.array([packed(steps[a + 1 : b]) for a, b in rows], pa.binary()),
                "counted": pa.array([packed(counted[a:b]) for a, b in rows], pa.binary()),
                "deleted": pa.array([packed(deleted[a:b]) for a, b in rows], pa.binary()),
            }
        )

    return run


def _added(table: pa.Table) -> pa.Table:
    """A shard's answers, and its totals of tokens and different words in a row of their own."""
    asked = [
        np.cumsum(np.r_[np.int64(first), unpacked(steps)].view(_U), dtype=_U)
        for first, steps in zip(table["first"].to_pylist(), table["steps"].to_pylist())
    ]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    cuts = np.cumsum([0, *map(len, asked)])
    totals = {}
    for name in ("counted", "deleted"):
        own = np.concatenate([unpacked(x) for x in table[name].to_pylist()])
        totals[name] = np.bincount(place, weights=own, minlength=len(keys)).astype(np.int64)
    word = (keys & _U(1)) == 1
    counted, other = totals["counted"][word], (totals["counted"] - totals["deleted"])[word]
    sums = np.array([counted.sum(), (counted > 0).sum(), other.sum(), (other > 0).sum()])
    shard = table["shard"][0].as_py()
    rows = list(zip(cuts[:-1], cuts[1:]))
    return pa.table(
        {
            "block": pa.array([*table["block"].to_pylist(), -1 - shard % TOTAL_GROUPS], pa.int64()),
            "shard": pa.array([shard] * (len(rows) + 1), pa.int64()),
            "counted": pa.array([*(packed(totals["counted"][place[a:b]]) for a, b in rows), packed(sums)], pa.binary()),
            "deleted": pa.array([*(packed(totals["deleted"][place[a:b]]) for a, b in rows), b""], pa.binary()),
        }
    )


def _counted(table: pa.Table, answers: pa.Table) -> pa.Table:
    """What was counted for each word of a block's texts, or the totals of some shards."""
    names = [c.split()[0] for c in COUNTS.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), *[pa.binary()] * 4, pa.int64(), pa.int64()]

    def rows(found: list[tuple]) -> pa.Table:
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    if not len(table):
        sums = np.sum([unpacked(x) for x in answers["counted"].to_pylist()], axis=0)
        return rows([(None, -1, int(sums[0]), int(sums[1]), None, *[None] * 4, int(sums[2]), int(sums[3]))])
    block = _block(table)
    answers = answers.sort_by("shard")
    counted, deleted = (np.concatenate([unpacked(x) for x in answers[c].to_pylist()]) for c in ("counted", "deleted"))
    words, pairs = counted[block.word], counted[block.pair]
    other_words, other_pairs = words - deleted[block.word], pairs - deleted[block.pair]
    base = np.log10(words + 0.1)
    found = []
    for doc_id, part, a, b in zip(table["doc_id"].to_pylist(), table["part"].to_pylist(), block.starts[:-1], block.starts[1:]):
        others = (packed(other_words[a:b]), packed(other_pairs[a:b])) if part == DELETED else (None, None)
        known = int((words[a:b] > 0).sum())
        found.append((doc_id, part, int(b - a), known, float(base[a:b].sum()), packed(words[a:b]), packed(pairs[a:b]), *others, None, None))
    return rows(found)


def gather_counts(docs: DataFrame, trains: Column, block_bytes: int = BLOCK_TEXT_BYTES) -> DataFrame:
    """For each text of ``docs`` the training counts of its words and pairs, in order; and
    totals, in rows of part -1."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    part = F.when(~F.coalesce(trains, F.lit(True)), SCORED).when(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0, DELETED).otherwise(COUNTED)
    # Blocks take rows by number, so one that repeats often is spread as well. Both uses below share the exchange.
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        part.alias("part"),
        F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(blocks)).alias("block"),
    ).repartition(blocks, "block")
    answers = (
        dealt.groupBy("block")
        .applyInArrow(_asked(blocks), "shard long, block long, first long, steps binary, counted binary, deleted binary")
        .groupBy("shard")
        .applyInArrow(_added, "block long, shard long, counted binary, deleted binary")
    )
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_counted, COUNTS)


def _contexts(words: list[np.ndarray]) -> np.ndarray:
    """Counts of the words before; a text's first word follows an end, like its last one is."""
    return np.concatenate([np.r_[w[-1], w[:-1]] for w in words])


def _buckets(contexts: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, then one bucket for each doubling."""
    return np.frexp(contexts.astype(np.float64))[1]


class Weights:
    """The weights (pair, word, any) of each bucket, with the totals behind the estimates."""

    def __init__(self, tokens: int, types: int, by_bucket: np.ndarray):
        self.tokens, self.types, self.by_bucket = tokens, types, by_bucket

    def log10(self, words: np.ndarray, pairs: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        of = self.by_bucket[_buckets(contexts)]
        mixed = of[:, 0] * pairs / np.maximum(contexts, 1) + of[:, 1] * words / max(self.tokens, 1)
        return np.log10(mixed + of[:, 2] / (self.types + 1))


def learn_weights(counts: DataFrame) -> Weights:
    """Weights that make the deleted texts most likely, given the counts of all others.

    Each deleted word is a case. Cases of one bucket whose estimates stand in nearly the same
    proportion are learned from together, so the number of kinds is bounded for any corpus.
    Buckets without cases weigh the three estimates alike.
    """
    of = counts.where("part = -1").agg(*[F.sum(c) for c in ("n_tokens", "n_known", "other_tokens", "other_types")]).first()
    tokens, types, other_tokens, other_types = (x or 0 for x in of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words = [unpacked(x) for x in batch.column(0).to_pylist()]
            pairs = np.concatenate([unpacked(x) for x in batch.column(1).to_pylist()])
            contexts = _contexts(words)
            with np.errstate(divide="ignore"):
                ratios = [
                    np.where(p > 0, np.rint(STEPS * np.log2(p * (other_types + 1.0))), -1024).astype(np.int64) + 1024
                    for p in (pairs / np.maximum(contexts, 1), np.concatenate(words) / max(other_tokens, 1))
                ]
            kinds, n = np.unique((_buckets(contexts).astype(np.int64) << 24) + (ratios[0] << 12) + ratios[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n, pa.int64())], names=["kind", "n"])

    cases = (
        counts.where(F.col("part") == DELETED)
        .select("other_words", "other_pairs")
        .mapInArrow(run, "kind long, n long")
        .groupBy("kind")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    kind, n = cases["kind"].to_numpy(), cases["n"].to_numpy().astype(float)
    shares = np.ones((len(kind), 3))
    for i, code in enumerate((kind >> 12 & 4095, kind & 4095)):
        shares[:, i] = np.where(code > 0, 2.0 ** ((code - 1024) / STEPS), 0)
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # nothing is known to follow a word never seen
    for b in np.unique(kind >> 24):
        case, times = shares[kind >> 24 == b], n[kind >> 24 == b]
        for _ in range(200):
            taken = case * weights[b]
            new = times @ (taken / taken.sum(axis=1, keepdims=True))
            # A thousandth of a case for each estimate keeps all probabilities above zero.
            new = (new + [0 if b == 0 else 1e-3, 1e-3, 1e-3]) / (new.sum() + (2e-3 if b == 0 else 3e-3))
            done = np.abs(new - weights[b]).max() < 1e-7
            weights[b] = new
            if done:
                break
    return Weights(tokens, types, weights)


def text_scores(docs: DataFrame, trains: Column, block_bytes: int = BLOCK_TEXT_BYTES) -> DataFrame:
    """Scores each text of ``docs`` (doc_id, text) by a model of those for which ``trains`` holds.

    Texts are lower-cased (A-Z) and split at ASCII white space; an end follows the last word
    and counts as one. Returned are doc_id, held_out, n_tokens, n_known (tokens that the
    training texts have), train_tokens, base_score (a model of single words, with a tenth
    added to each count) and score, both the text's log10 probability.

    Null texts are empty and consist of an end. Where ``trains`` is null, texts are learned
    from. Repeated rows count as often as they occur. An empty table gives an empty result.
    """
    counts = stored(gather_counts(docs, trains, block_bytes), "text-counts", compression="zstd")
    weights = learn_weights(counts)
    spread = float(np.log10(weights.tokens + 0.1 * (weights.types + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                words = [unpacked(x) for x in part.column(5).to_pylist()]
                pairs = np.concatenate([unpacked(x) for x in part.column(6).to_pylist()])
                each = weights.log10(np.concatenate(words), pairs, _contexts(words))
                scores = np.add.reduceat(each, np.cumsum([0, *map(len, words[:-1])]))
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(scores)], names=[*part.schema.names[:5], "score"])

    scored = counts.where("part >= 0").select("doc_id", "part", "n_tokens", "n_known", "base", "words", "pairs")
    return scored.mapInArrow(run, "doc_id long, part int, n_tokens long, n_known long, base double, score double").select(
        "doc_id",
        (F.col("part") == SCORED).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(weights.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(spread)).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document by a model of nine tenths of them, chosen by their ids."""
    docs = read_table(spark, tables_dir, "documents")
    return text_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
