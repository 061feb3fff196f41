"""Mixing sources to target weights.

Every document gets a random but repeatable key, the hash of its id. In each source the
documents are taken in key order until the source's budget of words is spent, after as
many whole passes over the source as the budget allows. The place where a budget ends is
found by distributed prefix sums: first over the word counts of key ranges, then over the
keys of the one range in which the budget ends. What a document contributes then follows
from comparing its key with its source's cut, so texts are never shuffled and a source
holding most of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxforge.llm.common import WORD_GAP, stored, word_count
from wxforge.session import read_table

#: The top bits of a key name its range: 4,096 ranges in each source.
RANGE_BITS = 12


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_passes: int = 2,
) -> DataFrame:
    """Words to take from each source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, get ``weights`` in turn and divide ``share``
    times the corpus by them. No source gives more than ``max_passes`` times its size;
    what it can't give goes to the others by weight. Taking sources by how soon they fill
    up, the level words-per-weight after each full source rises until the first source
    that stays below its limit and falls after it, so its maximum is the final level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("_place", place).withColumn(
        "_weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_place") - 1) % len(weights) + 1),
    )
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("_limit") / F.col("_weight"), "_place")
    full_before = F.coalesce(F.sum("_limit").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("_limit", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", (F.col("_total") - full_before) / weight_left)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least("_limit", F.col("_weight") * F.col("_level")).alias("target"))
    )


def _key(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def mixing_plan(docs: DataFrame, seed: int = 0, **target_options) -> DataFrame:
    """One row per source: source_size, target, whole passes, and the cut of the last pass.

    In the last pass documents with a key below ``cut_key`` are taken whole and those at
    ``cut_key`` (one document, or all rows that repeat its id) share ``cut_words``.
    """
    sized = stored(
        docs.select("source", _key(F.col("doc_id"), seed).alias("key"), word_count(F.col("text")).alias("size")),
        "mixing-sizes",
    ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("size")), "mixing-ranges")
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("size").alias("source_size")), **target_options
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    plan = stored(
        targets.withColumn("passes", passes).withColumn("rest", budget - F.col("passes") * F.col("source_size")),
        "mixing-targets",
    )

    def cut(parts: DataFrame, by: str, rest: str) -> DataFrame:
        """The part of each source in which ``rest`` words from its start end."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(by)) - F.col("size")
        return parts.withColumn("before", before).where(
            (F.col("before") <= F.col(rest)) & (F.col(rest) < F.col("before") + F.col("size"))
        )

    rest = plan.select(F.col("source").alias("_s"), "rest")
    cut_ranges = cut(
        ranges.join(rest, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), "range", "rest"
    ).select(F.col("source").alias("_s"), F.col("range").alias("_r"), (F.col("rest") - F.col("before")).alias("left"))
    keys = (
        sized.join(cut_ranges,
                   F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")))
        .groupBy("source", "left", "key")
        .agg(F.sum("size").alias("size"))
    )
    cuts = cut(keys, "key", "left").select(
        F.col("source").alias("_s"),
        F.col("key").alias("cut_key"),
        (F.col("left") - F.col("before")).alias("cut_words"),
        F.col("size").alias("cut_size"),
    )
    return stored(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "rest"), "mixing-plan"
    )


def _with_shares(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Adds to each document, kept as the struct ``doc``, how often the mix takes it whole
    (``whole``) and how many words of it the last pass takes besides (``part``)."""
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        _key(F.col("doc_id"), seed).alias("key"),
        word_count(F.col("text")).alias("size"),
    )
    in_cut = F.col("key") == F.col("cut_key")
    return (
        sized.join(plan, F.col("doc.source").eqNullSafe(F.col("source")))
        .withColumn("whole", F.col("passes") + F.coalesce(F.col("key") < F.col("cut_key"), F.lit(False)).cast("long"))
        .withColumn(
            "part",
            F.when(in_cut, F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size"))).otherwise(F.lit(0)).cast("long"),
        )
    )


def mixed_shares(docs: DataFrame, seed: int = 0, **target_options) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and ``taken``, the words the
    mix takes from it with repeats counted. Each source's sum of ``taken`` is its rounded
    target (less a rounding word or so where rows repeat the id at the cut).

    A null text has no words, a null source is a source of its own, rows repeating an id
    are separate documents, and an empty table gives an empty result.
    """
    return _with_shares(docs, mixing_plan(docs, seed, **target_options), seed).select(
        F.col("doc.doc_id").alias("doc_id"),
        F.col("doc.source").alias("source"),
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.col("part")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, seed: int = 0, **target_options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document appears once for each pass
    that takes it. The last document of a source's budget is cut after the words that
    still fit; all others stay whole. Documents without words follow their keys."""
    shares = _with_shares(docs, mixing_plan(docs, seed, **target_options), seed)
    takes = F.concat(
        F.array_repeat(F.lit(None).cast("long"), F.col("whole").cast("int")),
        F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>")),
    )
    first_words = F.array_join(
        F.slice(F.regexp_extract_all("doc.text", F.lit(WORD_GAP.replace("+", "*") + r"[^\x20\x09-\x0D]+"), 0), 1, F.col("take").cast("int")), ""
    )
    return shares.select("doc", F.explode(takes).alias("take")).select(
        *[
            (F.when(F.col("take").isNull(), F.col("doc.text")).otherwise(first_words)).alias(c)
            if c == "text"
            else F.col(f"doc.`{c}`").alias(c)
            for c in docs.columns
        ]
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every document in a mix weighing sources 5, 2, 1 in turn."""
    return mixed_shares(read_table(spark, tables_dir, "documents"))
