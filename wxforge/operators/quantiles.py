"""Exact medians that stay distributed when one group holds a large share of the rows.

Spark's ``median`` keeps every distinct value of a group in one aggregation buffer, so a
busy station with many distinct readings would land in a single task's memory. Here the
work is split in two passes:

1. One aggregate per key: for each value column a narrow bracket around the middle from
   ``percentile_approx``. Its rank error is at most ``n / accuracy``, so a bracket of
   ``0.5 -/+ 3 / accuracy`` contains both middle ranks.
2. One aggregate by (group, value) over the rows inside the bracket, with one extra row
   per group for everything below and above it. A window then walks only those bounded
   rows in value order to pick the values at the two middle ranks.

A group whose bracket missed the middle (never expected, but checked) is recomputed over
its full value range, so the answer is always the true middle value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxforge.functions import nan_to_null
from wxforge.session import join_small, store

DEFAULT_ACCURACY = 10_000


def _middle_values(long: DataFrame, group: list[str], brackets: DataFrame) -> DataFrame:
    """Values at the two middle ranks of each group, given a (lo, hi) bracket per group."""
    joined = join_small(long, brackets, group, "inner")
    side = (
        F.when(F.col("v") < F.col("lo"), F.lit(-1))
        .when(F.col("v") > F.col("hi"), F.lit(1))
        .otherwise(F.lit(0))
    )
    counted = (
        joined.withColumn("side", side)
        .groupBy(*group, "side", F.when(F.col("side") == 0, F.col("v")).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    whole = Window.partitionBy(*group)
    running = whole.orderBy("side", "v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        counted.withColumn("n", F.sum("c").over(whole))
        .withColumn("cum", F.sum("c").over(running))
        .withColumn("k1", F.floor((F.col("n") + 1) / 2))
        .withColumn("k2", F.ceil((F.col("n") + 1) / 2))
    )
    inside = F.col("side") == 0

    def covers(k: str):
        return inside & (F.col("cum") - F.col("c") < F.col(k)) & (F.col("cum") >= F.col(k))

    return ranked.groupBy(*group).agg(
        F.max(F.when(covers("k1"), F.col("v"))).alias("m1"),
        F.max(F.when(covers("k2"), F.col("v"))).alias("m2"),
    )


def exact_medians_long(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact median per key and value column, as rows ``keys..., column_name, median``.

    Nulls and NaNs are skipped; an even count gives the mean of the two middle values.
    Groups without any value produce no row.
    """
    keys = list(keys)
    group = keys + ["column_name"]
    values = df.select(*keys, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in value_cols])
    long = values.unpivot(keys, list(value_cols), "column_name", "v").where(F.col("v").isNotNull())
    margin = 3.0 / accuracy
    probs = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    # With many groups in a task Spark sorts the rows for ``percentile_approx``, so it gets
    # each row once with all its values, not a longer row for every value.
    brackets = (
        values.groupBy(*keys)
        .agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in value_cols])
        .unpivot(keys, list(value_cols), "column_name", "b")
        .where(F.col("b").isNotNull())
        .select(*group, F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    )
    found = store(_middle_values(long, group, brackets), "medians")
    missed = found.where(F.col("m1").isNull() | F.col("m2").isNull()).select(*group)
    if missed.limit(1).count() > 0:
        wide = missed.select(
            *group,
            F.lit(float("-inf")).alias("lo"),
            F.lit(float("inf")).alias("hi"),
        )
        redone = _middle_values(long, group, wide)
        found = found.join(missed, group, "left_anti").unionByName(redone)
    return found.select(*group, ((F.col("m1") + F.col("m2")) / 2).alias("median"))


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "median_",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact medians in wide form: ``keys..., median_<col>...``, one row per key with values."""
    long = exact_medians_long(df, keys, value_cols, accuracy)
    return long.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"{prefix}{c}")
            for c in value_cols
        ]
    )
