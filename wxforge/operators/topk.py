"""Top-k rows per group in two rounds, so a large group never sorts in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), ranked 1..k.

    Round one keeps the first ``k`` rows inside each of ``spread`` hash slices of a
    group; round two ranks the at most ``k * spread`` survivors per group.
    """
    group = list(group)
    salt = F.abs(F.xxhash64(*df.columns)) % spread
    sliced = df.withColumn("_slice", salt)
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int")
    ).where(F.col(rank_col) <= k)
    return ranked.drop("_slice", "_r")
