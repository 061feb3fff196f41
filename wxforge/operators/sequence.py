"""Per-series sequence operators that do not put a whole series into one task.

A window partitioned by station sends every row of a busy station to a single task. For
"previous row in time order" the rows are instead range-partitioned on (series, time), so
a large series spans many partitions; each partition looks back inside itself, and only
the first row of each partition takes its predecessor from a small table holding the
last row of every partition (one row per partition, so its size is bounded).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxforge.session import cut_lineage

_LOCAL_BITS = 33


def with_previous(
    df: DataFrame, series: Sequence[str], order, carry: Sequence[str], prefix: str = "previous_"
) -> DataFrame:
    """Add ``previous_<c>`` for each ``carry`` column: the value on the preceding row of
    the same series in ``order`` (a column name or a list of them; null on a series'
    first row). Ties in ``order`` are broken arbitrarily, so callers pass distinct
    (series, order) rows."""
    series, carry = list(series), list(carry)
    keys = series + ([order] if isinstance(order, str) else list(order))
    tagged = cut_lineage(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
    ).withColumn("_part", F.shiftright("_pos", _LOCAL_BITS))
    within = Window.partitionBy("_part").orderBy("_pos")
    looked = tagged
    for c in series + carry:
        looked = looked.withColumn(f"_lag_{c}", F.lag(c).over(within))
    last = tagged.groupBy("_part").agg(
        F.max_by(F.struct(*[F.col(c).alias(f"_last_{c}") for c in series + carry]), "_pos").alias("_last")
    )
    # Hand each part's last row to the next non-empty part (empty parts have no row here).
    handed = last.select(
        F.lead("_part").over(Window.orderBy("_part")).alias("_part"), "_last.*"
    ).where(F.col("_part").isNotNull())
    joined = looked.join(F.broadcast(handed), "_part", "left")
    same_inside = F.lit(True)
    same_across = F.lit(True)
    for c in series:
        same_inside = same_inside & F.col(f"_lag_{c}").eqNullSafe(F.col(c))
        same_across = same_across & F.col(f"_last_{c}").eqNullSafe(F.col(c))
    first_in_part = F.lag("_pos").over(within).isNull()
    out = joined.withColumn("_first", first_in_part)
    cols = [
        F.when(~F.col("_first") & same_inside, F.col(f"_lag_{c}"))
        .when(F.col("_first") & same_across, F.col(f"_last_{c}"))
        .alias(f"{prefix}{c}")
        for c in carry
    ]
    return out.select(*df.columns, *cols)
