"""Gap-free positional ids without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the
rows are range-partitioned and sorted on the key, each row takes its position inside its
partition, and a tiny table of partition sizes (one row per partition, so its size is
bounded by the partition count) supplies each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxforge.session import cut_lineage

_LOCAL_BITS = 33


def with_ordered_id(df: DataFrame, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """Add a zero-based, gap-free ``id`` (first column) following ascending ``keys``."""
    keys = list(keys)
    columns = df.columns
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Positions are nondeterministic until stored, so they are computed exactly once.
    tagged = cut_lineage(ordered.withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _LOCAL_BITS).alias("_part")
    sizes = tagged.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.withColumn("_part", F.shiftright(F.col("_pos"), _LOCAL_BITS))
        .join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + local).cast("long").alias(id_col), *columns)
    )
