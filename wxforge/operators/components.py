"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes. The large-star step links every node's larger
neighbours to its smallest one, the small-star step its smaller neighbours. Both keep
components connected and shorten them, so after a few rounds (logarithmic in the longest
path) each node is linked to the smallest node it can reach and to no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxforge.session import store


def _star(links: DataFrame) -> DataFrame:
    """Links each ``v`` of a node ``u`` to the smallest of u and its neighbours. The minimum
    is a partial aggregate and the join can be split, so well-connected nodes do no harm."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an
    edge to another one. ``edges`` has columns a and b; direction, repeats, loops and rows
    with null don't matter."""
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    state, before = store(pairs.distinct(), "components"), None
    while True:
        now = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                state.select("v", "v").distinct()
            )
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _star(large)
        merged = small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
        state, before = store(merged.distinct(), "components"), now
