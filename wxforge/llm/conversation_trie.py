"""Prefix trie of conversations, built as a burst trie.

Conversations that begin with the same turns share the nodes of those turns. A node tells how
many conversations pass through it, where they part, and how much text is saved by keeping
the shared beginning once, as prompt caches and packed training examples do.

A conversation is a path of turn ids. At first one container holds all paths. A container of
too many paths bursts: its paths skip the turns that all of them share and are dealt, by the
next turn id, into containers below. What is left are containers small enough for one task.
Each is sorted and swept once, and the sweep keeps only the nodes of the current path open.
The nodes above burst containers are then summed up from the ones below, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.llm.common import stored

#: Distinct paths that a container may hold before it bursts.
CONTAINER_PATHS = 4_096
#: Bytes of a turn id: twelve of a digest of role and text, four for the text's length.
ID_BYTES = 16
#: Rows that the Python steps hand on at once.
OUT_ROWS = 20_000

NO_ENDS = hashlib.sha256().hexdigest()

NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string"
)
#: Top nodes of containers also carry the container's key, that of the one above, and its level.
SWEPT = NODE + ", head binary, up binary, level int"


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and ``path``, the ids of its turns one after the other."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    cell = F.concat(F.substring(F.md5(said), 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    listed = turns.select("conv_id", F.struct("turn", role.alias("role"), cell.alias("cell")).alias("t"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.transform(F.sort_array(F.collect_list("t")), lambda t: t["cell"])
    return (
        listed.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.unhex(F.array_join(in_order, "")).alias("path"))
    )


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from parts in order: members, smallest member, digest of the list."""
    key, count, least, digest = None, 0, None, None
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = zip(*out) if out else ([], [], [])
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
            names=["n", "conv_id", "ends_sha256"],
        )
        out.clear()
        return batch

    for batch in batches:
        for k, ids, n, first in zip(*(c.to_pylist() for c in batch.columns)):
            if k == key:
                digest.update(b"," + ids.encode())
                count += n
                continue
            if key is not None:
                out.append((count, least, digest.hexdigest()))
            key, count, least, digest = k, n, first, hashlib.sha256(ids.encode())
        if len(out) > OUT_ROWS:
            yield flush()
    if key is not None:
        out.append((count, least, digest.hexdigest()))
    yield flush()


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each distinct path once: path, n (conversations that have it), conv_id (the smallest),
    ends_sha256 over their ids in ascending order.

    Ids are first joined over short ranges. Even if most conversations are copies of one,
    a task reads their digested list piece by piece and never holds it.
    """
    parts = (
        paths.groupBy(F.unhex(F.md5("path")).alias("key"), F.shiftright("conv_id", 12).alias("range"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select(
            "key",
            "range",
            F.array_join(F.col("ids").cast("array<string>"), ",").alias("listed"),
            F.size("ids").cast("long").alias("n"),
            F.element_at("ids", 1).alias("first"),
        )
    )
    members = (
        parts.repartition("key")
        .sortWithinPartitions("key", "range")
        .select("key", "listed", "n", "first")
        .mapInArrow(_digest_members, "n long, conv_id long, ends_sha256 string")
    )
    return paths.join(members, "conv_id")


def _key(path: Column, turns: Column) -> Column:
    return F.unhex(F.md5(F.substr(path, F.lit(1), turns * ID_BYTES)))


def _shared_turns() -> Column:
    """Turns that the smallest and the largest path of a container share, and so all do."""
    return F.expr(
        f"array_position(transform(sequence(0, length(lo) div {ID_BYTES}), "
        f"i -> substring(lo, i * {ID_BYTES} + 1, {ID_BYTES}) <> substring(hi, i * {ID_BYTES} + 1, {ID_BYTES})), true) - 1"
    ).cast("int")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns containers, one after the other and sorted by path, into nodes.

    An open node is a list: smallest conversation, conversations, children, leaves, saved
    bytes, digest of the ends, bytes of its last text, finished children.
    """
    names = [c.split()[0] for c in SWEPT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.int32()]
    out: list[tuple] = []
    open_: list[list] = []
    path, place = b"", (None, None, 0, 0)

    def flush() -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        out.clear()
        return batch

    def close(keep: int) -> None:
        head, up, level, cut = place
        while len(open_) > keep:
            conv, n, children, leaves, saved, ends, size, below = open_.pop()
            saved += (n - 1) * size
            leaves = leaves or 1
            out.extend((c, d, conv, *rest, None, None, None) for c, d, *rest in below)
            node = (conv, cut + len(open_), n, children, leaves, saved, ends)
            if not open_:
                out.append((*node[:2], None, *node[2:], head, up, level))
                break
            above = open_[-1]
            above[0] = min(above[0], conv)
            above[1] += n
            above[2] += 1
            above[3] += leaves
            above[4] += saved
            above[7].append(node)

    for batch in batches:
        for new, n, conv, ends, head, up, level, cut in zip(*(c.to_pylist() for c in batch.columns)):
            if head != place[0]:
                close(0)
                path, place = b"", (head, up, level, cut)
                same = cut - 1
            else:
                # The longest common beginning, by halving.
                same, most = cut, min(len(path), len(new)) // ID_BYTES
                while same < most:
                    middle = (same + most + 1) // 2
                    if path[: middle * ID_BYTES] == new[: middle * ID_BYTES]:
                        same = middle
                    else:
                        most = middle - 1
                close(same - cut + 1)
            for depth in range(same + 1, len(new) // ID_BYTES + 1):
                size = int.from_bytes(new[depth * ID_BYTES - 4 : depth * ID_BYTES], "big") if depth else 0
                open_.append([conv, 0, 0, 0, 0, NO_ENDS, size, []])
            last = open_[-1]
            last[0], last[1], last[5] = min(last[0], conv), last[1] + n, ends
            path = new
        if len(out) > OUT_ROWS:
            yield flush()
    close(0)
    yield flush()


def _upper_nodes(burst: DataFrame, below: DataFrame, ends: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """The nodes of burst containers, each a chain of shared turns down to where its paths
    part, from the top nodes ``below`` and the paths that end there; and those last nodes."""
    parts = below.select("up", "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves", "saved_bytes", F.lit(None).cast("string").alias("ends"))
    parts = parts.union(ends.select("head", "conv_id", "n", F.lit(0), F.lit(0), F.lit(0), "ends_sha256"))
    forks = stored(
        parts.groupBy(F.col("up").alias("head")).agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("child").alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_bytes").alias("saved_bytes"),
            F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256"),
        ),
        "trie-forks",
    )
    size = f"cast(conv(hex(substring(lo, i * {ID_BYTES} - 3, 4)), 16, 10) AS long)"
    chain_bytes = F.expr(f"aggregate(sequence(depth, shared), 0L, (a, i) -> a + if(i = 0, 0L, {size}))")
    at_fork = F.col("depth") == F.col("shared")
    nodes = (
        forks.join(burst, "head")
        .withColumn("depth", F.explode(F.sequence("cut", "shared")))
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            F.when(F.col("depth") > F.col("cut"), F.col("conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.when(at_fork, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
            "n_leaves",
            (F.col("saved_bytes") + (F.col("n_convs") - 1) * chain_bytes).alias("saved_bytes"),
            F.when(at_fork, F.col("ends_sha256")).otherwise(NO_ENDS).alias("ends_sha256"),
            F.when(F.col("depth") == F.col("cut"), F.col("head")).alias("head"),
            F.when(F.col("depth") == F.col("cut"), F.col("up")).alias("up"),
            F.when(F.col("depth") == F.col("cut"), F.lit(level)).alias("level"),
        )
    )
    return stored(nodes, "trie-nodes"), forks.select(F.col("head").alias("up"), F.col("conv_id").alias("fork_conv_id"))


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, container_paths: int = CONTAINER_PATHS
) -> DataFrame:
    """The nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list ids of further conversations, which may have no turns. Per
    node, a distinct sequence of first turns: conv_id, the smallest conversation that begins
    with it; depth, its turns, 0 for the root; parent_conv_id, the conv_id of the node above;
    n_convs; n_children; n_leaves, nodes without children at or below it; saved_bytes, the
    text bytes saved at or below it by keeping shared turns once; ends_sha256, a digest of
    the conversations that end there, as ascending ids joined by commas.

    Turns go by number, null first, then by role. Null roles and texts are empty. Turns
    without a conversation are left out, since they follow on nothing. Repeated rows are
    repeated turns. An empty table has no nodes. A task holds the ids of one conversation's
    turns, 16 bytes each, but never its texts.
    """
    paths = stored(turn_paths(turns, conversations), "turn-paths")
    root = F.unhex(F.md5(F.lit("")))
    left = stored(distinct_paths(paths), "trie-paths").select(
        "path", "n", "conv_id", "ends_sha256", root.alias("head"), F.lit(None).cast("binary").alias("up"),
        F.lit(0).alias("level"), F.lit(0).alias("cut"),
    )
    small, bursts = [], []
    while True:
        level = len(bursts)
        large = left.groupBy("head").agg(
            F.count(F.lit(1)).alias("paths"), F.min("path").alias("lo"), F.max("path").alias("hi"),
            F.first("up").alias("up"), F.first("cut").alias("cut"),
        )
        burst = stored(
            large.where(F.col("paths") > container_paths).select("head", "up", "cut", "lo", _shared_turns().alias("shared")),
            "trie-bursts",
        )
        if burst.isEmpty():
            small.append(left)
            break
        dealt = stored(left.join(burst.select("head", "shared"), "head", "left"), "trie-containers")
        small.append(dealt.where("shared IS NULL").select(left.columns))
        inside = dealt.where("shared IS NOT NULL")
        ends = inside.where(F.length("path") == F.col("shared") * ID_BYTES)
        bursts.append((burst, ends))
        left = inside.where(F.length("path") > F.col("shared") * ID_BYTES).select(
            "path", "n", "conv_id", "ends_sha256", _key(F.col("path"), F.col("shared") + 1).alias("head"),
            F.col("head").alias("up"), F.lit(level + 1).alias("level"), (F.col("shared") + 1).alias("cut"),
        )

    containers = reduce(DataFrame.union, small)
    nodes = stored(
        containers.repartition("head").sortWithinPartitions("head", "path").mapInArrow(_sweep, SWEPT), "trie-nodes"
    )
    forks = None
    for level, (burst, ends) in reversed(list(enumerate(bursts))):
        upper, its_forks = _upper_nodes(burst, nodes.where(F.col("level") == level + 1), ends, level)
        nodes = nodes.union(upper)
        forks = its_forks if forks is None else forks.union(its_forks)
    if forks is not None:
        nodes = nodes.join(forks, "up", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "fork_conv_id"))
    return nodes.select([c.split()[0] for c in NODE.split(", ")])
