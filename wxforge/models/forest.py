"""A random forest classifier for many rows.

A tree only asks whether a value lies above a limit, so each feature is cut into bins
once, and a training row becomes one byte per feature. Every level of all
trees is then one pass over these bytes: tasks count the labels by node, feature and bin,
a shuffle sums the counts, and each node takes the split that lowers Gini impurity most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxforge.models.common import tree_partitions
from wxforge.session import cut_lineage

#: Counts per node and feature, which the bins and labels share; the fewer labels, the finer the bins.
COUNTS = 512
LEAST_BINS = 32
#: The cut of a leaf: no bin lies above it.
LEAF = 255
#: Levels with so few nodes that comparing whole columns beats looking up each row's node.
WIDE_LEVELS = 7
#: Of each batch's sorted values, every how many-th stands for the others in the quantiles.
STRIDE = 32
#: Rows counted at once inside a task.
BLOCK_ROWS = 1 << 17
#: Nodes of a tree whose counts are summed together.
GROUP_NODES = 64
#: How often a bootstrap sample as large as the table holds a row, by 16 random bits.
DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each column sorted within its batch, gaps last, and thinned evenly."""
    for batch in batches:
        first = min(STRIDE, batch.num_rows - 1) // 2
        columns = [np.sort(c.to_numpy(zero_copy_only=False))[first::STRIDE] for c in batch.columns]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=batch.schema.names)


class Bins:
    """The limits between each feature's bins, near its quantiles; gaps count as its median."""

    def __init__(self, rows: DataFrame, features: Sequence[str], number: int):
        self.number = number
        shares = [k / number for k in range(1, number)]
        values = rows.select(*[F.col(c).cast("double").alias(c) for c in features])
        thinned = values.mapInArrow(_thinned, values.schema)
        known = [F.when(~F.isnan(c), F.col(c)) for c in features]
        found = thinned.agg(*[F.percentile_approx(c, shares, 10_000) for c in known]).collect()[0]
        self.limits = [np.unique(np.array(q or [], dtype=float)) for q in found]
        self.medians = [q[number // 2 - 1] if q else 0.0 for q in found]

    def codes(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """One row of bin numbers per feature."""
        return np.array([
            np.searchsorted(limits, np.where(np.isnan(values), median, values))
            for values, limits, median in zip(columns, self.limits, self.medians)
        ], dtype=np.uint8)


def _blocks(rows: DataFrame, features: Sequence[str], labels: list[str], bins: Bins) -> DataFrame:
    """The rows' bins and label numbers in blocks, each with a number of its own."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        codes, classes, size = [], [], 0

        def block() -> pa.RecordBatch:
            packed = np.concatenate(codes, axis=1).tobytes(), np.concatenate(classes).tobytes()
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()),
                "codes": pa.array([packed[0]], pa.binary()),
                "classes": pa.array([packed[1]], pa.binary()),
            })

        for batch in batches:
            *columns, label = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            codes.append(bins.codes(columns))
            classes.append(label.astype("<u2"))
            size += len(label)
            if size >= BLOCK_ROWS:
                yield block()
                number, codes, classes, size = number + 1, [], [], 0
        if size:
            yield block()

    label = (F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("label")) - 1).cast("int")
    values = [F.col(c).cast("double").alias(c) for c in features]
    return rows.select(*values, label.alias("label")).mapInArrow(pack, "block long, codes binary, classes binary")


def _descend(
    codes: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int, draws: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The rows, and the node each is at after ``levels`` steps down a tree.

    A row at a leaf goes on to first children. With ``draws``, rows that were not drawn
    are left out, and most that stopped at a leaf."""
    size = codes.shape[1]
    place = np.zeros(size, dtype=np.uint8)  # within the level
    here, above = np.empty(size, dtype=bool), np.empty(size, dtype=bool)
    wide = min(levels, WIDE_LEVELS)
    for level in range(wide):
        right = np.zeros(size, dtype=bool)
        for node in range(1 << level, 2 << level):
            if cut[node] < LEAF:
                np.equal(place, node - (1 << level), out=here)
                np.greater(codes[feature[node]], cut[node], out=above)
                here &= above
                right |= here
        place += place
        place += right
    rows = np.arange(size) if draws is None else np.flatnonzero(draws)
    node = place.take(rows).astype(np.intp) + (1 << wide)
    flat = codes.reshape(-1)
    for _ in range(wide, levels):
        limit = cut.take(node)
        if draws is not None:
            inner = np.flatnonzero(limit < LEAF)
            rows, node, limit = rows.take(inner), node.take(inner), limit.take(inner)
        node = 2 * node + (flat.take(feature.take(node) * size + rows) > limit)
    return rows, node


class Forest:
    """Trees whose node ``i`` has the children ``2 * i`` and ``2 * i + 1``; the root is 1.

    A node sends the bins of its ``feature`` above ``cut`` to the second child. ``votes``
    are the shares of the labels among a node's training rows; leaves hand them down."""

    def __init__(self, bins: Bins, features: Sequence[str], labels: list[str], trees: int, depth: int):
        self.bins, self.features, self.labels, self.depth = bins, list(features), labels, depth
        self.feature = np.zeros((trees, 2 << depth), dtype=np.intp)
        self.cut = np.full((trees, 2 << depth), LEAF, dtype=np.uint8)
        self.votes = np.zeros((trees, 2 << depth, len(labels)), dtype=np.float32)

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """The number of the label with most votes for each row."""
        codes = self.bins.codes(columns)
        votes = np.zeros((codes.shape[1], len(self.labels)), dtype=np.float32)
        for feature, cut, shares in zip(self.feature, self.cut, self.votes):
            votes += shares.take(_descend(codes, feature, cut, self.depth)[1], axis=0)
        return votes.argmax(axis=1)

    def predicted_label(self) -> Column:
        """The label that the trees vote for, from the feature columns."""

        @F.pandas_udf("string")
        def label(*columns: pd.Series) -> pd.Series:
            return pd.Series(np.array(self.labels, dtype=object)[self.predict([c.to_numpy(float) for c in columns])])

        return label(*[F.col(c).cast("double") for c in self.features])


def _level_splits(
    blocks: DataFrame, forest: Forest, nodes: list[np.ndarray], tried: list[np.ndarray], level: int, seed: int
) -> list:
    """The best split of each open node among its ``tried`` features, if one helps."""
    feature, cut, width = forest.feature, forest.cut, tried[0].shape[1]
    bins, classes = forest.bins.number, len(forest.labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [
            (number, np.frombuffer(codes, np.uint8).reshape(-1, len(labels) // 2), np.frombuffer(labels, "<u2"))
            for batch in batches
            for number, codes, labels in zip(*(c.to_pylist() for c in batch.columns))
        ]
        for tree, (open_nodes, features) in enumerate(zip(nodes, tried)):
            if not held or not len(open_nodes):
                continue
            place = np.full(feature.shape[1], -1)
            place[open_nodes] = np.arange(len(open_nodes))
            sums = np.zeros((width, len(open_nodes) * bins * classes))
            for number, codes, labels in held:
                bits = np.random.default_rng([seed, tree, number]).bytes(2 * len(labels))
                draws = DRAWS.take(np.frombuffer(bits, "<u2"))
                rows, node = _descend(codes, feature[tree], cut[tree], level, draws)
                at = place.take(node)
                found = np.flatnonzero(at >= 0)
                rows, at = rows.take(found), at.take(found)
                weight, cell = draws.take(rows).astype(float), at * (bins * classes) + labels.take(rows)
                for k in range(width):
                    value = codes.reshape(-1).take((features[:, k] * len(labels)).take(at) + rows)
                    sums[k] += np.bincount(np.multiply(value, classes, dtype=np.intp) + cell, weight, sums.shape[1])
            parts = sums.astype("<i4").reshape(width, len(open_nodes), -1).swapaxes(0, 1)
            firsts = range(0, len(open_nodes), GROUP_NODES)
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([tree] * len(firsts), pa.int32()),
                "first": pa.array(firsts, pa.int32()),
                "counts": pa.array([parts[i : i + GROUP_NODES].tobytes() for i in firsts], pa.binary()),
            })

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        summed = sum(np.frombuffer(c, "<i4").astype(float) for c in group["counts"]).reshape(-1, width, bins, classes)
        whole = summed.sum(axis=2, keepdims=True)
        left = summed.cumsum(axis=2)[:, :, :-1]
        right = whole - left

        def purity(counts: np.ndarray) -> np.ndarray:
            return (counts**2).sum(axis=-1) / np.maximum(counts.sum(axis=-1), 1)

        gain = (purity(left) + purity(right) - purity(whole)).reshape(len(summed), -1)
        best = gain.argmax(axis=1)
        useful = np.flatnonzero(gain.max(axis=1) > 1e-9 * whole[:, 0, 0].sum(axis=-1))
        k, at = np.divmod(best[useful], bins - 1)
        return pd.DataFrame({
            "tree": group["tree"].iloc[0], "place": group["first"].iloc[0] + useful, "k": k, "cut": at,
            "left": pd.Series(list(left[useful, k, at]), dtype=object),
            "right": pd.Series(list(right[useful, k, at]), dtype=object),
        })

    counted = blocks.mapInArrow(count, "tree int, first int, counts binary")
    return counted.groupBy("tree", "first").applyInPandas(
        choose, "tree int, place int, k int, cut int, left array<double>, right array<double>"
    ).collect()


def fit_forest(
    rows: DataFrame, features: Sequence[str], label_counts: dict[str, int], trees: int, depth: int, seed: int
) -> Forest:
    """A forest that predicts ``label``, whose values and their numbers are ``label_counts``.

    Each tree learns from a bootstrap sample of all ``rows``, and each node tries a random
    choice of as many features as the square root of their number."""
    if not label_counts:
        raise ValueError("no labelled rows to learn from")
    labels = list(label_counts)
    bins = Bins(rows, features, min(LEAF - 1, max(LEAST_BINS, COUNTS // len(labels))))
    forest = Forest(bins, features, labels, trees, depth)
    total = sum(label_counts.values())
    forest.votes[:, 1] = [n / total for n in label_counts.values()]
    parts = tree_partitions(rows.sparkSession, total)
    blocks = cut_lineage(_blocks(rows, features, labels, bins).repartition(parts))
    rng, width = np.random.default_rng(seed), math.ceil(math.sqrt(len(features)))
    nodes = [np.array([1])] * trees
    for level in range(depth):
        tried = [rng.random((len(n), len(features))).argsort(axis=1)[:, :width] for n in nodes]
        children: list[list[int]] = [[] for _ in nodes]
        for s in _level_splits(blocks, forest, nodes, tried, level, seed):
            node = int(nodes[s.tree][s.place])
            forest.feature[s.tree, node], forest.cut[s.tree, node] = tried[s.tree][s.place, s.k], s.cut
            for child, counts in ((2 * node, s.left), (2 * node + 1, s.right)):
                forest.votes[s.tree, child] = np.array(counts) / sum(counts)
                if max(counts) < sum(counts):
                    children[s.tree].append(child)
        nodes = [np.array(sorted(c), dtype=np.intp) for c in children]
        if not any(map(len, nodes)):
            break
    for node in range(1, 1 << depth):
        leaf = forest.cut[:, node] == LEAF
        forest.votes[leaf, 2 * node] = forest.votes[leaf, node]
    return forest
