"""Boosted trees for one-hot features, grown from sums per category value.

A row holds one value of each column, however many values the column has. So a row is kept as
one code per column, and every split of a level is judged by the count and residual sums of
the rows that have a value: the work follows the rows and columns, not the slots. Splits,
residuals and weights are those of MLlib's boosted trees with logistic loss, and the trees end
as an MLlib model, which saves, loads and scores as any other.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The functions over row codes run in Python workers, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows whose sums are taken together in a task.
CHUNK = 1 << 18
#: Evenly spaced quantiles of a numeric column from which its thresholds are chosen; fewer rows count one by one.
QUANTILES = 10_000


@dataclass
class Tree:
    """A binary tree in arrays; node k has the children 2k + 1 (left) and 2k + 2.

    A row goes left at a category split if it has the value ``code`` there, at a numeric split
    if its bin is at most ``code``. ``stats`` are the count, sum and sum of squares of the
    residuals in a node.
    """

    weight: float
    depth: int
    stats: dict[int, tuple[float, float, float]] = field(default_factory=dict)
    column: np.ndarray = field(init=False)
    code: np.ndarray = field(init=False)
    value: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        size = 2 ** (self.depth + 1) - 1
        self.column, self.code, self.value = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size)

    def put(self, node: int, stats: tuple[float, float, float]) -> None:
        self.stats[node] = stats
        self.value[node] = stats[1] / stats[0]

    def nodes_of(self, codes: np.ndarray, numeric_from: int) -> np.ndarray:
        """The deepest node that each row reaches; ``codes`` has one line per column."""
        node = np.zeros(codes.shape[1], np.int64)
        rows = np.arange(codes.shape[1])
        for _ in range(self.depth):
            column = self.column[node]
            own, code = codes[column, rows], self.code[node]
            left = np.where(column >= numeric_from, own <= code, own == code)
            node = np.where(column < 0, node, 2 * node + 2 - left)
        return node


def thresholds(quantiles: list[float], bins: int) -> np.ndarray:
    """At most ``bins`` - 1 values between distinct neighbours, with about equally many rows between them."""
    values, counts = np.unique(np.array(quantiles, float), return_counts=True)
    between = values[:-1] / 2 + values[1:] / 2
    if len(between) < bins:
        return between
    share = wanted = counts.sum() / bins
    chosen, below = [], np.cumsum(counts)
    for cut, before, after in zip(between, below, below[1:]):
        if abs(before - wanted) < abs(after - wanted):
            chosen.append(cut)
            wanted += share
    return np.array(chosen)


def _code_types(sizes: list[int]) -> list[np.dtype]:
    """The smallest type for the codes of each column, and that of the label."""
    return [np.min_scalar_type(size - 1) for size in sizes] + [np.dtype(np.uint8)]


def row_codes(rows: DataFrame, indexes: list[str], numbers: list[str], label: str, cuts: list[np.ndarray], sizes: list[int]) -> DataFrame:
    """Rows as codes: their category indexes, the bins of their numbers, and the label, column by column.

    Every level of every tree reads all of them, and handing them over takes longer than summing them
    up. So a cell holds the codes of many rows, each column in the smallest type for its ``sizes``.
    """
    types = _code_types(sizes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            at = len(indexes)
            binned = [np.searchsorted(cut, v) for cut, v in zip(cuts, values[at:-1])]
            data = b"".join(v.astype(t).tobytes() for v, t in zip([*values[:at], *binned, values[-1]], types))
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["codes"])

    return rows.select(*indexes, *numbers, F.col(label).cast("int")).mapInArrow(encode, "codes binary")


def chunks(batches: Iterator[pa.RecordBatch], sizes: list[int]) -> Iterator[np.ndarray]:
    """The codes of up to about ``CHUNK`` rows at once, one line per column."""
    types = _code_types(sizes)
    ends = np.cumsum([0, *[t.itemsize for t in types]])
    held, count = [], 0
    for cell in (cell.as_buffer() for batch in batches for cell in batch.column(0)):
        n = len(cell) // int(ends[-1])
        held.append(np.stack([np.frombuffer(cell, t, n, n * int(at)).astype(np.int32) for t, at in zip(types, ends)]))
        count += n
        if count >= CHUNK:
            yield np.concatenate(held, axis=1)
            held, count = [], 0
    if held:
        yield np.concatenate(held, axis=1)


def residuals(codes: np.ndarray, trees: list[Tree], numeric_from: int) -> np.ndarray:
    """What the next tree learns: the label as -1 or 1 at first, then the loss's negative gradient."""
    sign = 2.0 * codes[-1] - 1
    if not trees:
        return sign
    margin = sum(t.weight * t.value[t.nodes_of(codes, numeric_from)] for t in trees)
    return 4 * sign / (1 + np.exp(2 * sign * margin))


def left_sums(codes: np.ndarray, node: np.ndarray, nodes: int, residual: np.ndarray, sizes: list[int], numeric_from: int) -> Iterator[tuple]:
    """(node, column, code, count, sum, squares) of the rows that each possible split sends left."""
    squares = residual * residual
    for column, size in enumerate(sizes):
        key = node * size + codes[column]
        numeric = column >= numeric_from
        found = np.arange(nodes * size) if numeric or nodes * size <= 4 * len(key) else None
        if found is None:
            found, key = np.unique(key, return_inverse=True)
        sums = np.stack([np.bincount(key, w, len(found)) for w in (None, residual, squares)])
        if numeric:
            sums = sums.reshape(3, nodes, size).cumsum(axis=2).reshape(3, -1)
        # The last code of a column is a missing category, or the bin that has no threshold above.
        used = (sums[0] > 0) & (found % size < size - 1)
        found, sums = found[used], sums[:, used]
        yield found // size, np.full(len(found), column), found % size, *sums


_SUMS = ["count", "total", "squares"]


def first_best(node: np.ndarray, gain: np.ndarray, column: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Where each node's split with the largest gain is; of equal gains, the first column and code.

    Gains that differ by less than the order of their sums can change count as equal.
    """
    order = np.lexsort((-gain, node))
    _, start, size = np.unique(node[order], return_index=True, return_counts=True)
    largest = np.repeat(gain[order][start], size)
    order = order[gain[order] >= largest - 1e-12 - 1e-10 * np.abs(largest)]
    order = order[np.lexsort((code[order], column[order], node[order]))]
    return order[np.unique(node[order], return_index=True)[1]]


def best_splits(rows: DataFrame, trees: list[Tree], tree: Tree, open_nodes: list[int], sizes: list[int], numeric_from: int) -> list:
    """For each open node the split with the largest gain, with the sums of its left side."""
    stats = np.array([tree.stats[k] for k in open_nodes])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(len(tree.column), -1)
        place[open_nodes] = np.arange(len(open_nodes))
        for codes in chunks(batches, sizes):
            residual = residuals(codes, trees, numeric_from)
            node = place[tree.nodes_of(codes, numeric_from)]
            if (node < 0).any():
                codes, residual, node = codes[:, node >= 0], residual[node >= 0], node[node >= 0]
            parts = zip(*left_sums(codes, node, len(open_nodes), residual, sizes, numeric_from))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in parts], ["node", "column", "code", *_SUMS])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, column, code, n, total, squares = (c.to_numpy() for c in batch.columns)
            count, whole = stats[node, 0], stats[node, 1]
            split = n < count
            node, column, code, n, total, squares, count, whole = (
                v[split] for v in (node, column, code, n, total, squares, count, whole)
            )
            gain = total**2 / n + (whole - total) ** 2 / (count - n) - whole**2 / count
            first = first_best(node, gain / count, column, code)
            found = (node, gain / count, column, code, n, total, squares)
            yield pa.RecordBatch.from_arrays([pa.array(v[first]) for v in found], ["node", "gain", "column", "code", *_SUMS])

    schema = "node long, column long, code long, count double, total double, squares double"
    left = rows.mapInArrow(sums, schema).groupBy("node", "column", "code").agg(*[F.sum(c).alias(c) for c in _SUMS])
    # Each part gives one split per node at most, so few are left to compare.
    found = left.mapInArrow(best, schema.replace("column", "gain double, column", 1)).collect()
    return [found[k] for k in first_best(*np.array([r[:4] for r in found]).reshape(-1, 4).T)]


def root_stats(rows: DataFrame, trees: list[Tree], sizes: list[int], numeric_from: int) -> tuple[float, float, float]:
    """Count, sum and sum of squares of all residuals."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in chunks(batches, sizes):
            r = residuals(codes, trees, numeric_from)
            yield pa.RecordBatch.from_arrays([pa.array([float(x)]) for x in (len(r), r.sum(), (r * r).sum())], _SUMS)

    return tuple(rows.mapInArrow(sums, "count double, total double, squares double").agg(*[F.sum(c) for c in _SUMS]).first())


def grow_trees(rows: DataFrame, sizes: list[int], numeric_from: int, rounds: int, depth: int, step: float) -> list[Tree]:
    """Boosted trees over the rows of :func:`row_codes`, level by level.

    ``sizes`` has the number of codes of each column; those from ``numeric_from`` on are numeric.
    """
    trees: list[Tree] = []
    for _ in range(rounds):
        tree = Tree(step if trees else 1.0, depth)
        tree.put(0, root_stats(rows, trees, sizes, numeric_from))
        open_nodes = [0]
        for _ in range(depth):
            grown = []
            for best in best_splits(rows, trees, tree, open_nodes, sizes, numeric_from) if open_nodes else []:
                # Rounding leaves tiny gains where all residuals are equal.
                if best["gain"] > 1e-12:
                    node = open_nodes[best["node"]]
                    left = tuple(best[c] for c in _SUMS)
                    tree.column[node], tree.code[node] = best["column"], best["code"]
                    tree.put(2 * node + 1, left)
                    tree.put(2 * node + 2, tuple(a - b for a, b in zip(tree.stats[node], left)))
                    grown += [2 * node + 1, 2 * node + 2]
            open_nodes = sorted(grown)
        trees.append(tree)
    return trees


def as_mllib_model(spark: SparkSession, trees: list[Tree], sizes: list[int], cuts: list[np.ndarray]) -> GBTClassificationModel:
    """The trees as MLlib's model over assembled vectors: a slot per category value, then the numbers."""
    gateway = spark.sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    categories = len(sizes) - len(cuts)
    first_slot = np.cumsum([0, *[s - 1 for s in sizes[:categories]], *[1] * len(cuts)])

    def doubles(values: list[float]):
        out = gateway.new_array(gateway.jvm.double, len(values))
        for i, v in enumerate(values):
            out[i] = float(v)
        return out

    def built(tree: Tree, k: int = 0):
        count, total, squares = tree.stats[k]
        stats = gateway.jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(doubles([count, total, squares]), int(count))
        mean, variance = total / count, max(squares / count - (total / count) ** 2, 0.0)
        column, code = int(tree.column[k]), int(tree.code[k])
        if column < 0:
            return ml.tree.LeafNode(mean, variance, stats)
        if column < categories:
            split = ml.tree.CategoricalSplit(int(first_slot[column]) + code, doubles([1.0]), 2)
        else:
            split = ml.tree.ContinuousSplit(int(first_slot[column]), float(cuts[column - categories][code]))
        n, s, _ = tree.stats[2 * k + 1]
        gain = (s * s / n + (total - s) ** 2 / (count - n) - total * total / count) / count
        return ml.tree.InternalNode(mean, variance, gain, built(tree, 2 * k + 1), built(tree, 2 * k + 2), split, stats)

    slots = int(first_slot[-1])
    models = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        models[i] = ml.regression.DecisionTreeRegressionModel(built(tree), slots)
    weights = doubles([t.weight for t in trees])
    uid = f"GBTClassifier_{uuid.uuid4().hex[:12]}"
    return GBTClassificationModel(ml.classification.GBTClassificationModel(uid, models, weights, slots, 2))
