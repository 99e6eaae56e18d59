"""Regression forests and boosted trees grown from binned rows.

Features are cut into bins once per fit, from the values of all rows, so a row
takes one byte for each feature. Growing a tree then needs only sums per node,
feature and bin. A booster of up to ``BOOSTED_ROWS`` rows is grown by one task.
Rows of a larger one stay spread and cached: a short Spark job for each level
adds up the sums, from which the tree's next splits are chosen.

The trees of a forest don't depend on each other, so tasks grow different ones.
Each task holds the binned rows; tables beyond ``HELD_BYTES`` are fitted by
MLlib's forest, which keeps them spread.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binned rows that one task of a forest may hold, with its working arrays of ROW_BYTES for each row.
HELD_BYTES = 1 << 29
ROW_BYTES = 40
# Boosters of more rows are grown by many tasks, each of which takes up to SPREAD_ROWS if there are cores enough.
BOOSTED_ROWS = 500_000
SPREAD_ROWS = 125_000
# Rows that walk down a tree together.
WALKED_ROWS = 1 << 13
# Distinct values, or as many quantiles, that each partition tells of a feature.
KNOWN_VALUES = 2048
BLOCKS = "part long, number long, codes binary, label binary"


@dataclass
class Tree:
    """Nodes in arrays; ``left`` is 0 for leaves, and the right child follows the left one."""

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """The leaves that rows reach; ``codes`` holds a line for each feature."""
        inner = self.left > 0
        # A leaf leads to itself, so rows take every step together; a few at a time, they stay in the processor's cache.
        left, last = np.where(inner, self.left, np.arange(len(inner))), np.where(inner, self.bin, 255)
        first, cells = self.feature * codes.shape[1], codes.reshape(-1)
        levels, below = 0, np.flatnonzero(inner[:1])
        while len(below):
            levels, below = levels + 1, np.concatenate((left[below], left[below] + 1))
            below = below[inner[below]]
        out = np.zeros(codes.shape[1], np.int64)
        for low in range(0, len(out), WALKED_ROWS):
            at = out[low : low + WALKED_ROWS]
            rows = np.arange(low, low + len(at))
            for _ in range(levels):
                at[:] = left.take(at) + (cells.take(first.take(at) + rows) > last.take(at))
        return out

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Values of the leaves that rows reach."""
        return self.value[self.leaves(codes)]


def _sums(codes: np.ndarray, rows: np.ndarray, slot: np.ndarray, slots: int, bins: int, weight: np.ndarray | None, label: np.ndarray) -> np.ndarray:
    """Weights and weighted labels of ``rows`` by slot, feature and bin."""
    out = np.empty((2, slots, len(codes), bins))
    start, weight, label = slot * bins, None if weight is None else weight[rows], label[rows]
    for number, column in enumerate(codes):
        cell = start + column[rows]
        for part, values in enumerate((weight, label)):
            out[part, :, number] = np.bincount(cell, values, slots * bins).reshape(slots, bins)
    return out


def _best_splits(sums: np.ndarray, min_rows: int) -> tuple[np.ndarray, ...]:
    """Per slot: feature, last bin of the left side, fall of the squared error, and both sums of the left side and of the slot."""
    total = sums[:, :, 0].sum(axis=2)
    left = np.cumsum(sums, axis=3)[..., :-1]
    right = total[:, :, None, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - (total[1] ** 2 / total[0])[:, None, None]
    gain[(left[0] < min_rows) | (right[0] < min_rows)] = 0
    every = np.arange(len(gain))
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    feature, last = np.divmod(best, gain.shape[2])
    return feature, last, gain[every, feature, last], left[:, every, feature, last], total


def grow(
    codes: np.ndarray, label: np.ndarray, weight: np.ndarray | None, depth: int, min_rows: int, bins: int, room: int, spread: Callable[..., tuple[np.ndarray, float]] | None = None
) -> tuple[Tree, np.ndarray]:
    """A regression tree of ``codes`` (a line for each feature), and the leaf of each row.

    Only the smaller child of a node is summed; the other one is what remains.
    At most ``room`` pairs of children are summed at a time, which changes the
    memory taken but not the tree. With ``spread`` the rows are elsewhere: it
    gives the sums, and the sum of squared labels, of the root or, called with
    the tree so far, the first child and the smaller sides, of these children.
    """
    label = label if weight is None else label * weight
    rows = np.arange(len(label)) if weight is None else np.flatnonzero(weight)
    leaf = np.zeros(len(label), np.int64)
    sums, squares = spread() if spread else (_sums(codes, rows, np.zeros(len(rows), np.int64), 1, bins, weight, label), np.dot(label, label))
    start = sums[:, 0, 0].sum(axis=1)
    # Differences of sums leave rounding errors, which are no gain.
    least = 1e-10 * float(squares)
    kinds = (np.int64, np.int64, np.int64, np.float64, np.float64)
    nodes = [np.array([first], kind) for first, kind in zip((0, 0, 0, start[1] / max(start[0], 1), 0), kinds, strict=True)]
    waiting = [(0, depth, rows, np.zeros(len(rows), np.int64), sums, None)]
    size = 1
    while waiting:
        first, levels, rows, slot, sums, smaller = waiting.pop()
        if smaller is not None:
            pairs = np.arange(len(smaller))
            if spread:
                part, _ = spread(Tree(*nodes), first, smaller)
            else:
                wanted = smaller[slot >> 1] == (slot & 1)
                part = _sums(codes, rows[wanted], slot[wanted] >> 1, len(smaller), bins, weight, label)
            both = np.empty((2, 2 * len(smaller), *sums.shape[2:]))
            both[:, 2 * pairs + smaller], both[:, 2 * pairs + 1 - smaller] = part, sums - part
            sums = both
        feature, last, gain, left, total = _best_splits(sums, min_rows)
        split = np.flatnonzero(gain > least)
        if not len(split) or not levels:
            continue
        right = total - left
        at, children = first + split, size + 2 * np.arange(len(split))
        for values, new in zip(nodes, (feature, last, None, None, gain), strict=True):
            if new is not None:
                values[at] = new[split]
        nodes[2][at] = children
        values = np.stack((left[1, split] / left[0, split], right[1, split] / right[0, split]), axis=1).ravel()
        nodes = [np.concatenate((old, values if number == 3 else np.zeros(len(values), old.dtype))) for number, old in enumerate(nodes)]
        place = np.full(len(gain), -1)
        place[split] = 2 * np.arange(len(split))
        moving = place[slot] >= 0
        rows, slot = rows[moving], slot[moving]
        slot = place[slot] + (codes[feature[slot], rows] > last[slot])
        leaf[rows] = size + slot
        if levels > 1:
            smaller = (right[0, split] < left[0, split]).astype(np.int64)
            for begin in range(0, len(split), room):
                inside = slice(None) if len(split) <= room else (slot >= 2 * begin) & (slot < 2 * (begin + room))
                waiting.append((size + 2 * begin, levels - 1, rows[inside], slot[inside] - 2 * begin, sums[:, split[begin : begin + room]], smaller[begin : begin + room]))
        size += len(values)
    return Tree(*nodes), leaf


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A line for each feature."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T


def find_cuts(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Per feature of the vectors ``x``: at most ``bins - 1`` values between which the rows are spread evenly.

    Features with few distinct values are cut between all of them.
    """

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_matrix(batch.column("x")) for batch in batches if batch.num_rows]
        for number in range(len(parts[0]) if parts else 0):
            values, times = np.unique(np.concatenate([part[number] for part in parts]), return_counts=True)
            if len(values) > KNOWN_VALUES:
                ends = np.cumsum(times)
                kept = np.unique(np.searchsorted(ends, np.linspace(1, ends[-1], KNOWN_VALUES)))
                values, times = values[kept], np.diff(ends[kept], prepend=0)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([values.tobytes()]), pa.array([times.astype(np.float64).tobytes()])], names=["feature", "seen", "times"])

    def cut(table: pa.Table) -> pa.Table:
        seen, times = (np.frombuffer(b"".join(table.column(name).to_pylist())) for name in ("seen", "times"))
        values, place = np.unique(seen, return_inverse=True)
        ends = np.cumsum(np.bincount(place, times))
        middles = (values[1:] + values[:-1]) / 2
        if len(values) > bins:
            wanted = np.arange(1, bins) * ends[-1] / bins
            after = np.clip(np.searchsorted(ends, wanted), 1, len(middles) - 1)
            middles = middles[np.unique(after - (wanted - ends[after - 1] < ends[after] - wanted))]
        return pa.table({"feature": table.column("feature")[:1], "cuts": [middles.tobytes()]})

    told = rows.select("x").mapInArrow(known, "feature long, seen binary, times binary")
    found = told.groupBy("feature").applyInArrow(cut, "feature long, cuts binary").collect()
    return [np.frombuffer(row.cuts) for row in sorted(found, key=lambda row: row.feature)]


def _codes(matrix: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Number of each value's bin."""
    return np.stack([np.searchsorted(at, values).astype(np.uint8) for at, values in zip(cuts, matrix, strict=True)])


def _binned(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Rows in blocks, numbered so that they can be put in the same order again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if batch.num_rows:
                codes, label = _codes(_matrix(batch.column("x")), cuts), batch.column("y").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([number]), pa.array([codes.tobytes()]), pa.array([label.tobytes()])], names=["part", "number", "codes", "label"])

    return rows.mapInArrow(pack, BLOCKS)


def _unpacked(blocks: list[dict], features: int) -> tuple[np.ndarray, np.ndarray]:
    blocks = sorted(blocks, key=lambda block: (block["part"], block["number"]))
    codes = [np.frombuffer(block["codes"], np.uint8).reshape(features, -1) for block in blocks]
    return np.concatenate([np.empty((features, 0), np.uint8), *codes], axis=1), np.frombuffer(b"".join(block["label"] for block in blocks))


def _spread_sums(rows: RDD, bins: int, tree: Tree | None = None, first: int = 0, smaller: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """What ``grow`` needs to know of spread rows."""

    def add(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, float]]:
        for codes, label in blocks:
            if tree is None:
                at, slot, slots = np.arange(len(label)), np.zeros(len(label), np.int64), 1
            else:
                slot, slots = tree.leaves(codes) - first, len(smaller)
                at = np.flatnonzero((slot >= 0) & (slot < 2 * slots))
                at = at[smaller[slot[at] >> 1] == (slot[at] & 1)]
                slot = slot[at] >> 1
            yield _sums(codes, at, slot, slots, bins, None, label), float(np.dot(label, label))

    sums, squares = zip(*rows.mapPartitions(add).collect(), strict=True)
    return sum(sums), sum(squares)


def _boost_spread(blocks: DataFrame, features: int, tasks: int, size: int, depth: int, rate: float, min_rows: int, bins: int, room: int) -> list[Tree]:
    """The trees of a booster whose rows stay spread over ``tasks`` partitions.

    Each tree's rows are cached with what the earlier trees leave of their
    labels, by the job that adds up the sums of its root.
    """
    held = blocks.repartition(tasks).rdd.mapPartitions(lambda part: [_unpacked([block.asDict() for block in part], features)]).persist(StorageLevel.MEMORY_AND_DISK)
    nothing = np.empty((features, 0), np.uint8), np.empty(0)
    older, trees = None, []

    def sums(*level: object) -> tuple[np.ndarray, float]:
        nonlocal older
        found = _spread_sums(held, bins, *level)
        if older:
            older.unpersist()
            older = None
        return found

    try:
        for number in range(size):
            tree, _ = grow(*nothing, None, depth, min_rows, bins, room, sums)
            tree.value *= rate if number else 1.0
            trees.append(tree)
            if number < size - 1:
                older, held = held, held.map(lambda block, tree=tree: (block[0], block[1] - tree.predict(block[0]))).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        held.unpersist()
        if older:
            older.unpersist()
    return trees


class _TreeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    maxMemoryInMB = Param(Params._dummy(), "maxMemoryInMB", "memory for the sums of one task", TypeConverters.toInt)

    def getMaxMemoryInMB(self) -> int:
        return self.getOrDefault(self.maxMemoryInMB)


class TreesModel(Model, _TreeParams):
    """Fitted trees, whose values are added up; ``featureImportances`` add up to 1."""

    def __init__(self, trees: list[Tree], cuts: list[np.ndarray], importances: np.ndarray):
        super().__init__()
        self.trees, self.cuts = trees, cuts
        self.featureImportances: DenseVector = Vectors.dense(importances / (importances.sum() or 1))

    def _transform(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast((self.trees, self.cuts))

        @F.arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            trees, cuts = shared.value
            codes = _codes(_matrix(vectors), cuts) if len(vectors) else np.empty((len(cuts), 0), np.uint8)
            return pa.array(sum((tree.predict(codes) for tree in trees), np.zeros(len(vectors))))

        return df.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))


class _TreeLearner(Estimator, _TreeParams):
    def __init__(self, trees: int, depth: int, min_rows: int, bins: int, seed: int, features_col: str, prediction_col: str):
        super().__init__()
        self.size, self.depth, self.min_rows, self.bins, self.seed = trees, depth, min_rows, bins, seed
        self._setDefault(maxMemoryInMB=256)
        self._set(featuresCol=features_col, predictionCol=prediction_col)

    def _room(self, features: int) -> int:
        """Pairs of nodes whose sums, with what is derived from them, fit in the memory."""
        return max(1, (self.getMaxMemoryInMB() << 20) // (features * self.bins * 256))

    def _fit(self, df: DataFrame) -> Model:
        # Executors need only NumPy and Arrow, not an installed copy of the library.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        rows = df.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y"))
        count = rows.count()
        if not count:
            raise ValueError("no rows to fit trees on")
        return self._copyValues(self._grown(df, rows, count))


class BoostedTrees(_TreeLearner):
    """Gradient boosting of the squared error; the first tree has full weight, later ones ``rate``."""

    def __init__(self, trees: int, depth: int, rate: float, min_rows: int, bins: int, seed: int, features_col: str, prediction_col: str):
        super().__init__(trees, depth, min_rows, bins, seed, features_col, prediction_col)
        self.rate = rate

    def _grown(self, df: DataFrame, rows: DataFrame, count: int) -> TreesModel:
        cuts = find_cuts(rows, self.bins)
        size, depth, min_rows, bins, rate, room = self.size, self.depth, self.min_rows, self.bins, self.rate, self._room(len(cuts))
        if count > BOOSTED_ROWS:
            tasks = min(-(-count // SPREAD_ROWS), df.sparkSession.sparkContext.defaultParallelism)
            return self._model(_boost_spread(_binned(rows, cuts), len(cuts), tasks, size, depth, rate, min_rows, bins, room), cuts)

        def boost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, label = _unpacked([block for batch in batches for block in batch.to_pylist()], len(cuts))
            rest = label.copy()
            for number in range(size):
                tree, leaf = grow(codes, rest, None, depth, min_rows, bins, room)
                tree.value *= rate if number else 1.0
                rest -= tree.value[leaf]
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([cloudpickle.dumps(tree)])], names=["number", "tree"])

        grown = _binned(rows, cuts).repartition(1).mapInArrow(boost, "number long, tree binary").collect()
        return self._model([cloudpickle.loads(row.tree) for row in sorted(grown, key=lambda row: row.number)], cuts)

    @staticmethod
    def _model(trees: list[Tree], cuts: list[np.ndarray]) -> TreesModel:
        return TreesModel(trees, cuts, sum(np.bincount(tree.feature, tree.gain, len(cuts)) for tree in trees))


class RandomForest(_TreeLearner):
    """Bagged trees; every feature is a split candidate at every node.

    With ``ranking_only`` the model has importances but no trees, which may hold
    as many nodes as there are rows.
    """

    def __init__(self, trees: int, depth: int, min_rows: int, bins: int, seed: int, features_col: str, prediction_col: str, ranking_only: bool = False):
        super().__init__(trees, depth, min_rows, bins, seed, features_col, prediction_col)
        self.ranking_only = ranking_only

    def _grown(self, df: DataFrame, rows: DataFrame, count: int) -> Model:
        features = len(rows.first().x)
        if count * (features + ROW_BYTES) > HELD_BYTES:
            spread = RandomForestRegressor(numTrees=self.size, maxDepth=self.depth, minInstancesPerNode=self.min_rows, maxBins=self.bins, featureSubsetStrategy="all", seed=self.seed)
            columns = {"featuresCol": self.getFeaturesCol(), "labelCol": self.getLabelCol(), "predictionCol": self.getPredictionCol()}
            return spread.setParams(**columns, maxMemoryInMB=self.getMaxMemoryInMB()).fit(df)
        cuts = find_cuts(rows, self.bins)
        size, depth, min_rows, bins, seed, room, ranking_only = self.size, self.depth, self.min_rows, self.bins, self.seed, self._room(features), self.ranking_only
        tasks = min(size, df.sparkSession.sparkContext.defaultParallelism)

        def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes, label = _unpacked([block for batch in batches for block in batch.to_pylist()], features)
            for number in range(TaskContext.get().partitionId(), size, tasks):
                weight = np.random.default_rng([seed, number]).poisson(1.0, len(label)).astype(np.float64)
                tree, _ = grow(codes, label, weight, depth, min_rows, bins, room)
                gains = np.bincount(tree.feature, tree.gain, features)
                tree.value /= size
                kept = None if ranking_only else cloudpickle.dumps(tree)
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([gains / (gains.sum() or 1)]), pa.array([kept], pa.binary())], names=["number", "gains", "tree"])

        copies = _binned(rows, cuts).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
        grown = copies.repartitionById(tasks, F.col("copy")).drop("copy").mapInArrow(bag, "number long, gains array<double>, tree binary").collect()
        grown.sort(key=lambda row: row.number)
        return TreesModel([cloudpickle.loads(row.tree) for row in grown if row.tree], cuts, np.sum([row.gains for row in grown], axis=0))
