"""Gradient-boosted trees that grow best leaf first, as an MLlib classifier.

A tree starts as one leaf, and the leaf whose split lowers the log-loss most is split
next, until there are ``maxLeaves`` leaves.  Such trees are deep where it pays and
shallow elsewhere; MLlib's own boosted trees grow level by level.

Features are cut into at most ``maxBins`` bins of equal row count.  The binned training
rows stay in the executors' memory, in even parts, each with its scores so far.  Each pass
over them sums the slopes and curvatures of the loss by leaf, feature and bin inside the
tasks, so the driver sees only as many sums as parts, leaves and bins allow.  One pass
serves all leaves that may be split next.  Of two sibling leaves only the smaller is
summed; the other has what is left of their parent's sums.  Few rows are one part, and its
task makes all passes for a tree by itself.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from attrition.session import shared_dir

#: After so many trees the scored rows are stored, so that a lost executor costs little.
STORED_EVERY = 10
#: So many rows or fewer are one part, whose task grows whole trees; more are spread over all cores.
LOCAL_ROWS = 100_000
#: A part has about so many rows at most.
PART_ROWS = 1_000_000
#: With more parts than this, their sums are added up on the executors first.
SUMMED_PARTS = 64


class Tree(NamedTuple):
    """Nodes by number, 0 the root.  A row goes to ``low`` when its feature is at
    most ``cut``, else to ``low + 1``; leaves have feature -1 and a ``value``."""

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    value: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Each row's leaf."""
        node, open_rows = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while True:
            open_rows = open_rows[self.feature[node[open_rows]] >= 0]
            if not len(open_rows):
                return node
            at = node[open_rows]
            node[open_rows] = self.low[at] + (rows[open_rows, self.feature[at]] > self.cut[at])


class Split(NamedTuple):
    gain: float
    feature: int
    cut: int
    low: np.ndarray  # slope, curvature and rows of the rows at or below the cut


def best_split(sums: np.ndarray, min_rows: int) -> Split | None:
    """The best split of a leaf from its sums by feature and bin, or None where no
    split leaves ``min_rows`` rows on both sides and lowers the loss."""
    low = np.cumsum(sums, axis=1)[:, :-1]
    high = sums[0].sum(axis=0) - low
    whole = low[0, 0] + high[0, 0]
    worth = lambda s: s[..., 0] ** 2 / np.maximum(s[..., 1], 1e-9)
    gain = np.where((low[..., 2] >= min_rows) & (high[..., 2] >= min_rows), worth(low) + worth(high) - worth(whole), 0.0)
    feature, cut = np.unravel_index(int(np.argmax(gain)), gain.shape)
    if gain[feature, cut] <= 1e-9:
        return None
    return Split(float(gain[feature, cut]), int(feature), int(cut), low[feature, cut])


class _Growing:
    """A tree in growth, with every node that was ever considered."""

    def __init__(self) -> None:
        self.feature, self.cut, self.low = [-1], [0], [-1]
        self.sums: list[np.ndarray | None] = [None]
        self.splits: dict[int, Split | None] = {}

    def tree(self, values: np.ndarray | None = None) -> Tree:
        value = np.zeros(len(self.feature)) if values is None else values
        return Tree(np.array(self.feature), np.array(self.cut), np.array(self.low), value)

    def learn(self, node: int, split: Split | None, sums: np.ndarray, min_rows: int) -> None:
        """Note a node's best split and add its two children."""
        self.splits[node], self.sums[node] = split, sums
        if split:
            self.feature[node], self.cut[node], self.low[node] = split.feature, split.cut, len(self.feature)
            for own in (split.low, sums - split.low):
                self.feature.append(-1)
                self.cut.append(0)
                self.low.append(-1)
                self.sums.append(own)
                if own[2] < 2 * min_rows:
                    self.splits[len(self.feature) - 1] = None

    def chosen(self, max_leaves: int) -> tuple[list[int], list[int]]:
        """The nodes to split, best first, and those whose best split must be known
        before that choice is sure."""
        heap = [(-self.splits[0].gain, 0)] if self.splits[0] else []
        chosen: list[int] = []
        unknown: list[int] = []
        while heap and len(chosen) < max_leaves - 1:
            node = heapq.heappop(heap)[1]
            chosen.append(node)
            if len(chosen) == max_leaves - 1:
                break
            for child in (self.low[node], self.low[node] + 1):
                if child not in self.splits:
                    unknown.append(child)
                elif self.splits[child]:
                    heapq.heappush(heap, (-self.splits[child].gain, child))
        return chosen, unknown

    def pruned(self, chosen: list[int], rate: float) -> Tree:
        """The tree with only the chosen splits; leaves step against the slope."""
        number, order = {0: 0}, [0]
        for node in order:
            if node in chosen:
                for child in (self.low[node], self.low[node] + 1):
                    number[child] = len(order)
                    order.append(child)
        inner = np.array([n in set(chosen) for n in order])
        pick = lambda values, other: np.where(inner, [values[n] for n in order], other)
        value = np.array([-rate * self.sums[n][0] / max(self.sums[n][1], 1e-9) for n in order])
        low = np.array([number[self.low[n]] if n in chosen else -1 for n in order])
        return Tree(pick(self.feature, -1), pick(self.cut, 0), low, np.where(inner, 0.0, value))


class Part(NamedTuple):
    """Training rows that one task works on."""

    bins: np.ndarray
    label: np.ndarray
    score: np.ndarray


def _binned(cuts: list[np.ndarray]):
    """Each batch of rows as one row of packed bins and labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(0).flatten().to_numpy().reshape(-1, len(cuts))
                bins = np.stack([np.searchsorted(c, rows[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
                labels = batch.column(1).to_numpy().astype(np.uint8)
                yield pa.record_batch([pa.array([bins.tobytes()], pa.binary()), pa.array([labels.tobytes()], pa.binary())], ["bins", "labels"])

    return run


def _part(features: int, base: float):
    def run(batches: Iterator[Row]) -> Iterator[Part]:
        packed = list(batches)
        if packed:
            bins, labels = (np.frombuffer(b"".join(column), np.uint8) for column in zip(*packed, strict=True))
            yield Part(bins.reshape(-1, features), labels, np.full(len(labels), base))

    return run


def _boosted(tree: Tree):
    return lambda part: part._replace(score=part.score + tree.value[tree.leaves(part.bins)])


def _sums(growing: Tree, nodes: list[int], first_bin: np.ndarray, all_bins: int):
    """Slope, curvature and rows of a part for each of the ``nodes`` and each bin, where
    the bins of all features are numbered through."""

    def run(part: Part) -> np.ndarray:
        slot = np.full(len(growing.feature), -1)
        slot[nodes] = np.arange(len(nodes))
        own = slot[growing.leaves(part.bins)]
        here = np.flatnonzero(own >= 0)
        chance = 1 / (1 + np.exp(-part.score[here]))
        place = (own[here, None] * all_bins + first_bin + part.bins[here]).ravel()
        size, repeated = len(nodes) * all_bins, lambda weight: np.repeat(weight, len(first_bin))
        slope, curve = repeated(chance - part.label[here]), repeated(chance * (1 - chance))
        sums = [np.bincount(place, slope, size), np.bincount(place, curve, size), np.bincount(place, minlength=size)]
        return np.stack(sums, axis=1).reshape(len(nodes), all_bins, 3)

    return run


def grow(sums_of: Callable[..., np.ndarray], sizes: np.ndarray, max_leaves: int, min_rows: int, rate: float) -> Tree | None:
    """The next tree, or None where no split helps.  ``sums_of`` gives what ``_sums`` finds
    over all rows; ``sizes`` are the numbers of bins by feature."""
    first_bin, all_bins = np.cumsum(sizes) - sizes, int(sizes.sum())
    feature = np.repeat(np.arange(len(sizes)), sizes)
    by_feature = (feature, np.arange(all_bins) - first_bin[feature])
    growing, unknown, chosen = _Growing(), [0], []
    known: dict[int, np.ndarray] = {}
    while unknown:
        # Siblings have an odd number and the next one.
        pairs = [(n, n + 1) for n in unknown if n % 2 and n + 1 in unknown]
        rest = dict(sorted(pair, key=lambda n: -growing.sums[n][2]) for pair in pairs)
        summed = [n for n in unknown if n not in rest]
        known |= zip(summed, sums_of(growing.tree(), summed, first_bin, all_bins), strict=True)
        for larger, smaller in rest.items():
            left = known[growing.low.index(min(larger, smaller))] - known[smaller]
            known[larger] = np.where(left[:, 2:] > 0, left, 0.0)
        for node in unknown:
            own = np.zeros((len(sizes), sizes.max(), 3))
            own[by_feature] = known[node]
            growing.learn(node, best_split(own, min_rows), own[0].sum(axis=0), min_rows)
        chosen, unknown = growing.chosen(max_leaves)
    return growing.pruned(chosen, rate) if chosen else None


class LeafwiseBoostingClassifier(Estimator):
    """Best-first boosted trees on the log-loss for labels 0 and 1.

    ``minInstancesPerNode`` rows stay on both sides of every split.  The first score
    is the log-odds of the training labels; with one class only, no tree is grown.
    ``maxIter=0`` gives every row the share of 1 among the training labels.
    """

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", maxIter=100, maxLeaves=31, stepSize=0.1, minInstancesPerNode=20, maxBins=255):
        super().__init__()
        if not 2 <= maxBins <= 256 or maxLeaves < 2:
            raise ValueError("trees need 2 leaves or more and 2 to 256 bins")
        self.settings = dict(self._input_kwargs)
        self.features_col, self.label_col = featuresCol, labelCol
        self.rounds, self.max_leaves, self.rate = maxIter, maxLeaves, stepSize
        self.min_rows, self.max_bins = minInstancesPerNode, maxBins

    def _fit(self, dataset: DataFrame) -> "LeafwiseBoostingModel":
        rows = dataset.select(vector_to_array(F.col(self.features_col)).alias("x"), F.col(self.label_col).cast("double").alias("label"))
        whole = rows.agg(F.count("*").alias("n"), F.sum("label").alias("ones"), F.max(F.size("x")).alias("features")).first()
        if not whole["n"]:
            raise ValueError("no training rows")
        odds = (whole["ones"] + 1e-9) / (whole["n"] - whole["ones"] + 1e-9)
        base = Tree(np.array([-1]), np.zeros(1), np.array([-1]), np.array([float(np.log(odds))]))
        if not self.rounds or not 0 < whole["ones"] < whole["n"]:
            return LeafwiseBoostingModel([base], self.features_col)

        shares = [float(s) for s in np.arange(1, self.max_bins) / self.max_bins]
        quantiles = rows.agg(*(F.percentile_approx(F.col("x")[i], shares, 10_000).alias(f"q{i}") for i in range(whole["features"]))).first()
        cuts = [np.unique(np.array(q)) for q in quantiles]
        spark = dataset.sparkSession
        parts = 1 if whole["n"] <= LOCAL_ROWS else max(spark.sparkContext.defaultParallelism, whole["n"] // PART_ROWS)
        packed = rows.repartition(parts).mapInArrow(_binned(cuts), "bins binary, labels binary")
        shared_dir(spark)  # where checkpoints go
        before, scored = None, packed.rdd.mapPartitions(_part(len(cuts), float(base.value[0])))
        trees = [base]
        while len(trees) <= self.rounds:
            scored.persist(StorageLevel.MEMORY_AND_DISK)
            if len(trees) % STORED_EVERY == 1:
                scored.checkpoint()
            tree = self._grow(scored, np.array([len(c) + 1 for c in cuts]))
            if before:
                before.unpersist()
            if tree is None:
                break
            trees.append(tree)
            before, scored = scored, scored.map(_boosted(tree))
        for kept in (before, scored):
            if kept and kept.is_cached:
                kept.unpersist()
        # From bins back to the features' own values.
        value = lambda f, c: cuts[f][min(c, len(cuts[f]) - 1)] if f >= 0 else 0.0
        own = lambda t: t._replace(cut=np.array([value(f, int(c)) for f, c in zip(t.feature, t.cut, strict=True)], float))
        return LeafwiseBoostingModel([own(t) for t in trees], self.features_col)

    def _grow(self, rows: RDD, sizes: np.ndarray) -> Tree | None:
        settings = sizes, self.max_leaves, self.min_rows, self.rate
        if rows.getNumPartitions() == 1:
            # Read to its end, unlike by first(), so that Spark keeps the Python worker for the next tree.
            return rows.map(lambda part: grow(lambda *asked: _sums(*asked)(part), *settings)).collect()[0]
        depth = 1 if rows.getNumPartitions() <= SUMMED_PARTS else 2
        return grow(lambda *asked: rows.map(_sums(*asked)).treeReduce(np.add, depth), *settings)


class LeafwiseBoostingModel(Model, MLWritable, MLReadable):
    """``trees`` add up to the log-odds of label 1; the first is a single leaf."""

    def __init__(self, trees: list[Tree], features_col: str = "features"):
        super().__init__()
        self.trees, self.features_col = trees, features_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @F.pandas_udf("double")
        def chance(features: pd.Series) -> pd.Series:
            rows = np.stack(features.to_list()) if len(features) else np.zeros((0, 1))
            return pd.Series(1 / (1 + np.exp(-sum(t.value[t.leaves(rows)] for t in trees))))

        scored = dataset.withColumn("probability", chance(vector_to_array(F.col(self.features_col))))
        both = array_to_vector(F.array(1 - F.col("probability"), F.col("probability")))
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double")).withColumn("probability", both)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    """Saves a model as a Parquet table with one row for each node."""

    def __init__(self, model: LeafwiseBoostingModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        rows = [
            (i, n, int(t.feature[n]), float(t.cut[n]), int(t.low[n]), float(t.value[n]), self.model.features_col)
            for i, t in enumerate(self.model.trees)
            for n in range(len(t.feature))
        ]
        schema = "tree int, node int, feature int, cut double, low int, value double, features_col string"
        self.sparkSession.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


class _Reader(MLReader):
    def load(self, path: str) -> LeafwiseBoostingModel:
        nodes = SparkSession.active().read.parquet(path).toPandas().sort_values(["tree", "node"])
        trees = [Tree(*(t[c].to_numpy() for c in ("feature", "cut", "low", "value"))) for _, t in nodes.groupby("tree")]
        return LeafwiseBoostingModel(trees, nodes["features_col"].iloc[0])
