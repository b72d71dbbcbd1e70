"""A random forest whose trees grow until their leaves are pure, as an MLlib classifier.

Trees without a depth limit grow with the training rows, so neither the rows nor the
finished trees are brought to the driver.  Features are cut into at most ``maxBins`` bins
of equal row count.  While a node has more than ``LOCAL_ROWS`` rows, the tasks count its
rows by bin and the driver picks the split from these counts.  The rows of each smaller
node go to one task, which grows the rest of that branch level by level.  Branches are
stored as a table, and rows are scored by grouping them with the branches they reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators.leafwise import Tree
from attrition.session import cut_lineage

#: A branch with so many drawn rows or fewer is grown in one task.
LOCAL_ROWS = 200_000
#: About so many rows at most are scored with one branch in one task.
SCORED_ROWS = 500_000
#: Shares of class 1 are added up as whole numbers, so their order never changes a score.
UNIT = 2**40
_BRANCH = "tree int, root int, feature array<int>, cut array<int>, low array<int>, share array<long>"
_BRANCH_TYPES = pa.schema(
    [("tree", pa.int32()), ("root", pa.int32()), *((c, pa.list_(pa.int32())) for c in ("feature", "cut", "low")), ("share", pa.list_(pa.int64()))]
)


class Splits:
    """The best split found so far of each node, for nodes with ``rows`` rows of which
    ``ones`` have label 1.  Less Gini impurity is a higher worth."""

    def __init__(self, rows: np.ndarray, ones: np.ndarray):
        self.rows, self.ones = rows, ones
        self.worth = self._worth(rows, ones) * (1 + 1e-12)
        self.feature, self.cut = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
        self.low_rows, self.low_ones = np.zeros(len(rows)), np.zeros(len(rows))

    @staticmethod
    def _worth(rows: np.ndarray, ones: np.ndarray) -> np.ndarray:
        return (ones**2 + (rows - ones) ** 2) / np.maximum(rows, 1)

    def try_features(self, features: np.ndarray, node: np.ndarray, bins: np.ndarray, rows: np.ndarray, ones: np.ndarray) -> None:
        """Try one feature for each node, from its counts by bin in ascending order of
        node and bin.  Every node has counts."""
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        before = lambda total: (np.cumsum(total) - total)[node]
        low_rows, low_ones = np.cumsum(rows) - before(self.rows), np.cumsum(ones) - before(self.ones)
        high_rows = self.rows[node] - low_rows
        worth = np.where(high_rows > 0, self._worth(low_rows, low_ones) + self._worth(high_rows, self.ones[node] - low_ones), 0.0)
        top = np.maximum.reduceat(worth, starts)
        at = np.flatnonzero((worth == top[node]) & (top > self.worth)[node])
        found, first = np.unique(node[at], return_index=True)
        at = at[first]
        self.worth[found], self.feature[found], self.cut[found] = top[found], features[found], bins[at]
        self.low_rows[found], self.low_ones[found] = low_rows[at], low_ones[at]


def drawn_features(random: np.random.Generator, nodes: int, features: int) -> np.ndarray:
    """The features to try for each node: as many as the square root of their number."""
    return random.random((nodes, features)).argsort(axis=1)[:, : int(np.ceil(np.sqrt(features)))]


def grow(bins: np.ndarray, rows: np.ndarray, ones: np.ndarray, max_bins: int, random: np.random.Generator) -> Tree:
    """A whole tree; each row counts ``rows`` times, ``ones`` of them with label 1.  A
    node stays a leaf when it is pure or no feature tried for it lowers the impurity."""
    levels, node, count, numbered = [], np.zeros(len(bins), np.int64), 1, 1
    while count:
        all_rows, all_ones = np.bincount(node, rows, count), np.bincount(node, ones, count)
        mixed = np.flatnonzero((all_ones > 0) & (all_ones < all_rows))
        slot = np.full(count, -1)
        slot[mixed] = np.arange(len(mixed))
        kept = slot[node] >= 0
        bins, rows, ones, own = bins[kept], rows[kept], ones[kept], slot[node[kept]]
        splits = Splits(all_rows[mixed], all_ones[mixed])
        for features in drawn_features(random, len(mixed), bins.shape[1]).T if len(mixed) else []:
            place = own * max_bins + bins[np.arange(len(bins)), features[own]]
            place_rows = np.bincount(place, rows)
            used = np.flatnonzero(place_rows)
            splits.try_features(features, used // max_bins, used % max_bins, place_rows[used], np.bincount(place, ones)[used])
        parted = splits.feature >= 0
        feature, cut, low = np.full(count, -1), np.zeros(count, np.int64), np.full(count, -1)
        feature[mixed], cut[mixed] = splits.feature, splits.cut
        child = 2 * (np.cumsum(parted) - 1)
        low[mixed[parted]] = numbered + child[parted]
        levels.append((feature, cut, low, all_ones / all_rows))
        kept = parted[own]
        bins, rows, ones, own = bins[kept], rows[kept], ones[kept], own[kept]
        node = child[own] + (bins[np.arange(len(bins)), splits.feature[own]] > splits.cut[own])
        count = 2 * int(parted.sum())
        numbered += count
    return Tree(*(np.concatenate(part) for part in zip(*levels, strict=True)))


def _bytes(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _binned(x: pa.Array, cuts: list[np.ndarray]) -> np.ndarray:
    rows = x.flatten().to_numpy().reshape(-1, len(cuts))
    return np.stack([np.searchsorted(c, rows[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)


def _drawn(cuts: list[np.ndarray], trees: int, seed: int):
    """Each row's bins, label, and how often each tree draws it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            if batch.num_rows:
                draws = random.poisson(1.0, (batch.num_rows, trees)).astype(np.uint8)
                row = np.hstack([_binned(batch.column(0), cuts), batch.column(1).to_numpy().astype(np.uint8)[:, None], draws])
                yield pa.record_batch([pa.array([r.tobytes() for r in row], pa.binary())], ["row"])

    return run


def _counts(tops: list[Tree], nodes: np.ndarray, tried: np.ndarray, features: int, max_bins: int):
    """Drawn rows of a partition, and those with label 1, for each of the ``nodes`` (tree
    and number), each feature tried and each bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, tried.size * max_bins))
        for batch in batches:
            if batch.num_rows:
                row = _bytes(batch.column(0), features + 1 + len(tops))
                for tree in np.unique(nodes[:, 0]):
                    slot = np.full(len(tops[tree].feature), -1)
                    own = np.flatnonzero(nodes[:, 0] == tree)
                    slot[nodes[own, 1]] = own
                    at = slot[tops[tree].leaves(row)]
                    here = np.flatnonzero((at >= 0) & (row[:, features + 1 + tree] > 0))
                    at, drawn = at[here], row[here, features + 1 + tree].astype(float)
                    for i in range(tried.shape[1]):
                        place = (at * tried.shape[1] + i) * max_bins + row[here, tried[at, i]]
                        sums[0] += np.bincount(place, drawn, sums.shape[1])
                        sums[1] += np.bincount(place, drawn * row[here, features], sums.shape[1])
        used = np.flatnonzero(sums[0])
        yield pa.record_batch([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])], ["place", "n", "ones"])

    return run


def _by_leaf(leaf: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaf, kind="stable")
    edges = [*np.flatnonzero(np.diff(leaf[order], prepend=-1)), len(order)]
    return ((int(leaf[order[a]]), row[order[a:b]]) for a, b in pairwise(edges))


def _rows_of_branches(tops: list[Tree], done: set[tuple[int, int]], features: int):
    """The rows that each tree draws, packed together for each branch still to grow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = _bytes(batch.column(0), features + 1 + len(tops))
            for tree, top in enumerate(tops):
                own = row[row[:, features + 1 + tree] > 0][:, [*range(features + 1), features + 1 + tree]]
                packed = [(root, r.tobytes()) for root, r in _by_leaf(top.leaves(own), own) if (tree, root) not in done]
                if packed:
                    roots, rows = zip(*packed, strict=True)
                    yield pa.record_batch([pa.array([tree] * len(roots), pa.int32()), pa.array(roots, pa.int32()), pa.array(rows, pa.binary())], ["tree", "root", "rows"])

    return run


def _grown(features: int, max_bins: int, seed: int):
    def run(table: pa.Table) -> pa.Table:
        row = _bytes(table.column("rows"), features + 2)
        tree, root = table.column("tree")[0].as_py(), table.column("root")[0].as_py()
        drawn = row[:, features + 1].astype(float)
        grown = grow(row[:, :features], drawn, drawn * row[:, features], max_bins, np.random.default_rng([seed, tree, root]))
        shares = np.rint(grown.value * UNIT).astype(np.int64)
        return pa.table([[tree], [root], [grown.feature], [grown.cut], [grown.low], [shares]], names=_BRANCH_TYPES.names).cast(_BRANCH_TYPES)

    return run


def _to_score(tops: list[Tree], cuts: list[np.ndarray], parts: int):
    """Rows with their bins, packed together for each branch that they reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number = batch.column(0).to_numpy()
                row = np.hstack([_binned(batch.column(1), cuts), number.astype("<i8").view(np.uint8).reshape(-1, 8)])
                part = int(number[0]) % parts
                for tree, top in enumerate(tops):
                    roots, rows = zip(*((root, r.tobytes()) for root, r in _by_leaf(top.leaves(row), row)), strict=True)
                    same = [pa.array([v] * len(roots), pa.int32()) for v in (tree, part)]
                    yield pa.record_batch([same[0], pa.array(roots, pa.int32()), same[1], pa.array(rows, pa.binary())], ["tree", "root", "part", "rows"])

    return run


def _shares(features: int):
    def run(asked: pa.Table, branch: pa.Table) -> pa.Table:
        row = _bytes(asked.column("rows"), features + 8)
        numbers = np.ascontiguousarray(row[:, features:]).view("<i8").ravel()
        if not len(row):
            return pa.table({"_row": numbers, "share": numbers})
        tree = Tree(*(branch.column(c)[0].values.to_numpy() for c in ("feature", "cut", "low", "share")))
        return pa.table({"_row": numbers, "share": tree.value[tree.leaves(row)]})

    return run


class GrownForestClassifier(Estimator):
    """``numTrees`` Gini trees without a depth limit for labels 0 and 1, each on a
    bootstrap sample, with the square root of the feature count tried at each split."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", numTrees=100, maxBins=64, seed=42):
        super().__init__()
        if not 2 <= maxBins <= 256 or numTrees < 1:
            raise ValueError("a forest needs a tree or more and 2 to 256 bins")
        self.features_col, self.label_col = featuresCol, labelCol
        self.trees, self.max_bins, self.seed = numTrees, maxBins, seed

    def _fit(self, dataset: DataFrame) -> "GrownForestModel":
        rows = dataset.select(vector_to_array(F.col(self.features_col)).alias("x"), F.col(self.label_col).cast("double").alias("label"))
        whole = rows.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("features")).first()
        if not whole["n"]:
            raise ValueError("no training rows")
        features = whole["features"]
        shares = [float(s) for s in np.arange(1, self.max_bins) / self.max_bins]
        quantiles = rows.agg(*(F.percentile_approx(F.col("x")[i], shares, 10_000).alias(f"q{i}") for i in range(features))).first()
        cuts = [np.unique(np.array(q)) for q in quantiles]
        drawn = cut_lineage(rows.mapInArrow(_drawn(cuts, self.trees, self.seed), "row binary"), "drawn")
        tops, leaves = self._tops(drawn, features, whole["n"])
        packed = drawn.mapInArrow(_rows_of_branches(tops, set(leaves), features), "tree int, root int, rows binary")
        branches = packed.groupBy("tree", "root").applyInArrow(_grown(features, self.max_bins, self.seed), _BRANCH)
        if leaves:
            ends = [(t, n, [-1], [0], [-1], [round(share * UNIT)]) for (t, n), share in leaves.items()]
            branches = branches.unionByName(dataset.sparkSession.createDataFrame(ends, _BRANCH))
        return GrownForestModel(tops, cuts, cut_lineage(branches, "forest"), self.features_col)

    def _tops(self, drawn: DataFrame, features: int, n_rows: int) -> tuple[list[Tree], dict[tuple[int, int], float]]:
        """The trees down to nodes small enough for one task, and the share of label 1 in
        those larger nodes that stay leaves."""
        random = np.random.default_rng(self.seed)
        grown = [([-1], [0], [-1]) for _ in range(self.trees)]
        as_trees = lambda: [Tree(*(np.array(part) for part in g), np.zeros(len(g[0]))) for g in grown]
        large = [(t, 0) for t in range(self.trees)] if n_rows > LOCAL_ROWS else []
        leaves: dict[tuple[int, int], float] = {}
        while large:
            tried = drawn_features(random, len(large), features)
            counted = drawn.mapInArrow(_counts(as_trees(), np.array(large), tried, features, self.max_bins), "place long, n double, ones double")
            # At most one row for each large node, feature tried and bin.
            table = counted.groupBy("place").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).orderBy("place").toArrow()
            place, n, ones = (table[c].to_numpy() for c in ("place", "n", "ones"))
            node, turn, bins = place // self.max_bins // tried.shape[1], place // self.max_bins % tried.shape[1], place % self.max_bins
            first = turn == 0
            splits = Splits(np.bincount(node[first], n[first], len(large)), np.bincount(node[first], ones[first], len(large)))
            for i in range(tried.shape[1]):
                own = turn == i
                splits.try_features(tried[:, i], node[own], bins[own], n[own], ones[own])
            after = []
            for i, (tree, number) in enumerate(large):
                if splits.feature[i] < 0:
                    leaves[tree, number] = splits.ones[i] / splits.rows[i]
                    continue
                feature, cut, low = grown[tree]
                feature[number], cut[number], low[number] = int(splits.feature[i]), int(splits.cut[i]), len(feature)
                for size in (splits.low_rows[i], splits.rows[i] - splits.low_rows[i]):
                    if size > LOCAL_ROWS:
                        after.append((tree, len(feature)))
                    feature.append(-1)
                    cut.append(0)
                    low.append(-1)
            large = after
        return as_trees(), leaves


class GrownForestModel(Model, MLWritable, MLReadable):
    """``tops`` lead each row to one branch of every tree; ``branches`` holds these.  The
    probability is the mean share of label 1 in the leaves reached."""

    def __init__(self, tops: list[Tree], cuts: list[np.ndarray], branches: DataFrame, features_col: str = "features"):
        super().__init__()
        self.tops, self.cuts, self.branches, self.features_col = tops, cuts, branches, features_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = cut_lineage(dataset.withColumn("_row", F.monotonically_increasing_id()), "to-score")
        parts = 1 + rows.count() // SCORED_ROWS
        by = ["tree", "root", "part"]
        asked = rows.select("_row", vector_to_array(F.col(self.features_col))).mapInArrow(
            _to_score(self.tops, self.cuts, parts), "tree int, root int, part int, rows binary"
        )
        branches = self.branches.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        shares = asked.groupBy(*by).cogroup(branches.groupBy(*by)).applyInArrow(_shares(len(self.cuts)), "_row long, share long")
        chance = shares.groupBy("_row").agg((F.sum("share") / F.lit(float(UNIT * len(self.tops)))).alias("_chance"))
        both = array_to_vector(F.array(1 - F.col("_chance"), F.col("_chance")))
        scored = rows.join(chance, "_row").withColumn("probability", both)
        return scored.withColumn("prediction", (F.col("_chance") > 0.5).cast("double")).drop("_row", "_chance")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    """Saves the branches as they are stored, and beside them the tops and bins."""

    def __init__(self, model: GrownForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        tops = [(i, *(part.tolist() for part in t[:3])) for i, t in enumerate(model.tops)]
        cuts = [(i, c.tolist(), model.features_col) for i, c in enumerate(model.cuts)]
        model.branches.write.parquet(f"{path}/branches")
        self.sparkSession.createDataFrame(tops, "tree int, feature array<int>, cut array<int>, low array<int>").write.parquet(f"{path}/tops")
        self.sparkSession.createDataFrame(cuts, "feature int, cuts array<double>, features_col string").write.parquet(f"{path}/cuts")


class _Reader(MLReader):
    def load(self, path: str) -> GrownForestModel:
        spark = SparkSession.active()
        tops = spark.read.parquet(f"{path}/tops").orderBy("tree").collect()
        cuts = spark.read.parquet(f"{path}/cuts").orderBy("feature").collect()
        trees = [Tree(*(np.array(t[c]) for c in ("feature", "cut", "low")), np.zeros(len(t["feature"]))) for t in tops]
        return GrownForestModel(trees, [np.array(c["cuts"]) for c in cuts], spark.read.parquet(f"{path}/branches"), cuts[0]["features_col"])
