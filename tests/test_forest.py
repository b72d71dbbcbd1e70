"""The fully grown forest on made-up rows: single trees by hand, and whole forests with
branches grown in one task and across tasks."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from attrition.operators import forest
from attrition.operators.forest import GrownForestClassifier, GrownForestModel, grow


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(6)
    x = np.stack([rng.integers(0, 40, 1200), rng.integers(0, 9, 1200), rng.integers(0, 2, 1200)], axis=1)
    y = (rng.random(1200) < np.where((x[:, 0] < 15) ^ (x[:, 2] > 0), 0.95, 0.05)).astype(float)
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id int, x array<double>, label double").withColumn("fv", array_to_vector("x")).repartition(3)


def scores(model, df):
    return {r["id"]: r["p"] for r in model.transform(df).select("id", vector_to_array("probability")[1].alias("p")).collect()}


def test_a_tree_grows_past_30_levels_until_its_leaves_are_pure():
    # Labels that alternate by bin need a cut between every two bins.
    bins = np.arange(200, dtype=np.uint8)[:, None]
    labels = np.arange(200) % 2.0
    tree = grow(bins, np.ones(200), labels, 256, np.random.default_rng(1))
    assert (tree.value[tree.leaves(bins)] == labels).all()
    depth = np.zeros(len(tree.low), int)
    for node in np.flatnonzero(tree.feature >= 0):
        depth[tree.low[node] : tree.low[node] + 2] = depth[node] + 1
    assert depth.max() > 30


def test_the_first_split_lowers_gini_impurity_most():
    rng = np.random.default_rng(2)
    bins, labels, drawn = rng.integers(0, 12, (80, 1)).astype(np.uint8), (rng.random(80) < 0.4).astype(float), rng.integers(1, 4, 80).astype(float)

    def impurity(cut):
        sides = [(drawn[s].sum(), (drawn * labels)[s].sum()) for s in (bins[:, 0] <= cut, bins[:, 0] > cut)]
        return sum(2 * ones * (n - ones) / n for n, ones in sides)

    tree = grow(bins, drawn, drawn * labels, 12, rng)
    assert impurity(tree.cut[0]) == pytest.approx(min(impurity(c) for c in range(11)))


@pytest.mark.parametrize("local_rows", [10**6, 150])
def test_forest_learns_and_round_trips(data, monkeypatch, tmp_path, local_rows):
    monkeypatch.setattr(forest, "LOCAL_ROWS", local_rows)
    monkeypatch.setattr(forest, "SCORED_ROWS", 500)
    model = GrownForestClassifier(featuresCol="fv", numTrees=20).fit(data)
    assert model.branches.select("tree").distinct().count() == 20
    assert (model.branches.count() > 20) == (local_rows == 150)
    got = scores(model, data)
    labels = {r["id"]: r["label"] for r in data.collect()}
    assert len(got) == 1200 and np.mean([(got[i] > 0.5) == labels[i] for i in labels]) > 0.93
    path = str(tmp_path / "forest")
    for _ in range(2):
        model.write().overwrite().save(path)
    assert scores(GrownForestModel.load(path), data) == got


def test_large_nodes_of_one_class_stay_leaves(data, monkeypatch):
    monkeypatch.setattr(forest, "LOCAL_ROWS", 100)
    model = GrownForestClassifier(featuresCol="fv", numTrees=3).fit(data.where("label = 1"))
    assert set(scores(model, data).values()) == {1.0}
    assert scores(model, data.limit(0)) == {}
