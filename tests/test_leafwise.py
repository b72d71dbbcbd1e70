"""Best-first boosted trees against a plain version on all rows at once."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from attrition.operators import leafwise
from attrition.operators.leafwise import LeafwiseBoostingClassifier, LeafwiseBoostingModel


def made_rows(n=1500, seed=4):
    rng = np.random.default_rng(seed)
    x = np.stack([rng.integers(0, 40, n), rng.integers(0, 9, n), rng.integers(0, 2, n)], axis=1).astype(float)
    chance = np.where(x[:, 0] < 5, 0.9, np.where((x[:, 1] > 4) ^ (x[:, 2] > 0), 0.75, 0.2)) * (0.6 + x[:, 0] / 100)
    return x, (rng.random(n) < chance).astype(float)


@pytest.fixture(scope="module")
def data(spark):
    x, y = made_rows()
    rows = [([float(v) for v in a], float(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "x array<double>, label double").withColumn("fv", array_to_vector("x"))
    return x, y, df.repartition(3)


def plain_boosting(x, y, rounds, max_leaves, rate, min_rows):
    """Scores after ``rounds`` trees, trying every split of every leaf."""
    score = np.full(len(y), np.log(y.sum() / (len(y) - y.sum())))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        leaves = [np.arange(len(y))]
        while len(leaves) < max_leaves:
            best = (1e-9, None)
            for k, rows in enumerate(leaves):
                for f in range(x.shape[1]):
                    for cut in np.unique(x[rows, f])[:-1]:
                        low = x[rows, f] <= cut
                        if min(low.sum(), (~low).sum()) < min_rows:
                            continue
                        a, b = rows[low], rows[~low]
                        gain = g[a].sum() ** 2 / h[a].sum() + g[b].sum() ** 2 / h[b].sum() - g[rows].sum() ** 2 / h[rows].sum()
                        if gain > best[0] + 1e-9:
                            best = (gain, k, a, b)
            if best[1] is None:
                break
            leaves[best[1] : best[1] + 1] = best[2:]
        for rows in leaves:
            score[rows] -= rate * g[rows].sum() / h[rows].sum()
    return 1 / (1 + np.exp(-score))


def scores(model, df):
    return sorted((r["x"], r["p"]) for r in model.transform(df).select("x", vector_to_array("probability")[1].alias("p")).collect())


@pytest.mark.parametrize("local_rows", [10**6, 400, 0])
def test_trees_match_a_plain_version(data, monkeypatch, local_rows):
    x, y, df = data
    monkeypatch.setattr(leafwise, "LOCAL_ROWS", local_rows)
    model = LeafwiseBoostingClassifier(featuresCol="fv", maxIter=6, maxLeaves=9, stepSize=0.3).fit(df)
    expected = dict(zip(map(tuple, x.tolist()), plain_boosting(x, y, 6, 9, 0.3, 20).tolist()))
    assert all(p == pytest.approx(expected[tuple(a)], abs=1e-6) for a, p in scores(model, df))


def test_trees_use_up_to_31_leaves_and_round_trip(data, tmp_path):
    _, _, df = data
    model = LeafwiseBoostingClassifier(featuresCol="fv", maxIter=3).fit(df)
    sizes = [int((t.feature < 0).sum()) for t in model.trees[1:]]
    assert len(sizes) == 3 and 16 < max(sizes) <= 31
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    assert scores(LeafwiseBoostingModel.load(path), df) == scores(model, df)


def test_one_class_gives_a_constant(data):
    _, _, df = data
    model = LeafwiseBoostingClassifier(featuresCol="fv").fit(df.where("label = 1"))
    assert len(model.trees) == 1 and {round(p, 6) for _, p in scores(model, df)} == {1.0}
    with pytest.raises(ValueError):
        LeafwiseBoostingClassifier(featuresCol="fv").fit(df.limit(0))


def test_a_tree_of_few_rows_takes_one_job(data):
    _, _, df = data
    spark = df.sparkSession

    def jobs(trees):
        spark.sparkContext.setJobGroup(f"{trees} trees", "")
        LeafwiseBoostingClassifier(featuresCol="fv", maxIter=trees).fit(df)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{trees} trees"))

    try:
        assert jobs(7) - jobs(2) == 5
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
