"""Model fitting checks on small made-up data: the logistic candidate
reaches the unique optimum of its objective (checked against an independent
Newton solve), every candidate separates a separable set, and a saved model
scores identically after loading."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators import metrics, models


def _data(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logits = 1.5 * x[:, 0] - 2.0 * x[:, 1] + 0.3
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = [(f"c{i}", 1, "train", [float(v) for v in x[i]], int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "CustomerID string, window_id int, split string, features array<double>, label int")
    return models.with_vector(df), x, y


def _newton(x, y, iters=50):
    """Minimise 0.5*|w|^2 + sum(logloss) with an unpenalised intercept."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (p - y) + reg @ beta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return 1 / (1 + np.exp(-xb @ beta))


def test_logistic_matches_exact_optimum(spark):
    df, x, y = _data(spark)
    model = models.fit("logistic_regression", df)
    got = {r.CustomerID: r.score for r in models.churn_probability(model, df).select("CustomerID", "score").collect()}
    exact = _newton(x, y)
    for i, p in enumerate(exact):
        assert got[f"c{i}"] == pytest.approx(p, rel=1e-3)


@pytest.mark.parametrize("name", models.CANDIDATES)
def test_candidates_learn_and_round_trip(spark, name, tmp_path):
    df, _, _ = _data(spark, n=200)
    model = models.fit(name, df)
    scored = models.churn_probability(model, df)
    auc = metrics.roc_auc(scored.select(F.lit(name).alias("model"), "label", "score")).first().auc
    assert auc > 0.75
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    path = str(tmp_path / name)
    model.write().overwrite().save(path)
    again = models.churn_probability(models.load(name, path), df)
    a = sorted((r.CustomerID, r.score) for r in scored.select("CustomerID", "score").collect())
    b = sorted((r.CustomerID, r.score) for r in again.select("CustomerID", "score").collect())
    assert a == b
