"""Tukey fences, winsorizing, one-hot encoding, time split and scaling on
small made-up tables with hand-worked results."""

import pytest
from pyspark.sql import functions as F

from attrition.operators import outliers, prepare


def test_fences_and_clipping(spark):
    rows = [(1, 1.0), (1, 2.0), (1, 3.0), (1, 100.0), (1, None),
            (2, 5.0), (2, 5.0), (2, 5.0), (2, 5.0), (2, 9.0),
            (3, 1.0), (3, 11.0), (3, 11.0), (3, 12.0), (3, 12.0)]
    df = spark.createDataFrame(rows, "window_id int, x double")
    b = {r.window_id: r for r in outliers.tukey_bounds(df, ["x"]).collect()}
    assert (b[1].q1, b[1].q3, b[1].lower, b[1].upper, b[1].n) == (1.75, 27.25, -36.5, 65.5, 4)
    assert (b[2].lower, b[2].upper) == (5.0, 5.0)
    assert (b[3].lower, b[3].upper) == (9.5, 13.5)
    clipped = outliers.winsorize(df, ["x"]).collect()
    by = {}
    for r in clipped:
        by.setdefault(r.window_id, []).append(r.x)
    assert sorted(by[1], key=lambda v: (v is None, v)) == [1.0, 2.0, 3.0, 65.5, None]
    assert by[2] == [5.0] * 5
    assert sorted(by[3]) == [9.5, 11.0, 11.0, 12.0, 12.0]


def test_approx_fences_within_rank_error(spark):
    import random

    rnd = random.Random(5)
    vals = [rnd.random() * 1000 for _ in range(5000)]
    df = spark.createDataFrame([(1, v) for v in vals], "window_id int, x double")
    b = outliers.tukey_bounds_approx(df, ["x"]).first()
    s = sorted(vals)
    n = len(s)
    tol = max(1, -(-n // 1000))
    for p, q in ((0.25, b.q1), (0.75, b.q3)):
        rank = s.index(q)
        assert abs(rank - p * (n - 1)) <= tol + 1
    assert b.lower == pytest.approx(b.q1 - 1.5 * (b.q3 - b.q1))


def test_one_hot_order_and_unseen(spark):
    df = spark.createDataFrame([(10.0,), (1.0,), (2.0,), (None,)], "month_frecuency double")
    vocab = prepare.fit_one_hot(df)
    assert vocab.categories == (1.0, 2.0, 10.0)
    assert vocab.column_names == ["month_frecuency_1", "month_frecuency_2", "month_frecuency_10"]
    probe = spark.createDataFrame([(2.0,), (7.0,), (None,)], "month_frecuency double")
    out = [r.month_onehot for r in prepare.apply_one_hot(probe, vocab).collect()]
    assert out == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]
    assert prepare.category_column_name(9.5) == "month_frecuency_9_5"


def test_split_and_scaler(spark):
    rows = [("a", w, float(w), 1.0) for w in range(1, 6)] + [("b", 1, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "CustomerID string, window_id int, total_products double, month_frecuency double")
    split = prepare.temporal_split(df)
    got = {(r.CustomerID, r.window_id): r.split for r in split.collect()}
    assert got[("a", 5)] == "test" and got[("a", 4)] == "validation" and got[("a", 3)] == "train"
    only_t4 = prepare.temporal_split(df, target=4)
    assert only_t4.where(F.col("window_id") == 5).count() == 0
    vocab = prepare.fit_one_hot(df)
    enc = prepare.apply_one_hot(split, vocab)
    stats = prepare.fit_scaler(enc.where(F.col("split") == "train"), vocab, numeric=["total_products"])
    # train values: 1, 2, 3, 3 -> mean 2.25, population sd sqrt(0.6875)
    assert stats.means[0] == pytest.approx(2.25)
    assert stats.stds[0] == pytest.approx(0.6875 ** 0.5)
    # constant one-hot column: deviation 0, divided by 1
    assert stats.stds[1] == 0.0 and stats.scales[1] == 1.0
    scaled = prepare.apply_scaler(enc, vocab, stats, numeric=["total_products"])
    r = scaled.where((F.col("CustomerID") == "a") & (F.col("window_id") == 5)).first()
    assert r.total_products == pytest.approx((5 - 2.25) / 0.6875 ** 0.5)
    assert r.month_onehot == [0.0]


@pytest.mark.parametrize("kind", ["uniform", "ties", "constant", "skewed"])
def test_exact_quartiles_with_brackets_match_numpy(spark, kind):
    import numpy as np

    rng = np.random.default_rng(11)
    n = 6000
    if kind == "uniform":
        vals = rng.random(n) * 100
    elif kind == "ties":
        vals = rng.integers(0, 5, n).astype(float)
    elif kind == "constant":
        vals = np.full(n, 7.0)
    else:
        vals = np.concatenate([np.zeros(n - 50), rng.random(50) * 1e6])
    rows = [(1, "x", float(v)) for v in vals] + [(1, "x", None), (2, "x", 3.0)]
    long = spark.createDataFrame(rows, "window_id int, feature string, value double")
    # accuracy 100: narrow bands in a group of this size.
    got = {r.window_id: r for r in outliers.exact_quartiles(long, ["window_id", "feature"], accuracy=100).collect()}
    q1, q3 = np.percentile(vals, [25, 75])
    assert got[1].n == n
    assert got[1].q0 == pytest.approx(q1, rel=1e-12, abs=1e-9)
    assert got[1].q1 == pytest.approx(q3, rel=1e-12, abs=1e-9)
    assert (got[2].q0, got[2].q1) == (3.0, 3.0)


def test_exact_quartiles_at_every_group_size(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    sizes = [*range(1, 40), 1001, 60_000]
    groups = {n: rng.permutation(n) * 1.5 for n in sizes}
    import pandas as pd

    rows = pd.DataFrame(
        {"window_id": np.repeat(sizes, sizes), "feature": "x", "value": np.concatenate([groups[n] for n in sizes])}
    )
    found = outliers.exact_quartiles(spark.createDataFrame(rows), ["window_id", "feature"], (0.25, 0.5, 0.75)).collect()
    assert len(found) == len(sizes)
    for r in found:
        want = np.percentile(groups[r.window_id], [25, 50, 75])
        assert (r.q0, r.q1, r.q2) == pytest.approx(tuple(want), rel=1e-12), r.window_id
