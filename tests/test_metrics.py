"""Score metrics on an eight-row made-up example worked by hand."""

import pytest

from attrition.operators import metrics

ROWS = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.5), (1, 0.4), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([("m", l, s) for l, s in ROWS], "model string, label int, score double")


def test_auc(scored):
    r = metrics.roc_auc(scored).first()
    assert r.auc == pytest.approx(0.78125)
    assert (r.positives, r.negatives) == (4, 4)


def test_auc_reversed_is_complement(spark):
    df = spark.createDataFrame([("m", l, 1 - s) for l, s in ROWS], "model string, label int, score double")
    assert metrics.roc_auc(df).first().auc == pytest.approx(1 - 0.78125)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.6)], "model string, label int, score double")
    assert metrics.roc_auc(df).first().auc is None


def test_auc_bucketing_does_not_change_result(scored):
    for b in (1, 2, 7, 1024):
        assert metrics.roc_auc(scored, buckets=b).first().auc == pytest.approx(0.78125)


def test_binned_auc_close(scored):
    assert metrics.roc_auc_binned(scored).first().auc == pytest.approx(0.78125, abs=0.01)


@pytest.mark.parametrize("buckets", [1, 3, 1024])
def test_roc_curve_points(scored, buckets):
    pts = sorted((r.point, r.fpr, r.tpr) for r in metrics.roc_curve(scored, buckets).collect())
    assert [(f, t) for _, f, t in pts] == [
        (0, 0), (0, 0.25), (0.25, 0.5), (0.25, 0.75), (0.5, 0.75), (0.5, 1), (1, 1)
    ]
    assert [p for p, _, _ in pts] == list(range(7))


@pytest.mark.parametrize(
    "h, expected",
    [
        (0.5, (3, 1, 3, 1, 0.75, 0.75, 0.75, 0.75)),
        (0.3, (4, 2, 2, 0, 0.75, 2 / 3, 1.0, 0.8)),
        (0.95, (0, 0, 4, 4, 0.5, 0.0, 0.0, 0.0)),
    ],
)
def test_threshold_metrics(scored, h, expected):
    r = metrics.threshold_metrics(scored, [h]).first()
    got = (r.tp, r.fp, r.tn, r.fn, r.accuracy, r.precision, r.recall, r.f1)
    assert got == pytest.approx(expected)


def test_confusion_and_report(scored):
    cm = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 3}
    rep = {r.entry: r for r in metrics.classification_report(scored).collect()}
    assert rep["accuracy"].f1_score == pytest.approx(0.75) and rep["accuracy"].precision is None
    assert rep["1"].support == 4 and rep["macro avg"].support == 8
    assert rep["weighted avg"].f1_score == pytest.approx(0.75)


def test_confusion_includes_zero_cells(spark):
    df = spark.createDataFrame([("m", 1, 0.9), ("m", 1, 0.7)], "model string, label int, score double")
    cm = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(1, 1): 2}
    df2 = spark.createDataFrame([("m", 1, 0.9), ("m", 0, 0.7)], "model string, label int, score double")
    cm2 = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(df2).collect()}
    assert cm2 == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 1}


def test_leaderboard_ties_follow_model_order(spark):
    rows = []
    for m in ("random_forest", "logistic_regression", "zeta"):
        rows += [(m, l, s) for l, s in ROWS]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    ranks = {r.model: r.rank for r in metrics.model_leaderboard(df).collect()}
    assert ranks == {"logistic_regression": 1, "random_forest": 2, "zeta": 3}
    best = metrics.best_model(df).first()
    assert best.model == "logistic_regression"


def test_binned_auc_tells_scores_apart_that_nearly_agree(spark):
    # Made-up scores packed into a millionth: bins of equal width would report 0.5.
    rows = [("m", l, 0.70001 + s * 1e-6) for l, s in ROWS]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    assert metrics.roc_auc_binned(df).first().auc == pytest.approx(0.78125)


def test_binned_auc_is_close_where_scores_crowd(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(2)
    label = rng.integers(0, 2, 20_000)
    crowded = 0.999 + 1e-6 * (rng.random(20_000) + 0.4 * label)
    tied = np.where(rng.random(20_000) < 0.7, 0.5, np.round(rng.random(20_000) * 0.5 + 0.5 * label, 2))
    rows = pd.concat(pd.DataFrame({"model": m, "label": label, "score": s}) for m, s in (("crowded", crowded), ("tied", tied)))
    scored = spark.createDataFrame(rows)
    exact = {r.model: r for r in metrics.roc_auc(scored).collect()}
    binned = metrics.roc_auc_binned(scored).collect()
    assert len(binned) == 2
    for r in binned:
        assert (r.positives, r.negatives) == (exact[r.model].positives, exact[r.model].negatives)
        assert r.auc == pytest.approx(exact[r.model].auc, abs=0.01)


def test_crowded_scores_spread_over_ranges(spark):
    """Scores that differ by less than a billionth, just below 1."""
    rows = spark.range(20_000).selectExpr("'m' AS model", "int(id % 3 = 0 OR id > 15000) AS label", "1 - double(id) / 1e14 AS score")
    ranges = metrics.in_score_ranges(metrics.score_counts(rows), 16).groupBy("bucket").count().collect()
    assert len(ranges) == 16 and max(r["count"] for r in ranges) < 3 * 20_000 / 16
    whole, cut = (metrics.roc_auc(rows, n).first() for n in (1, 16))
    assert whole == cut
    curve = lambda n: sorted(map(tuple, metrics.roc_curve(rows, n).collect()), key=lambda r: r[1])
    assert curve(1) == curve(16)


def test_calibration_bins_by_hand(spark):
    rows = [(0, 0.02), (1, 0.08), (1, 0.5), (1, 0.95), (0, 1.0)]
    df = spark.createDataFrame([("m", l, s) for l, s in rows], "model string, label int, score double")
    got = {r.bin: (r.rows, r.mean_score, r.churn_rate, r.gap) for r in metrics.calibration_table(df).collect()}
    assert got == {
        0: (2, pytest.approx(0.05), 0.5, pytest.approx(0.45)),
        5: (1, 0.5, 1.0, 0.5),
        9: (2, pytest.approx(0.975), 0.5, pytest.approx(-0.475)),
    }
