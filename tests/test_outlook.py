"""Scoring today's customers, explaining scores and testing the model over time."""

import math
import random

import pytest
from pyspark.sql import functions as F

import golden
from attrition.operators import models
from attrition.plans import outlook, training
from attrition.schema import CHURN_FEATURE_COLUMNS, FEATURE_COLUMNS


def feature_rows(windows, seed=3):
    """Made-up features; the first one decides who churns, and some values are null."""
    rng = random.Random(seed)
    rows = []
    for w in range(1, windows + 1):
        for c in range(50):
            values = [rng.random() for _ in FEATURE_COLUMNS[:-1]]
            churn = int(values[0] + 0.3 * rng.random() > 0.6)
            values[5] = None if rng.random() < 0.2 else values[5]
            rows.append((str(c), w, *values, float(w % 3 + 1), churn))
    return rows


def test_contributions_add_up_to_the_log_odds(spark):
    features = spark.createDataFrame(feature_rows(4), CHURN_FEATURE_COLUMNS)
    inputs = training.inputs_from_features(features)
    model = models.fit("logistic_regression", inputs.vectors.where("split = 'train'"))
    explained = outlook.linear_contributions(model, models.churn_probability(model, inputs.vectors)).collect()
    rows = {}
    for r in explained:
        rows.setdefault((r["CustomerID"], r["window_id"]), []).append(r)
    assert len(rows) == 200
    nulls = {(r["CustomerID"], r["window_id"]) for r in features.where(F.col(FEATURE_COLUMNS[5]).isNull()).collect()}
    for key, parts in rows.items():
        assert {p["feature"] for p in parts} == set(FEATURE_COLUMNS)
        parts.sort(key=lambda p: p["rank"])
        assert [p["rank"] for p in parts] == list(range(1, 20))
        assert parts == sorted(parts, key=lambda p: (-p["contribution"], p["feature"]))
        score = parts[0]["score"]
        assert parts[0]["base"] + sum(p["contribution"] for p in parts) == pytest.approx(math.log(score / (1 - score)), abs=1e-6)
        if key in nulls:
            assert next(p["contribution"] for p in parts if p["feature"] == FEATURE_COLUMNS[5]) == 0
    for feature in FEATURE_COLUMNS:
        assert sum(r["contribution"] for r in explained if r["feature"] == feature and r["window_id"] < 3) == pytest.approx(0, abs=1e-6)


def test_later_windows_do_not_change_an_earlier_backtest(spark):
    rows = feature_rows(6)
    rows = [r for r in rows if r[1] != 4]  # nobody was active in window 4
    full = outlook.rolling_backtest(spark.createDataFrame(rows, CHURN_FEATURE_COLUMNS)).collect()
    assert [tuple(r)[:4] for r in full] == [(3, 50, 50, 50), (5, 150, 0, 50), (6, 150, 50, 50)]
    assert full[1]["validation_auc"] is None
    assert all(r["test_auc"] > 0.8 for r in full)
    early = outlook.rolling_backtest(spark.createDataFrame([r for r in rows if r[1] <= 5], CHURN_FEATURE_COLUMNS)).collect()
    assert early == full[:2]

    inputs = training.inputs_from_features(spark.createDataFrame(rows, CHURN_FEATURE_COLUMNS))
    scores, _ = training.all_scores(inputs, ["logistic_regression"])
    last = training.compare_candidates(scores, ["logistic_regression"]).first()
    assert full[-1]["test_auc"] == pytest.approx(last["test_auc"])


def test_a_backtest_without_history_or_classes(spark):
    two = spark.createDataFrame(feature_rows(2), CHURN_FEATURE_COLUMNS)
    assert outlook.rolling_backtest(two).collect() == []
    assert outlook.rolling_backtest(two.limit(0)).collect() == []
    loyal = spark.createDataFrame(feature_rows(3), CHURN_FEATURE_COLUMNS).withColumn("churn", F.lit(0))
    assert [tuple(r) for r in outlook.rolling_backtest(loyal).collect()] == [(3, 50, 50, 50, None, None)]


def test_current_customers_are_those_after_the_last_labelled_window(spark):
    """Made-up purchases: odd customers buy every month, even ones stop now and then."""
    rows = []
    for month in range(20):
        day = f"{2020 + month // 12}-{month % 12 + 1:02d}"
        for c in range(1, 41):
            if c % 2 or (month // 3 + c) % 3:
                rows.append((f"{month}-{c}", "A", "mug", c % 5 + 1, f"{day}-{c % 27 + 1:02d} 10:00:00", "2", float(c), "UK", False, str(2 * (c % 5 + 1))))
    lines = golden.lines_frame(spark, rows)
    scored = outlook.score_current_customers(lines, ["logistic_regression"])
    found = scored.collect()
    # Data from 2020-01-01 on: window 5 is labelled until 2021-06-30, so window 6 is current.
    assert {(r["window_id"], str(r["obs_ini"]), str(r["obs_end"])) for r in found} == {(6, "2021-04-01", "2021-06-30")}
    active = {str(c) for c in range(1, 41) if c % 2 or (5 + c) % 3}
    assert sorted(r["CustomerID"] for r in found) == sorted(active)
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == int(r["probability"] > 0.5) for r in found)
    assert scored.schema.simpleString() == spark.createDataFrame([], outlook.CURRENT_SCORES_SCHEMA).schema.simpleString()

    early = lines.where("InvoiceDate < '2020-08-01'")
    assert outlook.score_current_customers(early, ["logistic_regression"]).collect() == []
    assert outlook.score_current_customers(lines.limit(0), ["logistic_regression"]).collect() == []
