import json
import random
from threading import Barrier

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from attrition.operators import models
from attrition.plans import training
from attrition.schema import CHURN_FEATURE_COLUMNS, FEATURE_COLUMNS
from attrition.session import fresh_dir


def feature_rows(windows, seed=1):
    """Made-up features; customers who return much churn."""
    rng = random.Random(seed)
    rows = []
    for w in range(1, windows + 1):
        for c in range(60):
            values = [rng.random() for _ in FEATURE_COLUMNS[:-1]]
            rows.append((str(c), w, *values, float(10 if w == windows else w), int(values[0] + 0.1 * rng.random() > 0.5)))
    return rows


@pytest.fixture(scope="module")
def stored(spark):
    path = fresh_dir(spark, "test-features")
    spark.createDataFrame(feature_rows(5), CHURN_FEATURE_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def test_any_classifier_is_trained_on_a_stored_feature_table(spark, stored):
    inputs = training.inputs_from_features(stored)
    assert inputs.vocab.categories == (1.0, 2.0, 3.0)  # month 10 is in the test window only
    out = fresh_dir(spark, "test-training")
    tree = DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=3)
    result = training.train_and_choose(spark, inputs, out, {"tree": tree})
    assert result.chosen == "tree"
    assert result.comparison.first()["test_auc"] > 0.8
    with open(result.metrics_path.removeprefix("file:")) as f:
        assert json.load(f)["roc_auc"] == pytest.approx(result.comparison.first()["test_auc"])


def test_each_job_fits_its_own_model_and_a_saved_one_scores_alike(spark, stored):
    inputs = training.inputs_from_features(stored)
    turned = training.inputs_from_features(stored.withColumn("churn", 1 - F.col("churn")))
    _, fitted = training.all_scores(inputs, ["logistic_regression"])
    _, other = training.all_scores(turned, ["logistic_regression"])
    a, b = fitted["logistic_regression"], other["logistic_regression"]
    assert a.coefficients[0] * b.coefficients[0] < 0
    path = f"{fresh_dir(spark, 'test-model')}/model"
    a.write().save(path)
    scores = [[r["score"] for r in models.churn_probability(m, inputs.vectors).orderBy("CustomerID", "window_id").collect()] for m in (a, models.load("logistic_regression", path))]
    assert scores[0] == scores[1]


class Meeting:
    """A classifier whose fit ends only while another one is being fitted."""

    def __init__(self, barrier):
        self.barrier = barrier

    def fit(self, train):
        self.barrier.wait(60)
        return DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=1).fit(train)


def test_candidates_are_fitted_side_by_side(stored):
    both = Barrier(2)
    scores, fitted = training.all_scores(training.inputs_from_features(stored), {"a": Meeting(both), "b": Meeting(both)})
    assert list(fitted) == ["a", "b"]
    assert {r["model"] for r in scores.select("model").distinct().collect()} == {"a", "b"}


def test_a_short_history_is_named_as_the_reason(spark):
    short = spark.createDataFrame(feature_rows(2), CHURN_FEATURE_COLUMNS)
    with pytest.raises(ValueError, match="three windows"):
        training.all_scores(training.inputs_from_features(short), ["logistic_regression"])


def test_classifiers_on_a_stored_feature_table(spark, small_dir):
    report = {r["model"]: r for r in training.train_feature_table_report(spark, small_dir).collect()}
    assert sorted(report, key=lambda m: report[m]["position"]) == ["logistic_regression", "decision_tree", "base_rate"]
    assert report["base_rate"]["validation_auc"] in (0.5, None)
    known = [r for r in report.values() if r["validation_auc"] is not None]
    best = min(known, key=lambda r: (-r["validation_auc"], r["position"]), default=None)
    assert [r["model"] for r in report.values() if r["best"]] == ([best["model"]] if best else [])
    assert all(r["train_rows"] > 0 for r in report.values())


def test_a_saved_model_is_evaluated_on_the_test_split(spark, small_dir, tmp_path):
    inputs = training.model_inputs(spark, small_dir)
    result = training.train_and_choose(spark, inputs, str(tmp_path / "out"), ["logistic_regression"])
    found = training.evaluate_saved_model(spark, result.chosen, result.model_path, inputs.vectors, str(tmp_path / "metrics.json"))
    auc = found["auc"].first()["auc"]
    assert auc == pytest.approx(result.comparison.first()["test_auc"])
    assert json.loads((tmp_path / "metrics.json").read_text())["roc_auc"] == pytest.approx(auc)
    test_rows = inputs.vectors.where("split = 'test'").count()
    assert found["scored"].count() == test_rows
    assert found["confusion"].agg(F.sum("rows")).first()[0] == test_rows


def test_split_artifacts_read_back(spark, small_dir):
    written = {r["artifact"]: r for r in training.split_artifacts_report(spark, small_dir).collect()}
    assert set(written) == {"train", "validation", "test", "scaler", "encoder"}
    for name, r in written.items():
        stored = spark.read.parquet(r["path"])
        assert stored.count() == r["rows"] > 0
        if name in ("train", "validation", "test"):
            assert [s["split"] for s in stored.select("split").distinct().collect()] == [name]
