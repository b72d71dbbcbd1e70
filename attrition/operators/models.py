"""Candidate churn classifiers (MLlib) and probability scoring.

Four candidates are compared, each fitted on the training split only with
seed 42:

* ``logistic_regression`` -- L2-regularised logistic regression minimising
  ``0.5 |w|^2 + sum(log-loss)`` with an unpenalised intercept.  MLlib
  minimises ``mean(log-loss) + regParam / 2 |w|^2``, so ``regParam = 1 / n``
  gives the same optimum; ``standardization=False`` keeps the penalty on the
  (already scaled) inputs.
* ``random_forest`` -- 100 Gini trees on bootstrap samples, square root of
  the feature count tried per split, grown without a depth limit
  (``attrition.operators.forest``).
* ``boosted_depthwise`` -- gradient-boosted trees on log-loss, 100 rounds,
  depth 6, learning rate 0.3, grown level by level.
* ``boosted_leafwise`` -- gradient-boosted trees on log-loss, 100 rounds,
  learning rate 0.1, at most 31 leaves grown best leaf first, at least 20 rows
  per leaf, 255 bins (``attrition.operators.leafwise``).

Training is distributed by MLlib over the cached input vectors; scores are
the class-1 entry of MLlib's probability vector.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.forest import GrownForestClassifier, GrownForestModel
from attrition.operators.leafwise import LeafwiseBoostingClassifier, LeafwiseBoostingModel

SEED = 42

CANDIDATES = ["logistic_regression", "random_forest", "boosted_depthwise", "boosted_leafwise"]

MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": GrownForestModel,
    "boosted_depthwise": GBTClassificationModel,
    "boosted_leafwise": LeafwiseBoostingModel,
}


def _logistic(n_train: int):
    return LogisticRegression(
        featuresCol="fv",
        labelCol="label",
        maxIter=1000,
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-10,
    )


def _random_forest(n_train: int):
    return GrownForestClassifier(featuresCol="fv", labelCol="label", numTrees=100, maxBins=64, seed=SEED)


def _boosted_depthwise(n_train: int):
    return GBTClassifier(
        featuresCol="fv",
        labelCol="label",
        lossType="logistic",
        maxIter=100,
        maxDepth=6,
        stepSize=0.3,
        maxBins=256,
        seed=SEED,
    )


def _boosted_leafwise(n_train: int):
    return LeafwiseBoostingClassifier(featuresCol="fv", labelCol="label", maxIter=100, maxLeaves=31, stepSize=0.1, minInstancesPerNode=20, maxBins=255)


ESTIMATORS: dict[str, Callable[[int], object]] = {
    "logistic_regression": _logistic,
    "random_forest": _random_forest,
    "boosted_depthwise": _boosted_depthwise,
    "boosted_leafwise": _boosted_leafwise,
}


def with_vector(vectors: DataFrame) -> DataFrame:
    """Add the MLlib vector column ``fv`` built from the ``features`` array."""
    return vectors.withColumn("fv", array_to_vector(F.col("features")))


def fit(name: str, train: DataFrame, estimator=None):
    """Fit candidate ``name``, or the given ``estimator``, on the training rows
    (with ``fv`` and ``label``)."""
    n_train = train.count()
    if not n_train:
        raise ValueError("no training rows: the history must cover three windows or more (train, validation, test)")
    return (estimator or ESTIMATORS[name](n_train)).fit(train)


def churn_probability(model, rows: DataFrame) -> DataFrame:
    """Rows with ``score`` = the model's probability of churn (class 1)."""
    scored = model.transform(rows)
    return scored.withColumn("score", vector_to_array(F.col("probability")).getItem(1))


def load(name: str, path: str):
    return MODEL_CLASSES[name].load(path)
