"""Why a linear model gives a row its score.

With features taken as independent, the Shapley value of a feature in a linear
model is its weight times the distance of its value from the training mean.  The
model inputs are centred on that mean, so this is weight times input.  Each row
is explained by itself, without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.schema import MONTH_COLUMN, NUMERIC_FEATURES


def linear_contributions(model: LogisticRegressionModel, scored: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """One row per row of ``scored`` and feature, largest contribution first.

    ``scored`` has ``features`` (scaled numeric inputs, then the month indicators) and
    ``score``.  ``base`` plus the contributions of a row is the log-odds of its score.
    The month indicators count as one feature.  A null input was set to the mean and
    contributes 0.  Equal contributions are ranked by feature name.
    """
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    weights = [float(w) for w in model.coefficients]
    # Adding 0.0 turns a negative zero into a plain one.
    parts = [F.lit(w) * F.element_at("features", i + 1) + F.lit(0.0) for i, w in enumerate(weights)]
    month = sum(parts[len(numeric) :], F.lit(0.0))
    shares = [
        F.struct((-value).alias("falling"), F.lit(name).alias("feature"), value.alias("contribution"))
        for name, value in zip([*numeric, MONTH_COLUMN], [*parts[: len(numeric)], month], strict=True)
    ]
    return scored.select("CustomerID", "window_id", "score", F.posexplode(F.array_sort(F.array(*shares))).alias("pos", "share")).select(
        "CustomerID",
        "window_id",
        "share.feature",
        "score",
        F.lit(float(model.intercept)).alias("base"),
        "share.contribution",
        (F.col("pos") + 1).cast("int").alias("rank"),
    )
