"""Tukey fences per group and feature, and winsorizing to them.

The fences are computed on a long (unpivoted) view of the features, grouped
by ``(window_id, feature)``: that gives 19 x windows independent groups, so
the quantile work is spread over many tasks instead of one task per window.
Exact quartiles are found by refining an approximate answer (see
:func:`exact_quartiles`), so no task ever holds all values of a group, even
when one window holds a large share of the rows; :func:`tukey_bounds_approx`
stops after the approximate step.

The fence table has one row per window.  It is stored before it is joined to
the rows, so Spark knows its size and broadcasts it only when it is small.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.columns import clip_to
from attrition.schema import FEATURE_COLUMNS
from attrition.session import cut_lineage

TUKEY_FACTOR = 1.5
# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def long_features(df: DataFrame, cols: list[str], group_col: str = "window_id") -> DataFrame:
    """``(group, feature, value)`` with every feature value as a double."""
    wide = df.select(group_col, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(group_col, cols, "feature", "value")


def _fences(q1: F.Column, q3: F.Column, factor: float) -> list[F.Column]:
    iqr = q3 - q1
    return [
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(factor) * iqr).alias("lower"),
        (q3 + F.lit(factor) * iqr).alias("upper"),
    ]


def exact_quartiles(
    long: DataFrame,
    group_cols: list[str],
    probabilities: tuple[float, ...] = (0.25, 0.75),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group, by one
    method for groups of every size.

    1. ``percentile_approx`` (rank error at most ``n / accuracy``) gives a
       narrow band ``[lo, hi]`` around each target position ``p (n - 1)``,
       asked at ``p -/+ 3 / accuracy``.
    2. One pass counts the distinct values inside the bands and reduces each
       stretch between them to its count, smallest and largest value.  That
       leaves about ``6 n / accuracy`` rows per group and probability.
    3. Running counts over these rows give the order statistics at ``floor``
       and ``ceil`` of the position, which are interpolated.  In a small group
       one of them can lie just outside its band; it is then the smallest or
       largest value of the stretch beside it.

    ``probabilities`` must ascend.  Returns ``group_cols``, ``n`` (non-null
    values) and one column ``q<i>`` per probability; with ``n = 0`` the
    quantiles are null.
    """
    delta = 3.0 / accuracy
    asks = [min(max(ask, 0.0), 1.0) for p in probabilities for ask in (p - delta, p + delta)]
    # One row per group; stored, so that its real size decides how it is joined.
    groups = cut_lineage(
        long.groupBy(*group_cols).agg(
            F.count("value").alias("n"), F.percentile_approx("value", asks, accuracy).alias("_band")
        ),
        "quantile-bands",
    )
    v = F.col("value")
    band = [(F.col("_band")[2 * i], F.col("_band")[2 * i + 1]) for i in range(len(probabilities))]
    in_band = reduce(or_, [v.between(lo, hi) for lo, hi in band])
    stretch = reduce(add, [(v > hi).cast("int") for _, hi in band])
    rows = (
        long.where(v.isNotNull())
        .join(groups, group_cols)
        .groupBy(*group_cols, "n", stretch.alias("_stretch"), F.when(in_band, v).alias("_value"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.min(v).alias("low"), F.max(v).alias("high"))
    )
    before = Window.partitionBy(*group_cols).orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("cnt").over(before), F.lit(0)))

    def value_at(k: F.Column) -> F.Column:
        last = F.col("start") + F.col("cnt") - 1
        known = (
            F.when((k == F.col("start")) | (F.col("low") == F.col("high")), F.col("low"))
            .when(k == last, F.col("high"))
            .otherwise(F.raise_error(F.lit("a quantile lies outside its band: lower the accuracy")).cast("double"))
        )
        return F.max(F.when(k.between(F.col("start"), last), known))

    ends = []
    for i, p in enumerate(probabilities):
        position = F.lit(p) * (F.col("n") - 1)
        ends += [value_at(F.floor(position)).alias(f"_lo{i}"), value_at(F.ceil(position)).alias(f"_hi{i}")]
    picked = rows.groupBy(*group_cols).agg(*ends)
    quantiles = []
    for i, p in enumerate(probabilities):
        position = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        quantiles.append((lo + (position - F.floor(position)) * (hi - lo)).alias(f"q{i}"))
    return groups.join(picked, group_cols, "left").select(*group_cols, "n", *quantiles)


def tukey_bounds(
    df: DataFrame,
    cols: list[str] | None = None,
    group_col: str = "window_id",
    factor: float = TUKEY_FACTOR,
) -> DataFrame:
    """Exact linearly interpolated quartiles and Tukey fences per group and
    feature.  Nulls are ignored; ``n`` counts non-null values, and with
    ``n = 0`` all four values are null.  Memory per group is bounded (see
    :func:`exact_quartiles`)."""
    cols = FEATURE_COLUMNS if cols is None else cols
    q = exact_quartiles(long_features(df, cols, group_col), [group_col, "feature"])
    return q.select(F.col(group_col), "feature", "n", *_fences(F.col("q0"), F.col("q1"), factor))


def tukey_bounds_approx(
    df: DataFrame,
    cols: list[str] | None = None,
    group_col: str = "window_id",
    factor: float = TUKEY_FACTOR,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """As :func:`tukey_bounds` with quartiles from ``percentile_approx``: each
    quartile is a value of the group whose rank is within ``n / accuracy`` of
    the exact position.  Memory per group is bounded by the sketch size."""
    cols = FEATURE_COLUMNS if cols is None else cols
    q = (
        long_features(df, cols, group_col)
        .groupBy(group_col, "feature")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx(F.col("value"), [0.25, 0.75], accuracy).alias("q"),
        )
    )
    return q.select(
        F.col(group_col),
        "feature",
        "n",
        *_fences(F.col("q")[0], F.col("q")[1], factor),
    )


def winsorize_with(
    df: DataFrame,
    bounds: DataFrame,
    cols: list[str] | None = None,
    group_col: str = "window_id",
) -> DataFrame:
    """Clip each feature of ``df`` to its group's ``[lower, upper]``.

    Every row and every null is kept; the features become doubles.  Rows
    whose group has no fences (null group key) stay unclipped.  Column order
    is preserved.
    """
    cols = FEATURE_COLUMNS if cols is None else cols
    wide = bounds.groupBy(group_col).agg(
        *[F.first(F.when(F.col("feature") == c, F.col("lower")), ignorenulls=True).alias(f"{c}__lo") for c in cols],
        *[F.first(F.when(F.col("feature") == c, F.col("upper")), ignorenulls=True).alias(f"{c}__hi") for c in cols],
    )
    joined = df.join(cut_lineage(wide, "fences"), group_col, "left")
    out = []
    for name in df.columns:
        if name in cols:
            v = F.col(name).cast("double")
            lo, hi = F.col(f"{name}__lo"), F.col(f"{name}__hi")
            clipped = F.when(lo.isNull() | hi.isNull(), v).otherwise(clip_to(v, lo, hi))
            out.append(clipped.alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def winsorize(df: DataFrame, cols: list[str] | None = None, group_col: str = "window_id") -> DataFrame:
    """Clip all features to exact per-group Tukey fences."""
    return winsorize_with(df, tukey_bounds(df, cols, group_col), cols, group_col)


def winsorize_approx(df: DataFrame, cols: list[str] | None = None, group_col: str = "window_id") -> DataFrame:
    """Clip all features to approximate per-group Tukey fences."""
    return winsorize_with(df, tukey_bounds_approx(df, cols, group_col), cols, group_col)
