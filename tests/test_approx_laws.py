"""Laws for the approximate reports, checked on the small data set against
exact answers computed independently."""

import math

from pyspark.sql import functions as F

from attrition.plans import churn, prepare
from attrition.schema import FEATURE_COLUMNS


def test_approx_customers_within_five_percent(spark, small_dir):
    got = {r.window_id: r.customers for r in churn.window_customers_approx_report(spark, small_dir).collect()}
    exact = {r.window_id: r.active for r in churn.window_population_report(spark, small_dir)
             .groupBy("window_id").agg(F.count(F.lit(1)).alias("active")).collect()}
    cal = [r.window_id for r in churn.window_calendar_report(spark, small_dir).collect()]
    assert sorted(got) == sorted(cal)
    for w in cal:
        e = exact.get(w, 0)
        assert (got[w] == 0) if e == 0 else abs(got[w] - e) <= 0.05 * e


def test_approx_fences_within_rank_bound(spark, small_dir):
    rows = [r.asDict() for r in churn.churn_features_table(spark, small_dir).collect()]
    approx = prepare.tukey_bounds_approx_report(spark, small_dir).collect()
    for r in approx:
        vals = sorted(float(x[r.feature]) for x in rows if x["window_id"] == r.window_id and x[r.feature] is not None)
        n = len(vals)
        assert r.n == n
        if n == 0:
            assert r.q1 is None and r.q3 is None
            continue
        tol = max(1, math.ceil(0.001 * n))
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks, (r.window_id, r.feature, q)
            assert min(abs(i - p * (n - 1)) for i in ranks) <= tol
        assert r.lower == r.q1 - 1.5 * (r.q3 - r.q1)
        assert r.upper == r.q3 + 1.5 * (r.q3 - r.q1)


def test_approx_clipping_keeps_rows_and_bounds(spark, small_dir):
    clipped = prepare.winsorize_approx_report(spark, small_dir)
    base = churn.churn_features_table(spark, small_dir)
    assert clipped.count() == base.count()
    assert clipped.columns == base.columns
    bounds = prepare.tukey_bounds_approx_report(spark, small_dir)
    for f in FEATURE_COLUMNS[:6]:
        b = bounds.where(F.col("feature") == f).select("window_id", "lower", "upper")
        out = clipped.join(b, "window_id").where(
            F.col(f).isNotNull() & ((F.col(f) < F.col("lower")) | (F.col(f) > F.col("upper")))
        )
        assert out.count() == 0, f
