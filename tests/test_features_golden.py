"""Hand-worked expectations for the cleaning, rollup, calendar and feature
chain on a 16-line example (3-month observation and label, threshold 0.2)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attrition.operators import cleaning, daily, features, windows
from attrition.operators.features import ChurnFrames
from attrition.operators.windows import ChurnWindows
from golden import GOLDEN_LINES, lines_frame


def build(spark, rows, o=3, c=3):
    clean = cleaning.clean_transactions(lines_frame(spark, rows))
    d = daily.daily_rollup(clean)
    cal = windows.local_calendar(d, ChurnWindows(o, c))
    return clean, d, cal, ChurnFrames(d, cal, 0.2)


def test_cleaning_and_rollup_counts(spark):
    clean, d, cal, _ = build(spark, GOLDEN_LINES)
    assert clean.count() == 14
    assert daily.daily_groups(clean).count() == 10  # the null-country line has no group
    assert d.count() == 9  # customer 5 nets to zero on its only day
    row = cleaning.period_bounds(clean).first()
    assert (row.period_start, row.period_end) == ("202001", "202006")
    ids = {r.CustomerID for r in clean.select("CustomerID").distinct().collect()}
    assert ids == {"1", "2", "3", "4", "5", "6"}


def test_daily_laws(spark):
    _, d, _, _ = build(spark, GOLDEN_LINES)
    bad = d.where(
        (F.col("Items_net") != F.col("Items_buy") + F.col("Items_return"))
        | (F.col("Total_value") != F.col("Value_buy") + F.col("Value_return"))
    )
    assert bad.count() == 0
    c1 = d.where((F.col("CustomerID") == "1") & (F.col("InvoiceDate") == dt.date(2020, 1, 1))).first()
    assert (c1.Invoices, c1.Unique_products_buy, c1.Items_buy) == (1, 2, 15)


def test_calendar_single_window(spark):
    _, _, cal, frames = build(spark, GOLDEN_LINES)
    rows = cal.collect()
    assert len(rows) == 1
    w = rows[0]
    assert (w.window_id, w.obs_ini, w.obs_end, w.churn_ini, w.churn_end) == (
        1,
        dt.date(2020, 1, 1),
        dt.date(2020, 3, 31),
        dt.date(2020, 4, 1),
        dt.date(2020, 6, 30),
    )
    a = windows.window_anchors(frames.daily, cal).first()
    assert a.obs_last == dt.date(2020, 3, 28)
    assert a.label_last == dt.date(2020, 6, 15)


EXPECTED = {
    "1": dict(total_products=41, total_products_buys=45, value_buys=100, products_unique_buys=3,
              avg_invoice_buy=50.0, invoices_buy=2, total_products_return=2, value_return=-8,
              products_unique_return=2, avg_invoice_return=-8.0, invoices_return=1, total_value_obs=92,
              total_value_std=28.534579, return_rate=0.044444, return_value_rate=-0.08, recency_days=26,
              customer_longevity=166, avg_days_between_purchases=30, month_frecuency=1, churn=0),
    "2": dict(total_products=25, total_products_buys=25, value_buys=100, products_unique_buys=1,
              avg_invoice_buy=100.0, invoices_buy=1, total_products_return=1, value_return=0,
              products_unique_return=1, avg_invoice_return=0.0, invoices_return=0, total_value_obs=100,
              total_value_std=0.0, return_rate=0.04, return_value_rate=0.0, recency_days=8,
              customer_longevity=87, avg_days_between_purchases=8, month_frecuency=3, churn=1),
    "4": dict(total_products=2, total_products_buys=3, value_buys=0, products_unique_buys=1,
              avg_invoice_buy=0.0, invoices_buy=1, total_products_return=1, value_return=-4,
              products_unique_return=1, avg_invoice_return=-4.0, invoices_return=1, total_value_obs=-4,
              total_value_std=0.0, return_rate=0.333333, return_value_rate=None, recency_days=56,
              customer_longevity=135, avg_days_between_purchases=56, month_frecuency=2, churn=1),
}


def test_feature_values(spark):
    _, _, _, frames = build(spark, GOLDEN_LINES)
    got = {r.CustomerID: r.asDict() for r in frames.features().collect()}
    assert set(got) == set(EXPECTED)
    for cid, exp in EXPECTED.items():
        for k, v in exp.items():
            actual = got[cid][k]
            if v is None:
                assert actual is None, (cid, k)
            else:
                assert float(actual) == pytest.approx(float(v), abs=1e-6), (cid, k, actual)


def test_returns_only_customer_is_dropped_but_anchors(spark):
    _, _, _, frames = build(spark, GOLDEN_LINES)
    dropped = features.returns_only_customers(frames).collect()
    assert [(r.CustomerID, r.window_id) for r in dropped] == [("3", 1)]
    labels = {r.CustomerID: r.churn for r in features.churn_labels(frames).collect()}
    assert labels["3"] == 1


def test_no_complete_window_gives_empty_with_schema(spark):
    rows = [r for r in GOLDEN_LINES if r[0] != "C1007"]
    _, _, cal, frames = build(spark, rows)
    assert cal.count() == 0
    out = frames.features()
    assert out.count() == 0
    assert len(out.columns) == 22


def test_empty_label_window_gives_null_longevity(spark):
    rows = [r for r in GOLDEN_LINES if r[0] not in ("1004", "1006")]
    _, _, _, frames = build(spark, rows)
    got = frames.features().collect()
    assert got and all(r.customer_longevity is None for r in got)
    assert all(r.churn == 1 for r in got)


def test_result_does_not_depend_on_partitioning(spark):
    base = lines_frame(spark, GOLDEN_LINES)
    shuffled = base.repartition(5, F.rand(7)).orderBy(F.rand(3))
    def run(df):
        clean = cleaning.clean_transactions(df)
        d = daily.daily_rollup(clean)
        cal = windows.local_calendar(d)
        return sorted(tuple(r) for r in ChurnFrames(d, cal).features().collect())
    assert run(base) == run(shuffled)


@pytest.mark.parametrize(
    "first, starts",
    [
        (dt.date(2020, 1, 31), [dt.date(2020, 4, 30), dt.date(2020, 7, 30), dt.date(2020, 10, 30), dt.date(2021, 1, 30)]),
        (dt.date(2019, 11, 30), [dt.date(2020, 2, 29), dt.date(2020, 5, 29), dt.date(2020, 8, 29), dt.date(2020, 11, 29)]),
    ],
)
def test_calendar_month_end_drift(spark, first, starts):
    bounds = spark.createDataFrame([(first, dt.date(2022, 12, 31))], "d0 date, d1 date")
    cal = windows.calendar_from_bounds(bounds, ChurnWindows(3, 3)).orderBy("window_id").collect()
    assert [r.obs_ini for r in cal[1:5]] == starts
    for a, b in zip(cal, cal[1:]):
        assert a.churn_ini == b.obs_ini
        assert (b.obs_ini - a.obs_end).days == 1


def test_calendar_empty_and_invalid(spark):
    bounds = spark.createDataFrame([(None, None)], "d0 date, d1 date")
    assert windows.calendar_from_bounds(bounds, ChurnWindows(3, 3)).count() == 0
    with pytest.raises(ValueError):
        ChurnWindows(0, 3)


def test_canonical_customer_id(spark):
    from attrition.functions.columns import canonical_customer_id

    df = spark.createDataFrame([(20007.0,), (17850.7,), (-3.9,), (1e20,), (float("nan"),), (None,)], "c double")
    got = [r[0] for r in df.select(canonical_customer_id(F.col("c"))).collect()]
    assert got == ["20007", "17850", "-3", "100000000000000000000", None, None]
