"""Per-month samples: size law, sub-multiset law and independence from
partitioning, on made-up cleaned lines with repeated rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from attrition.operators import sampling


def lines(spark):
    rows = []
    for m, k in ((1, 250), (2, 30), (3, 101)):
        for i in range(k):
            rows.append((f"{m}-{i % 60}", dt.date(2021, m, 1 + i % 28), i % 7))
    rows += rows[:40]  # repeated lines
    return spark.createDataFrame(rows, "InvoiceNo string, InvoiceDate date, Quantity int")


def test_exact_sample_laws(spark):
    df = lines(spark)
    s = sampling.stratified_sample(df, n=100, seed=42)
    per = {r.sample_month.month: r["count"] for r in s.groupBy("sample_month").count().collect()}
    sizes = {r.m: r["count"] for r in df.groupBy(F.month("InvoiceDate").alias("m")).count().collect()}
    assert per == {m: min(k, 100) for m, k in sizes.items()}
    inp = Counter(tuple(r) for r in df.collect())
    out = Counter(tuple(r)[:-1] for r in s.collect())
    assert all(out[k] <= inp[k] for k in out)


def test_sample_is_stable_across_partitioning(spark):
    df = lines(spark)
    a = sorted(tuple(r) for r in sampling.stratified_sample(df, 100, 42).collect())
    b = sorted(tuple(r) for r in sampling.stratified_sample(df.repartition(7), 100, 42).collect())
    assert a == b
    c = sorted(tuple(r) for r in sampling.stratified_sample(df, 100, 7).collect())
    assert a != c


def test_fraction_sample_bound(spark):
    df = lines(spark)
    s = sampling.stratified_sample_fraction(df, n=100, seed=42)
    per = {r.sample_month.month: r["count"] for r in s.groupBy("sample_month").count().collect()}
    sizes = {r.m: r["count"] for r in df.groupBy(F.month("InvoiceDate").alias("m")).count().collect()}
    for m, k in sizes.items():
        assert abs(per.get(m, 0) - min(k, 100)) <= 4 * 100 ** 0.5
    assert per[2] == sizes[2]  # small months are kept whole


def test_both_samples_keep_lines_without_a_date(spark):
    df = lines(spark).unionByName(spark.createDataFrame([("x", None, 1), ("y", None, 2)], "InvoiceNo string, InvoiceDate date, Quantity int"))
    for draw in (sampling.stratified_sample, sampling.stratified_sample_fraction):
        undated = draw(df, n=100).where("InvoiceDate is null").collect()
        assert sorted(tuple(r) for r in undated) == [("x", None, 1, None), ("y", None, 2, None)]
