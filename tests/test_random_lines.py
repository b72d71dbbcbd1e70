"""Differential test on random invoice lines: the Spark feature chain and the
DuckDB reference SQL agree on every generated table.

The generated lines are made up for the test; they mix the awkward cases
(null and NaN customers, near-miss exclusion texts, null countries and
invoices, returns, net-zero days, repeated lines, month-end first days)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import oracle
from attrition.plans import churn, churn_sql

SCHEMA = pa.schema(
    [
        ("InvoiceNo", pa.string()),
        ("StockCode", pa.string()),
        ("Description", pa.string()),
        ("Quantity", pa.int64()),
        ("InvoiceDate", pa.timestamp("us")),
        ("UnitPrice", pa.decimal128(18, 3)),
        ("CustomerID", pa.float64()),
        ("Country", pa.string()),
        ("IsCancelled", pa.bool_()),
        ("TotalPrice", pa.decimal128(18, 3)),
        ("ingested_at", pa.timestamp("us")),
    ]
)


def random_lines(seed: int, n: int = 400):
    rng = np.random.default_rng(seed)
    start = [dt.datetime(2020, 1, 31), dt.datetime(2019, 11, 30), dt.datetime(2020, 3, 1)][seed % 3]
    rows = []
    for _ in range(n):
        day = start + dt.timedelta(days=int(rng.integers(0, 540)), seconds=int(rng.integers(0, 86400)))
        qty = int(rng.integers(-4, 12))
        price = Decimal(int(rng.integers(0, 5000))) / 1000
        cancel = rng.random() < 0.15
        inv = rng.choice([None, f"{'C' if cancel else ''}{int(rng.integers(1, 60))}"], p=[0.03, 0.97])
        rows.append(
            (
                inv,
                str(rng.choice(["A", "B", "C", "D", "POST"])),
                rng.choice(["mug", "jar", None, "Manual", "MANUAL", "Discount", " Discount", "This is a test product."]),
                qty,
                day,
                price,
                rng.choice([1.0, 2.0, 3.0, 4.0, 20007.0, np.nan, None], p=[0.15, 0.15, 0.15, 0.1, 0.3, 0.05, 0.1]),
                rng.choice(["UK", "FR", "UK ", None], p=[0.6, 0.25, 0.1, 0.05]),
                bool(cancel),
                price * qty,
                day + dt.timedelta(hours=int(rng.integers(1, 2000))),
            )
        )
        if rng.random() < 0.05:
            rows.append(rows[-1])
        if rng.random() < 0.05:  # a reversal that nets the day to zero
            r = rows[-1]
            rows.append((r[0], r[1], r[2], -r[3], r[4], r[5], r[6], r[7], r[8], -r[9], r[10]))
    cols = list(zip(*rows))
    return pa.table([pa.array(c, type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000))
def test_random_lines_match_sql(spark, seed):
    folder = tempfile.mkdtemp(prefix="random-lines-")
    pq.write_table(random_lines(seed), os.path.join(folder, "invoice_lines.parquet"))
    con = oracle.duck(folder)
    for fn, sql in (
        (churn.daily_rollup_report, churn_sql.DAILY_ROLLUP_SQL),
        (churn.churn_features_table, churn_sql.CHURN_FEATURES_SQL),
        (churn.churn_features_overlap_table, churn_sql.CHURN_FEATURES_OVERLAP_SQL),
        (churn.churn_labels_report, churn_sql.CHURN_LABELS_SQL),
    ):
        got = oracle.rows_of_spark(fn(spark, folder))
        want = oracle.rows_of_duck(con, sql)
        assert not oracle.compare(got, want), (seed, fn.__name__)
