"""Daily rollup: one row per customer, day and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.schema import DAILY_COLUMNS, DAILY_KEY


def _signed_sum(col: str, cond: str | None) -> F.Column:
    c = F.col(col)
    if cond is None:
        return F.sum(c)
    test = c > 0 if cond == "pos" else c < 0
    return F.sum(F.when(test, c).otherwise(F.lit(0)))


def in_even_parts(lines: DataFrame, key: list[str]) -> DataFrame:
    """The same lines, dealt by ``key`` into partitions of Spark's advisory size, which
    splits those that are larger.

    A well-packed file gives one task many millions of lines.  Grouped where
    they are read, nearly each of them would take its place in that task's memory.
    """
    return lines.hint("rebalance", *key)


def daily_groups(clean: DataFrame, key: list[str] | None = None) -> DataFrame:
    """All daily groups with their totals, before the net-zero filter.

    Lines with a null group key (country or date) are dropped first, since a
    group needs a complete key.  Distinct counts use ``FILTER`` clauses so
    that the two invoice counts share one distinct group and the two product
    counts another: Spark expands each line only three times and
    pre-aggregates on ``(key, value)`` before the shuffle, which also spreads
    a very busy customer-day over many tasks.
    """
    key = DAILY_KEY if key is None else key
    measured = ["InvoiceNo", "StockCode", "Quantity", "TotalPrice"]
    rows = in_even_parts(clean.dropna(subset=key).select(*key, *measured), key)
    return rows.groupBy(*key).agg(
        F.expr("count(DISTINCT InvoiceNo) FILTER (WHERE NOT startswith(InvoiceNo, 'C'))").alias("Invoices"),
        F.expr("count(DISTINCT InvoiceNo) FILTER (WHERE startswith(InvoiceNo, 'C'))").alias("Invoices_canceled"),
        F.expr("count(DISTINCT StockCode) FILTER (WHERE Quantity > 0)").alias("Unique_products_buy"),
        F.expr("count(DISTINCT StockCode) FILTER (WHERE Quantity < 0)").alias("Unique_products_return"),
        _signed_sum("Quantity", "pos").alias("Items_buy"),
        _signed_sum("Quantity", "neg").alias("Items_return"),
        _signed_sum("Quantity", None).alias("Items_net"),
        _signed_sum("TotalPrice", "pos").alias("Value_buy"),
        _signed_sum("TotalPrice", "neg").alias("Value_return"),
        _signed_sum("TotalPrice", None).alias("Total_value"),
    )


def daily_rollup(clean: DataFrame) -> DataFrame:
    """Roll cleaned lines up to ``(CustomerID, InvoiceDate, Country)``.

    Measures: distinct sale and cancellation invoices (by the ``C`` prefix),
    distinct products bought and returned (by quantity sign), and the
    positive, negative and net sums of units and money.  Money stays in exact
    decimals, so the net-zero test is exact.  Days whose net units or net
    amount is zero are dropped.
    """
    return daily_groups(clean).where((F.col("Items_net") != 0) & (F.col("Total_value") != 0)).select(
        *DAILY_COLUMNS
    )
