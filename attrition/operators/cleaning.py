"""Cleaning of raw invoice lines and the period they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.columns import canonical_customer_id, is_excluded_description


def has_customer(col_name: str = "CustomerID") -> F.Column:
    c = F.col(col_name)
    return c.isNotNull() & ~F.isnan(c)


def clean_transactions(
    lines: DataFrame, excluded: list[str] | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Drop walk-in lines and excluded descriptions; canonical id; day grain.

    * lines without a customer (null or NaN ``CustomerID``) are dropped;
    * lines whose ``Description`` is exactly one of the excluded texts are
      dropped, a null description is kept;
    * ``CustomerID`` becomes the text of its integer part;
    * ``InvoiceDate`` is cut to its calendar date.

    Repeated lines stay repeated and every other column is copied as is;
    ``carry`` names extra input columns to keep (such as a delivery key).
    The two filters are plain predicates, so Catalyst pushes the null test
    on ``CustomerID`` into the Parquet scan.
    """
    return lines.where(has_customer() & ~is_excluded_description(F.col("Description"), excluded)).select(
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        F.col("InvoiceDate").cast("date").alias("InvoiceDate"),
        "UnitPrice",
        canonical_customer_id(F.col("CustomerID")).alias("CustomerID"),
        "Country",
        "IsCancelled",
        "TotalPrice",
        *(carry or []),
    )


def period_bounds(clean: DataFrame) -> DataFrame:
    """One row: first and last month of the cleaned lines as ``yyyyMM``."""
    return clean.agg(
        F.date_format(F.min("InvoiceDate"), "yyyyMM").alias("period_start"),
        F.date_format(F.max("InvoiceDate"), "yyyyMM").alias("period_end"),
    )


def period_names(clean: DataFrame) -> tuple[str | None, str | None]:
    """``(start, end)`` of :func:`period_bounds` on the driver; used only to
    name written outputs (one aggregate row)."""
    row = period_bounds(clean).first()
    return row["period_start"], row["period_end"]


def cleaning_report(lines: DataFrame, excluded: list[str] | None = None) -> DataFrame:
    """How many lines or daily rows each cleaning rule removes, in order.

    Rules: ``no_customer``, ``excluded_description``, ``null_group_key``
    (null country) on lines, then ``net_zero_day`` on the daily groups.
    The line counts come from one conditional aggregate over the raw lines;
    the daily counts from one aggregate over the grouped rows.
    """
    from attrition.operators.daily import daily_groups

    desc_excluded = is_excluded_description(F.col("Description"), excluded)
    no_customer = ~has_customer()
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(no_customer).alias("no_customer"),
        F.count_if(~no_customer & desc_excluded).alias("excluded_description"),
        F.count_if(~no_customer & ~desc_excluded & F.col("Country").isNull()).alias("null_country"),
    )
    groups = daily_groups(clean_transactions(lines, excluded))
    group_counts = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if((F.col("Items_net") == 0) | (F.col("Total_value") == 0)).alias("net_zero"),
    )
    total = F.col("total")
    after_customer = total - F.col("no_customer")
    after_description = after_customer - F.col("excluded_description")
    after_country = after_description - F.col("null_country")

    def rule_row(order: int, rule: str, removed: F.Column, remaining: F.Column) -> F.Column:
        return F.struct(
            F.lit(order).alias("ord"),
            F.lit(rule).alias("rule"),
            F.lit("line").alias("unit"),
            removed.alias("removed"),
            remaining.alias("remaining"),
        )

    lc = line_counts.select(
        F.inline(
            F.array(
                rule_row(1, "no_customer", F.col("no_customer"), after_customer),
                rule_row(2, "excluded_description", F.col("excluded_description"), after_description),
                rule_row(3, "null_group_key", F.col("null_country"), after_country),
            )
        )
    )
    gc = group_counts.select(
        F.lit(4).alias("ord"),
        F.lit("net_zero_day").alias("rule"),
        F.lit("daily_row").alias("unit"),
        F.col("net_zero").alias("removed"),
        (F.col("groups") - F.col("net_zero")).alias("remaining"),
    )
    return (
        lc.unionByName(gc)
        .orderBy("ord")
        .select("rule", "unit", F.col("removed").cast("long"), F.col("remaining").cast("long"))
    )


__all__ = ["clean_transactions", "cleaning_report", "period_bounds", "period_names"]
