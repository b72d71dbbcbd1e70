"""Scalar column expressions used by the operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Descriptions that mark till entries which are not real sales: manual
# adjustments, discounts and test products.  Matched exactly (case, blanks
# and accents count).
EXCLUDED_DESCRIPTIONS = ["Manual", "Discount", "This is a test product."]

# A leading capital C on an invoice number marks a cancellation invoice.
CANCEL_PREFIX = "C"


def canonical_customer_id(col: Column) -> Column:
    """Customer number as canonical text: ``20007.0`` becomes ``'20007'``.

    The integer part is taken (truncation toward zero) so that the float
    representation the export writes maps to the plain number.  NaN is
    treated as missing.  Values beyond the 64-bit range (where a cast would
    fail the job under ANSI mode) are whole numbers as doubles, so they are
    printed exactly with a ``%.0f`` format instead.
    """
    in_range = F.abs(col) < F.lit(9.0e18)
    return (
        F.when(col.isNull() | F.isnan(col), F.lit(None).cast("string"))
        .when(in_range, col.cast("long").cast("string"))
        .otherwise(F.format_string("%.0f", col))
    )


def is_excluded_description(col: Column, excluded: list[str] | None = None) -> Column:
    """True when the description is exactly one of the excluded texts.

    A null description is *not* excluded (the predicate is false, not null),
    so ``filter(~is_excluded_description(...))`` keeps null descriptions.
    """
    values = EXCLUDED_DESCRIPTIONS if excluded is None else excluded
    return F.coalesce(col.isin(values), F.lit(False))


def starts_with_cancel_prefix(col: Column, prefix: str = CANCEL_PREFIX) -> Column:
    """True for cancellation invoice numbers; null for a null invoice."""
    return col.startswith(prefix)


def ratio_or(numerator: Column, denominator: Column, default: Column | float | None) -> Column:
    """``numerator / denominator`` as double, or ``default`` when the
    denominator is not positive.  Never divides by zero (ANSI-safe)."""
    fallback = default if isinstance(default, Column) else F.lit(default).cast("double")
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(fallback)


def clip_to(value: Column, lower: Column, upper: Column) -> Column:
    """Clip ``value`` to ``[lower, upper]``, keeping nulls as nulls.

    ``least``/``greatest`` would turn a null value into a bound, so an
    explicit ``when`` chain is used.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when(value < lower, lower)
        .when(value > upper, upper)
        .otherwise(value)
        .cast("double")
    )


def decimal_literal(value: float | str | Decimal) -> Column:
    """An exact decimal literal (``0.2`` stays 0.2, not its binary float)."""
    dec = Decimal(str(value))
    sign, digits, exponent = dec.as_tuple()
    scale = max(0, -int(exponent))
    precision = max(len(digits), scale + 1)
    return F.lit(dec).cast(f"decimal({min(precision, 38)},{scale})")
