"""Column expressions reused across operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from attrition.functions.columns import (
    EXCLUDED_DESCRIPTIONS,
    canonical_customer_id,
    clip_to,
    decimal_literal,
    is_excluded_description,
    ratio_or,
    starts_with_cancel_prefix,
)

__all__ = [
    "EXCLUDED_DESCRIPTIONS",
    "canonical_customer_id",
    "clip_to",
    "decimal_literal",
    "is_excluded_description",
    "ratio_or",
    "starts_with_cancel_prefix",
]
