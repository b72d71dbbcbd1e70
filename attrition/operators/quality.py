"""Data-contract checks for each ETL stage.

Each stage is checked for its declared columns and types (from the schema,
no data read) and for row-level rules (one conditional aggregate per stage).
The result is a small table of ``(stage, rule, violations, passed)``;
:func:`assert_contracts` turns any violation into an error so a scheduled
run stops instead of publishing bad data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.schema import CHURN_FEATURE_COLUMNS, CLEAN_LINE_SCHEMA, DAILY_COLUMNS, NULLABLE_FEATURES

DAILY_TYPES = {
    "CustomerID": T.StringType(),
    "InvoiceDate": T.DateType(),
    "Country": T.StringType(),
    **{c: T.LongType() for c in DAILY_COLUMNS[3:10]},
    **{c: T.DecimalType(28, 3) for c in DAILY_COLUMNS[10:]},
}

FEATURE_TYPES = {c: T.StringType() if c == "CustomerID" else T.NumericType() for c in CHURN_FEATURE_COLUMNS}

REPORT_SCHEMA = "stage string, rule string, violations bigint, passed boolean"


def missing_columns(df: DataFrame, expected: dict[str, T.DataType] | list[str]) -> int:
    """Expected columns absent from ``df`` or present with another type;
    ``NumericType`` stands for any numeric type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    if isinstance(expected, dict):
        fits = lambda found, dtype: isinstance(found, T.NumericType) if dtype == T.NumericType() else found == dtype
        return sum(1 for name, dtype in expected.items() if not fits(actual.get(name), dtype))
    return sum(1 for name in expected if name not in actual)


def _column(df: DataFrame, name: str) -> F.Column:
    """The column as a number, or nulls where the stage lacks it: that is told
    by ``missing_columns`` and must not stop the other rules."""
    return F.expr(f"try_cast({name} as double)") if name in df.columns else F.lit(None).cast("double")


def _rule_rows(stage: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(stage).alias("stage"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
            for r in rules
        ]
    )
    return counts.select(F.inline(rows))


def contract_check(
    spark: SparkSession, lines: DataFrame, daily: DataFrame, features: DataFrame, clipped: DataFrame
) -> DataFrame:
    """Violations per stage and rule (see module doc)."""
    schema_rows = [
        ("lines", "missing_columns", missing_columns(lines, {f.name: f.dataType for f in CLEAN_LINE_SCHEMA.fields})),
        ("daily", "missing_columns", missing_columns(daily, DAILY_TYPES)),
        ("features", "missing_columns", missing_columns(features, FEATURE_TYPES)),
    ]
    parts = [spark.createDataFrame(schema_rows, "stage string, rule string, violations bigint")]
    parts.append(
        _rule_rows(
            "lines",
            lines.limit(1).agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("empty")),
            ["empty"],
        )
    )
    parts.append(
        _rule_rows(
            "daily",
            daily.agg(
                F.count_if(_column(daily, "Items_net") == 0).alias("zero_items_net"),
                F.count_if(_column(daily, "Total_value") == 0).alias("zero_total_value"),
            ),
            ["zero_items_net", "zero_total_value"],
        )
    )
    strict = [c for c in CHURN_FEATURE_COLUMNS if c not in NULLABLE_FEATURES and c in features.columns]
    any_null = F.lit(False)
    for c in strict:
        any_null = any_null | F.col(c).isNull()
    parts.append(
        _rule_rows(
            "features",
            features.agg(
                F.count_if(_column(features, "window_id") < 1).alias("window_id_below_1"),
                F.count_if(~F.coalesce(_column(features, "churn").isin(0, 1), F.lit(False))).alias("churn_not_binary"),
                F.count_if(any_null).alias("unexpected_nulls"),
            ),
            ["window_id_below_1", "churn_not_binary", "unexpected_nulls"],
        )
    )
    # Row counts of the two stages as +n and -n, summed: no join needed.
    signed = features.agg(F.count(F.lit(1)).alias("n")).unionByName(
        clipped.agg((-F.count(F.lit(1))).alias("n"))
    )
    parts.append(
        _rule_rows("clipped", signed.agg(F.abs(F.sum("n")).alias("row_count_changed")), ["row_count_changed"])
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def assert_contracts(report: DataFrame) -> None:
    """Raise when any rule of the report has violations."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r['stage']}.{r['rule']}={r['violations']}" for r in failed)
        raise ValueError(f"data contract violations: {names}")
