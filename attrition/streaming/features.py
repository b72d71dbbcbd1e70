"""Keeping a stored churn-feature table current as daily rows change.

The feature table is partitioned by ``window_id``.  After a merge, only
windows whose observation or label range contains a touched day (and
windows that became complete) are recomputed and rewritten with dynamic
partition overwrite, so a window emitted earlier is revised, never
duplicated.  When the calendar itself moves (an earlier first day arrived
late) or a revised window has no rows left, the whole table is rewritten.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators import windows
from attrition.operators.features import DEFAULT_THRESHOLD, ChurnFrames
from attrition.operators.windows import CALENDAR_COLUMNS, ChurnWindows
from attrition.schema import CHURN_FEATURE_COLUMNS, DAILY_COLUMNS
from attrition.session import cut_lineage
from attrition.sources.tables import path_exists
from attrition.streaming.state import DAILY_SCHEMA, read_daily

CALENDAR_SCHEMA = T.StructType(
    [T.StructField("window_id", T.IntegerType())] + [T.StructField(c, T.DateType()) for c in CALENDAR_COLUMNS[1:]]
)


def features_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/features"


def calendar_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/calendar"


def read_features(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    path = features_path(state_dir)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*CHURN_FEATURE_COLUMNS)


def window_features(daily: DataFrame, calendar: list[tuple], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Features of the windows in ``calendar``.  Only the days of these windows are taken
    from ``daily``, so revising a few windows costs the same however long the history is."""
    spark = daily.sparkSession
    needed = reduce(or_, [F.col("InvoiceDate").between(r[1], r[4]) for r in calendar], F.lit(False))
    rows = cut_lineage(daily.where(needed), "daily") if calendar else daily.limit(0)
    return ChurnFrames(rows, windows.literal_frame(spark, calendar, CALENDAR_SCHEMA), threshold).features()


def features_schema(spark: SparkSession) -> T.StructType:
    """Schema of the stored feature table, without reading any data."""
    daily = spark.createDataFrame([], DAILY_SCHEMA).select(*DAILY_COLUMNS)
    return window_features(daily, []).schema


def _rewrite(features: DataFrame, state_dir: str) -> None:
    features.write.mode("overwrite").partitionBy("window_id").parquet(features_path(state_dir))


def refresh_features(
    spark: SparkSession,
    state_dir: str,
    touched_days: list,
    obs_months: int = 3,
    label_months: int = 3,
    threshold: float = DEFAULT_THRESHOLD,
    rebuild: bool = False,
) -> T.StructType:
    """Recompute the windows affected by ``touched_days``, or all of them with
    ``rebuild``; returns the
    feature schema (for reading the table back)."""
    daily = read_daily(spark, state_dir)
    cal_rows = [tuple(r) for r in windows.window_calendar(daily, ChurnWindows(obs_months, label_months)).collect()]
    old = (
        {tuple(r) for r in spark.read.schema(CALENDAR_SCHEMA).parquet(calendar_path(state_dir)).collect()}
        if path_exists(spark, calendar_path(state_dir))
        else set()
    )
    new = set(cal_rows)
    moved = rebuild or bool(old - new)
    days = set(touched_days)
    affected = [r for r in cal_rows if moved or r not in old or any(r[1] <= d <= r[4] for d in days)]
    if moved or not path_exists(spark, features_path(state_dir)):
        # The calendar moved (or nothing is stored yet): rewrite every window.
        _rewrite(window_features(daily, cal_rows, threshold), state_dir)
    elif affected:
        part = cut_lineage(window_features(daily, affected, threshold), "revised")
        present = {r["window_id"] for r in part.select("window_id").distinct().collect()}
        emptied = ({r[0] for r in affected} - present) & {r[0] for r in old}
        if emptied:
            # A stored window lost all its rows: dynamic overwrite cannot
            # remove a partition, so the table is rewritten whole.
            _rewrite(window_features(daily, cal_rows, threshold), state_dir)
        else:
            (
                part.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("window_id")
                .parquet(features_path(state_dir))
            )
    spark.createDataFrame(cal_rows, CALENDAR_SCHEMA).write.mode("overwrite").parquet(calendar_path(state_dir))
    return features_schema(spark)
