"""Ready-made reports over the invoice lines of a data folder.

Each function takes a session and the folder holding ``invoice_lines`` and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import cleaning, daily, features, retention, windows
from attrition.operators.features import ChurnFrames
from attrition.operators.windows import ChurnWindows
from attrition.session import cut_lineage
from attrition.sources.tables import read_invoice_lines


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_invoice_lines(spark, data_dir))


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_rollup(clean_lines(spark, data_dir))


def churn_frames(
    spark: SparkSession,
    data_dir: str,
    obs_months: int = 3,
    label_months: int = 3,
    threshold: float = features.DEFAULT_THRESHOLD,
) -> ChurnFrames:
    d = cut_lineage(daily_table(spark, data_dir), "daily")
    cal = windows.local_calendar(d, ChurnWindows(obs_months, label_months))
    return ChurnFrames(d, cal, threshold)


# --- cleaning and rollup -------------------------------------------------


def clean_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned invoice lines."""
    return clean_lines(spark, data_dir)


def period_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month of the cleaned lines."""
    return cleaning.period_bounds(clean_lines(spark, data_dir))


def daily_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily customer rollup."""
    return daily_table(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule."""
    return cleaning.cleaning_report(read_invoice_lines(spark, data_dir))


# --- windows ---------------------------------------------------------------


def window_calendar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """3/3-month window calendar."""
    return churn_frames(spark, data_dir).calendar


def window_assignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows per observation and label window."""
    f = churn_frames(spark, data_dir)
    return windows.window_assignment(f.daily, f.calendar)


def window_anchors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed observation and label days per window."""
    f = churn_frames(spark, data_dir)
    return windows.window_anchors(f.daily, f.calendar)


def window_population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per observation window."""
    f = churn_frames(spark, data_dir)
    return windows.window_population(f.daily, f.calendar)


def window_customers_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active customers per window."""
    f = churn_frames(spark, data_dir)
    return windows.window_customers_approx(f.daily, f.calendar)


# --- features and labels ---------------------------------------------------


def purchase_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(churn_frames(spark, data_dir), features.PURCHASE_COLUMNS)


def return_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(churn_frames(spark, data_dir), features.RETURN_COLUMNS)


def value_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(churn_frames(spark, data_dir), features.VALUE_COLUMNS)


def time_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_group(churn_frames(spark, data_dir), features.TIME_COLUMNS)


def label_window_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.label_window_spend(churn_frames(spark, data_dir))


def absent_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.absent_customers(churn_frames(spark, data_dir))


def churn_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_labels(churn_frames(spark, data_dir))


def returns_only_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.returns_only_customers(churn_frames(spark, data_dir))


def churn_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship feature table: 3-month observation, 3-month label."""
    return churn_frames(spark, data_dir).features()


def churn_features_overlap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-month observation, 5-month label: label windows overlap."""
    return churn_frames(spark, data_dir, 2, 5).features()


def churn_features_yearly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-month observation, 6-month label: yearly profiles."""
    return churn_frames(spark, data_dir, 12, 6).features()


def churn_rate_by_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = churn_frames(spark, data_dir)
    return features.churn_rate_by_window(f.calendar, f.features())


def churn_rate_by_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.churn_rate_by_threshold(churn_frames(spark, data_dir))


def customer_churn_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer churn history across the 3-month windows."""
    return features.customer_churn_history(churn_frames(spark, data_dir).features())


def customer_window_trajectory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window-over-window change per customer across the 3-month windows."""
    return features.customer_window_trajectory(churn_frames(spark, data_dir).features())


def churn_by_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per window and customer country."""
    return retention.churn_by_country(churn_frames(spark, data_dir))


def cohort_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return retention.cohort_retention(daily_table(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature statistics per window against the training windows."""
    return retention.feature_drift(churn_features_table(spark, data_dir))
