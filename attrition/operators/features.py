"""The 19 customer-window behaviour features and the churn label.

All features are aggregates of a customer's *daily* rows in one observation
window (a day bought from two countries gives two rows).  Several keep the
project's historical definitions, which differ from what their names
suggest:

* ``products_unique_buys``, ``total_products_return`` and
  ``products_unique_return`` count *distinct daily values* of the daily
  product and return counts (0 included), not distinct products;
* ``return_rate`` is ``total_products_return / total_products_buys``;
* ``customer_longevity`` is measured up to the last *label* day of the
  window over all customers.

The plan is one grouped aggregate over ``(window_id, CustomerID)``, one over
label rows on the same key (joined without a further shuffle because both
sides are hash-partitioned on that key), and a per-window anchor table of at
most one row per calendar window, which is broadcast.  A customer-window has
at most (days in the window x countries) daily rows, so the per-group
``collect_set`` used for the distinct counts is bounded whatever the data
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.columns import decimal_literal, ratio_or
from attrition.operators.windows import label_rows, observation_rows, window_anchors
from attrition.schema import CHURN_FEATURE_COLUMNS

DEFAULT_THRESHOLD = 0.2

WINDOW_KEY = ["window_id", "CustomerID"]


def _distinct_count(col: str) -> F.Column:
    return F.size(F.collect_set(col)).cast("long")


def customer_window_totals(obs_rows: DataFrame) -> DataFrame:
    """Per (window, customer) totals of the observation daily rows, before
    returns-only customers are removed."""
    return obs_rows.groupBy(*WINDOW_KEY).agg(
        F.sum("Items_net").alias("total_products"),
        F.sum("Items_buy").alias("total_products_buys"),
        F.sum("Value_buy").alias("value_buys"),
        _distinct_count("Unique_products_buy").alias("products_unique_buys"),
        F.sum("Invoices").alias("invoices_buy"),
        _distinct_count("Items_return").alias("total_products_return"),
        F.sum("Value_return").alias("value_return"),
        _distinct_count("Unique_products_return").alias("products_unique_return"),
        F.sum("Invoices_canceled").alias("invoices_return"),
        F.sum("Total_value").alias("total_value_obs"),
        F.stddev_pop("Total_value").alias("total_value_std"),
        F.min("InvoiceDate").alias("first_day"),
        F.max("InvoiceDate").alias("last_day"),
        _distinct_count("InvoiceDate").alias("active_days"),
        F.count(F.lit(1)).alias("daily_rows"),
        F.mode(F.month("InvoiceDate"), deterministic=True).alias("month_frecuency"),
    )


def label_window_totals(lab_rows: DataFrame) -> DataFrame:
    """Per (window, customer) net spend over label rows (days with positive
    net units), the number of such rows and the last such day."""
    return lab_rows.groupBy(*WINDOW_KEY).agg(
        F.sum("Total_value").alias("value_churn"),
        F.count(F.lit(1)).alias("label_days"),
        F.max("InvoiceDate").alias("last_label_day"),
    )


class ChurnFrames:
    """The intermediate tables of the feature build, defined once so every
    report uses the same plan pieces.

    ``threshold`` is applied as an exact decimal.
    """

    def __init__(self, daily: DataFrame, calendar: DataFrame, threshold: float = DEFAULT_THRESHOLD):
        self.daily = daily
        self.calendar = calendar
        self.threshold = threshold
        self.obs_rows = observation_rows(daily, calendar)
        self.label_rows = label_rows(daily, calendar)
        self.totals = customer_window_totals(self.obs_rows)
        self.label = label_window_totals(self.label_rows)
        self.anchors = window_anchors(daily, calendar)

    def labelled(self) -> DataFrame:
        """Totals joined to the anchors and to the label spend, with every
        derived feature and the churn label, before the returns-only filter."""
        t = decimal_literal(self.threshold)
        joined = self.totals.join(self.label, WINDOW_KEY, "left").join(
            F.broadcast(self.anchors), "window_id", "left"
        )
        recency = F.datediff("obs_last", "last_day")
        return joined.select(
            "CustomerID",
            F.col("window_id").cast("int").alias("window_id"),
            "total_products",
            "total_products_buys",
            "value_buys",
            "products_unique_buys",
            ratio_or(F.col("value_buys"), F.col("invoices_buy"), 0.0).alias("avg_invoice_buy"),
            "invoices_buy",
            "total_products_return",
            "value_return",
            "products_unique_return",
            ratio_or(F.col("value_return"), F.col("invoices_return"), 0.0).alias("avg_invoice_return"),
            "invoices_return",
            "total_value_obs",
            "total_value_std",
            ratio_or(F.col("total_products_return"), F.col("total_products_buys"), None).alias("return_rate"),
            ratio_or(F.col("value_return"), F.col("value_buys"), None).alias("return_value_rate"),
            recency.alias("recency_days"),
            F.datediff("label_last", "first_day").alias("customer_longevity"),
            F.when(
                F.col("active_days") > 1,
                F.floor(F.datediff("last_day", "first_day") / (F.col("active_days") - 1)).cast("int"),
            )
            .otherwise(recency)
            .alias("avg_days_between_purchases"),
            F.col("month_frecuency").cast("int").alias("month_frecuency"),
            F.when(F.col("value_churn").isNull(), F.lit(1))
            .when(F.col("value_churn") <= t * F.col("total_value_obs"), F.lit(1))
            .otherwise(F.lit(0))
            .alias("churn"),
            "value_churn",
            "label_days",
            "daily_rows",
            "active_days",
        )

    def features(self) -> DataFrame:
        """The 22-column feature table: customers that bought something."""
        return self.labelled().where(F.col("total_products_buys") > 0).select(*CHURN_FEATURE_COLUMNS)


def churn_features(daily: DataFrame, calendar: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """19 features and the churn label per (customer, window); see module doc."""
    return ChurnFrames(daily, calendar, threshold).features()


PURCHASE_COLUMNS = [
    "CustomerID",
    "window_id",
    "total_products",
    "total_products_buys",
    "value_buys",
    "products_unique_buys",
    "avg_invoice_buy",
    "invoices_buy",
]
RETURN_COLUMNS = [
    "CustomerID",
    "window_id",
    "total_products_return",
    "value_return",
    "products_unique_return",
    "avg_invoice_return",
    "invoices_return",
    "return_rate",
    "return_value_rate",
]
VALUE_COLUMNS = ["CustomerID", "window_id", "total_value_obs", "total_value_std"]
TIME_COLUMNS = [
    "CustomerID",
    "window_id",
    "recency_days",
    "customer_longevity",
    "avg_days_between_purchases",
    "month_frecuency",
]


def feature_group(frames: ChurnFrames, columns: list[str]) -> DataFrame:
    return frames.features().select(*columns)


def label_window_spend(frames: ChurnFrames) -> DataFrame:
    """Net spend per customer in each label window (positive-unit days only),
    whether or not the customer was seen in the observation window."""
    return frames.label.select(
        F.col("window_id").cast("int"), "CustomerID", "value_churn", "label_days"
    )


def churn_labels(frames: ChurnFrames) -> DataFrame:
    """Label for every active customer-window, returns-only customers included."""
    return frames.labelled().select(
        "window_id", "CustomerID", "total_value_obs", "value_churn", "churn"
    )


def absent_customers(frames: ChurnFrames) -> DataFrame:
    """Customers seen in an observation window with no label row in it."""
    return frames.totals.select(*WINDOW_KEY).join(frames.label.select(*WINDOW_KEY), WINDOW_KEY, "left_anti").select(
        F.col("window_id").cast("int"), "CustomerID"
    )


def returns_only_customers(frames: ChurnFrames) -> DataFrame:
    """Customer-windows left out of the features: nothing bought."""
    return frames.totals.where(F.col("total_products_buys") == 0).select(
        F.col("window_id").cast("int"), "CustomerID", "value_return", "total_value_obs"
    )


def churn_rate_by_window(calendar: DataFrame, features: DataFrame) -> DataFrame:
    """Customers, churned customers and churn rate per calendar window."""
    per_window = features.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("churn").cast("long").alias("churned")
    )
    return (
        calendar.join(per_window, "window_id", "left")
        .select(
            F.col("window_id").cast("int"),
            "obs_ini",
            "churn_end",
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
            F.coalesce("churned", F.lit(0)).cast("long").alias("churned"),
        )
        .withColumn(
            "churn_rate",
            F.when(F.col("customers") > 0, F.col("churned") / F.col("customers")),
        )
    )


def churn_rate_by_threshold(frames: ChurnFrames, thresholds: list[float] | None = None) -> DataFrame:
    """Churn rate per window under several spend thresholds.

    One pass over the labelled feature rows computes a conditional count per
    threshold; the per-threshold columns are then unpivoted.
    """
    thresholds = [0.0, 0.2, 0.5, 1.0] if thresholds is None else thresholds
    rows = frames.labelled().where(F.col("total_products_buys") > 0)
    aggs = [F.count(F.lit(1)).alias("customers")]
    for i, t in enumerate(thresholds):
        churned = F.col("value_churn").isNull() | (F.col("value_churn") <= decimal_literal(t) * F.col("total_value_obs"))
        aggs.append(F.count_if(churned).alias(f"c{i}"))
    per_window = rows.groupBy("window_id").agg(*aggs)
    stacked = per_window.select(
        "window_id",
        "customers",
        F.explode(
            F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"c{i}").alias("churned")) for i, t in enumerate(thresholds)])
        ).alias("t"),
    )
    return stacked.select(
        F.col("window_id").cast("int"),
        F.col("t.threshold").alias("threshold"),
        F.col("customers").cast("long"),
        F.col("t.churned").cast("long").alias("churned"),
        (F.col("t.churned") / F.col("customers")).alias("churn_rate"),
    )


def customer_churn_history(features: DataFrame) -> DataFrame:
    """One row per customer across all windows of the feature table: how
    many windows they were active (and bought), in how many they churned,
    their first and last window, their net observed spend, churn rate and
    the label of their latest window.  A customer has at most one row per
    window, so each group is bounded by the number of windows."""
    return features.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("churn").cast("long").alias("windows_churned"),
        F.min("window_id").alias("first_window"),
        F.max("window_id").alias("last_window"),
        F.sum("total_value_obs").alias("total_value_obs"),
        (F.sum("churn") / F.count(F.lit(1))).alias("churn_rate"),
        F.max_by("churn", "window_id").alias("last_churn"),
    )


def customer_window_trajectory(features: DataFrame) -> DataFrame:
    """Each feature row with the same customer's previous active window:
    its id, label and net spend, the change in net spend, whether the two
    windows are consecutive, and the row's position in the customer's
    history.  The window function partitions by customer and each customer
    has at most one row per window, so every partition is bounded by the
    number of windows."""
    w = Window.partitionBy("CustomerID").orderBy("window_id")
    prev_value = F.lag("total_value_obs").over(w)
    prev_window = F.lag("window_id").over(w)
    return features.select(
        "CustomerID",
        "window_id",
        F.row_number().over(w).cast("int").alias("window_seq"),
        "churn",
        "total_value_obs",
        prev_window.alias("prev_window_id"),
        F.lag("churn").over(w).alias("prev_churn"),
        prev_value.alias("prev_total_value_obs"),
        (F.col("total_value_obs") - prev_value).alias("value_change"),
        F.coalesce(prev_window == F.col("window_id") - 1, F.lit(False)).alias("consecutive"),
    )
