"""Retention views beside the churn rate: by country, by cohort of new
customers, and the drift of the features against the training windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators.features import ChurnFrames
from attrition.operators.outliers import exact_quartiles, long_features
from attrition.operators.windows import observation_rows
from attrition.schema import FEATURE_COLUMNS
from attrition.session import cut_lineage


def churn_by_country(frames: ChurnFrames) -> DataFrame:
    """Customers and churn rate per window and country.

    A customer counts for the country of its earliest observed day in the
    window, the first by code point when that day has several.  Spaces around
    a country's name are ignored.
    """
    first = F.min(F.struct("InvoiceDate", F.trim("Country").alias("country")))["country"]
    homes = observation_rows(frames.daily, frames.calendar).groupBy("window_id", "CustomerID").agg(first.alias("country"))
    labels = frames.features().select("window_id", "CustomerID", "churn")
    return (
        labels.join(homes, ["window_id", "CustomerID"])
        .groupBy("window_id", "country")
        .agg(F.count("*").alias("customers"), F.count_if(F.col("churn") == 1).alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("customers"))
    )


def cohort_retention(daily: DataFrame) -> DataFrame:
    """Per month of first purchase and month since then: how many of the
    cohort's customers bought, their share, and what they spent.

    A purchase day is a daily row with positive net units.  Months without a
    purchase are included up to the latest purchase month of all customers.
    """
    month = F.trunc("InvoiceDate", "month")
    monthly = daily.where("Items_net > 0").groupBy("CustomerID", month.alias("month")).agg(F.sum("Total_value").alias("value"))
    monthly = cut_lineage(monthly, "customer-months")
    cohorts = monthly.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    offset = F.months_between("month", "cohort_month").cast("int")
    bought = (
        monthly.join(cohorts, "CustomerID")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count("*").alias("active"), F.sum("value").alias("value"))
    )
    latest = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    offsets = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    grid = cohorts.groupBy("cohort_month").agg(F.count("*").alias("customers")).withColumn("month_offset", F.explode(offsets))
    active = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(bought, ["cohort_month", "month_offset"], "left").select(
        "cohort_month",
        "month_offset",
        "customers",
        active.alias("active"),
        (active / F.col("customers")).alias("retention"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,3)").alias("total_value"),
    )


def feature_drift(features: DataFrame) -> DataFrame:
    """Mean and quartiles of every feature per window, beside those of all
    training windows together (all but the last two).  ``drifted`` tells that
    the window's median lies outside the training quartiles."""
    stored = cut_lineage(features, "features")
    last = stored.agg(F.max("window_id")).first()[0]
    values = long_features(stored, FEATURE_COLUMNS)
    names = {"q0": "q1", "q1": "median", "q2": "q3"}

    def statistics(rows: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        quartiles = exact_quartiles(rows, keys, (0.25, 0.5, 0.75))
        means = rows.groupBy(*keys).agg(F.avg("value").alias(f"{prefix}mean"))
        renamed = [F.col(q).alias(f"{prefix}{name}") for q, name in names.items()]
        return means.join(quartiles.select(*keys, F.col("n").alias(f"{prefix}n"), *renamed), keys)

    own = statistics(values, ["window_id", "feature"], "")
    train = statistics(values.where(F.col("window_id") < F.lit(last) - 1), ["feature"], "train_")
    drifted = (F.col("median") < F.col("train_q1")) | (F.col("median") > F.col("train_q3"))
    columns = ["window_id", "feature", "n", "mean", "q1", "median", "q3", "train_mean", "train_q1", "train_median", "train_q3"]
    return own.join(train, "feature", "left").select(*columns, drifted.alias("drifted"))
