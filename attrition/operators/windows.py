"""Observation / label window calendar and the range joins onto it.

Window ``k`` observes ``[obs_ini, obs_end]`` and labels on
``[churn_ini, churn_end]``.  Window 1 starts on the first day of the daily
table; each later start adds ``o`` months to the previous start (so a
clamped month end stays clamped: Jan 31, Apr 30, Jul 30).  A window exists
while its label window ends on or before the last day of the data.

The calendar has one row per window, so its size is bounded by the date span
of the data divided by ``o`` months -- never by the number of lines.  The
range joins are therefore written as equi-joins on the day against the
calendar expanded to days (at most ``span_days * ceil(c / o)`` rows, i.e. a
few thousand for a multi-year history), which is broadcast; the daily table
itself is never shuffled for them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CALENDAR_COLUMNS = ["window_id", "obs_ini", "obs_end", "churn_ini", "churn_end"]


@dataclass(frozen=True)
class ChurnWindows:
    """Window lengths in months; both must be at least 1."""

    obs_months: int = 3
    label_months: int = 3

    def __post_init__(self) -> None:
        if int(self.obs_months) <= 0 or int(self.label_months) <= 0:
            raise ValueError("observation and label windows must be positive numbers of months")


def calendar_from_bounds(bounds: DataFrame, windows: ChurnWindows) -> DataFrame:
    """Calendar from a one-row frame with the first (``d0``) and last
    (``d1``) day.  Empty when the bounds are null.

    The starts are produced by an ``aggregate`` fold of ``add_months`` over a
    sequence, so each start is computed from the previous one exactly as the
    calendar rules require.  The sequence length is an upper bound on the
    number of windows and is always at least 1.
    """
    o, c = int(windows.obs_months), int(windows.label_months)
    n = (F.floor(F.months_between(F.col("d1"), F.col("d0")) / F.lit(o)) + F.lit(1)).cast("int")
    starts = F.aggregate(
        F.sequence(F.lit(1), n),
        F.array(F.col("d0")),
        lambda acc, _x: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), o))),
    )
    cal = (
        bounds.where(F.col("d0").isNotNull() & F.col("d1").isNotNull())
        .select(F.col("d1"), F.posexplode(starts).alias("pos", "obs_ini"))
        .select(
            (F.col("pos") + 1).cast("int").alias("window_id"),
            "obs_ini",
            F.add_months(F.col("obs_ini"), o).alias("churn_ini"),
            "d1",
        )
        .select(
            "window_id",
            "obs_ini",
            F.date_sub(F.col("churn_ini"), 1).alias("obs_end"),
            "churn_ini",
            F.date_sub(F.add_months(F.col("churn_ini"), c), 1).alias("churn_end"),
            "d1",
        )
    )
    # churn_end grows with window_id, so keeping the windows that end in time
    # is the same as stopping at the first that does not.
    return cal.where(F.col("churn_end") <= F.col("d1")).select(*CALENDAR_COLUMNS)


def next_window(last: DataFrame, windows: ChurnWindows) -> DataFrame:
    """The window after the one in ``last``, by the calendar's own rule, whether or not
    its label months are over."""
    o, c = int(windows.obs_months), int(windows.label_months)
    start = F.add_months("obs_ini", o)
    label_start = F.add_months(start, o)
    return last.select(
        (F.col("window_id") + 1).alias("window_id"),
        start.alias("obs_ini"),
        F.date_sub(label_start, 1).alias("obs_end"),
        label_start.alias("churn_ini"),
        F.date_sub(F.add_months(label_start, c), 1).alias("churn_end"),
    )


def day_bounds(daily: DataFrame) -> DataFrame:
    return daily.agg(F.min("InvoiceDate").alias("d0"), F.max("InvoiceDate").alias("d1"))


def window_calendar(daily: DataFrame, windows: ChurnWindows = ChurnWindows()) -> DataFrame:
    """Observation and label windows over the daily table (see module doc)."""
    return calendar_from_bounds(day_bounds(daily), windows)


def literal_frame(spark, rows: list, schema: T.StructType) -> DataFrame:
    """A small table held as literals in the plan (a local relation), so the
    optimizer knows its exact size and broadcasts it."""
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, schema.fields)]) for r in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def local_calendar(daily: DataFrame, windows: ChurnWindows = ChurnWindows()) -> DataFrame:
    """The calendar computed once and held as a small literal relation.

    The calendar has one row per window (bounded by the date span, not the
    data volume), so it is collected and re-created from its rows: every
    later join then broadcasts a literal table instead of re-running the
    aggregate over the daily table in each plan branch.
    """
    cal = window_calendar(daily, windows)
    return literal_frame(daily.sparkSession, [tuple(r) for r in cal.collect()], cal.schema)


def observation_days(calendar: DataFrame) -> DataFrame:
    """``(InvoiceDate, window_id)`` for every observed day; windows tile, so
    each day belongs to at most one window."""
    return calendar.select(
        "window_id", F.explode(F.sequence("obs_ini", "obs_end")).alias("InvoiceDate")
    )


def label_days(calendar: DataFrame) -> DataFrame:
    """``(InvoiceDate, window_id)`` for every label day; with ``c > o`` a day
    falls in several label windows."""
    return calendar.select(
        "window_id", F.explode(F.sequence("churn_ini", "churn_end")).alias("InvoiceDate")
    )


def observation_rows(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily rows inside an observation window, tagged with ``window_id``."""
    return daily.join(F.broadcast(observation_days(calendar)), "InvoiceDate")


def label_rows(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily rows with positive net units inside a label window."""
    return daily.where(F.col("Items_net") > 0).join(F.broadcast(label_days(calendar)), "InvoiceDate")


def window_assignment(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Both range joins as one table with a ``role`` column."""
    key = ["window_id", "CustomerID", "InvoiceDate", "Country"]
    obs = observation_rows(daily, calendar).select(F.lit("observation").alias("role"), *key)
    lab = label_rows(daily, calendar).select(F.lit("label").alias("role"), *key)
    return obs.unionByName(lab).select(
        F.col("window_id").cast("int"), "role", "CustomerID", "InvoiceDate", "Country"
    )


def window_anchors(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per calendar window: the latest observation day over all
    customers (``obs_last``) and the latest label day, a day with positive
    net units (``label_last``); null when the window has no such rows.

    Computed from a per-day summary of the daily table (one row per trading
    day, so bounded by the date span), which keeps the anchors off the
    customer-level aggregates and out of any window function over all rows
    of a window.
    """
    days = daily.groupBy("InvoiceDate").agg(F.max(F.col("Items_net") > 0).alias("has_purchase"))
    obs_last = (
        days.join(F.broadcast(observation_days(calendar)), "InvoiceDate")
        .groupBy("window_id")
        .agg(F.max("InvoiceDate").alias("obs_last"))
    )
    label_last = (
        days.where("has_purchase")
        .join(F.broadcast(label_days(calendar)), "InvoiceDate")
        .groupBy("window_id")
        .agg(F.max("InvoiceDate").alias("label_last"))
    )
    return (
        calendar.select("window_id")
        .join(obs_last, "window_id", "left")
        .join(label_last, "window_id", "left")
        .select(F.col("window_id").cast("int"), "obs_last", "label_last")
    )


def window_population(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Customers with at least one observation row per window, with their
    number of daily rows and of distinct active days."""
    return (
        observation_rows(daily, calendar)
        .groupBy("window_id", "CustomerID")
        .agg(
            F.count(F.lit(1)).alias("daily_rows"),
            F.count_distinct("InvoiceDate").alias("active_days"),
        )
        .select(F.col("window_id").cast("int"), "CustomerID", "daily_rows", "active_days")
    )


def window_customers_approx(daily: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per calendar window (HyperLogLog++),
    0 for windows without observation rows."""
    counts = observation_rows(daily, calendar).groupBy("window_id").agg(
        F.approx_count_distinct("CustomerID", rsd).alias("customers")
    )
    return (
        calendar.select("window_id")
        .join(counts, "window_id", "left")
        .select(
            F.col("window_id").cast("int"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        )
    )
