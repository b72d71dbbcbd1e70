"""Stored state for continuous and incremental runs.

Three Parquet tables under a state folder carry the state:

* the **part store** -- each delivery's lines summed per customer, day, country,
  invoice and product, partitioned by the run that merged them and by month.  Sums and
  distinct counts of a day follow from the parts of all its deliveries.
* the **deliveries** -- which run merged each delivery.  Only the parts of its latest run
  hold, so merging a delivery again (a replay after a failure, or a rerun of a nightly
  load) replaces exactly its own parts and adds nothing twice.
* the **daily table** -- a log of upserts.  A merge counts afresh only the customer-days
  that its delivery touches, over everything that arrived for them, and adds
  their new totals under its run number.  The latest run of a key holds.  A key whose
  totals become zero is stored as such, so that it disappears and can return.

A merge shuffles and writes what its delivery touches, however long the history is.
The log has at most one row for each part that was delivered.

Readers see the daily rollup through :func:`read_daily`, which takes the latest
totals of each key and drops net-zero ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators.daily import daily_groups, in_even_parts
from attrition.schema import DAILY_COLUMNS, DAILY_KEY, DAILY_MEASURES
from attrition.session import cut_lineage
from attrition.sources.tables import partition_values, path_exists

PART_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("InvoiceDate", T.DateType()),
        T.StructField("Country", T.StringType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("TotalPrice", T.DecimalType(28, 3)),
    ]
)

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in DAILY_COLUMNS[3:10]],
        *[T.StructField(c, T.DecimalType(28, 3)) for c in DAILY_COLUMNS[10:]],
        T.StructField("InvoiceDate", T.DateType()),
        T.StructField("run", T.LongType()),
    ]
)


def store_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/parts"


def daily_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/daily"


def deliveries_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/deliveries"


def latest_runs(spark: SparkSession, state_dir: str, delivery: T.StructField) -> DataFrame:
    """The run that last merged each delivery: (``delivery``, run)."""
    schema = T.StructType([delivery, T.StructField("run", T.LongType())])
    merged = spark.read.schema(schema).parquet(deliveries_path(state_dir))
    return merged.groupBy(delivery.name).agg(F.max("run").alias("run"))


def current_parts(spark: SparkSession, state_dir: str, delivery: T.StructField) -> DataFrame:
    """The stored parts of every delivery, as its latest run left them."""
    schema = T.StructType([*PART_SCHEMA.fields, delivery, T.StructField("run", T.LongType()), T.StructField("InvoiceMonth", T.DateType())])
    store = spark.read.schema(schema).parquet(store_path(state_dir))
    latest = latest_runs(spark, state_dir, delivery)
    same = store[delivery.name].eqNullSafe(latest[delivery.name]) & (store["run"] == latest["run"])
    return store.join(latest, same, "left_semi")


def line_parts(lines: DataFrame, batch_col: str) -> DataFrame:
    """Lines summed per key, invoice and product.  Positive and negative amounts stay
    apart, so the daily totals of the parts are those of the lines."""
    items = [f.name for f in PART_SCHEMA.fields[:5]]
    lines = in_even_parts(lines.dropna(subset=DAILY_KEY).select(*items, batch_col, "Quantity", "TotalPrice"), DAILY_KEY)
    signs = [F.signum("Quantity").alias("_units"), F.signum("TotalPrice").alias("_money")]
    sums = lines.groupBy(*items, batch_col, *signs).agg(
        F.sum("Quantity").alias("Quantity"), F.sum("TotalPrice").cast("decimal(28,3)").alias("TotalPrice")
    )
    return sums.drop("_units", "_money").withColumn("InvoiceMonth", F.trunc("InvoiceDate", "month"))


def merge_lines(batch: DataFrame, state_dir: str, batch_col: str, rebuild: bool = False) -> list:
    """Merge one batch of cleaned lines (with a ``batch_col`` column naming
    the delivery it belongs to) into the state; returns the days touched.

    The days touched are at most the trading days of the batch, a list
    bounded by the date span.  With ``rebuild`` the batch replaces all that
    the state held.
    """
    spark = batch.sparkSession
    delivery = T.StructField(batch_col, batch.schema[batch_col].dataType)
    parts = cut_lineage(line_parts(batch, batch_col), "parts")
    delivered = cut_lineage(parts.select(batch_col).distinct(), "delivered")
    if delivered.isEmpty() and not rebuild:
        return []
    runs = [*partition_values(spark, store_path(state_dir), "run"), *partition_values(spark, daily_path(state_dir), "run")]
    run = 1 + max(map(int, runs), default=0)
    keys = parts.select(*DAILY_KEY)
    if path_exists(spark, deliveries_path(state_dir)) and not rebuild:
        latest = latest_runs(spark, state_dir, delivery)
        again = latest.join(delivered, latest[batch_col].eqNullSafe(delivered[batch_col]), "left_semi")
        before = [r["run"] for r in again.select("run").distinct().collect()]
        if before:
            # A corrected delivery may have lost keys that it had before.
            held = current_parts(spark, state_dir, delivery).where(F.col("run").isin(before))
            keys = keys.unionByName(held.join(delivered, held[batch_col].eqNullSafe(delivered[batch_col]), "left_semi").select(*DAILY_KEY))
    # Stored, so that Spark knows how many keys there are and broadcasts them only if few.
    touched = cut_lineage(keys.distinct(), "touched")
    days = [r["InvoiceDate"] for r in touched.select("InvoiceDate").distinct().collect()]
    months = sorted({d.replace(day=1) for d in days})
    mode = "overwrite" if rebuild else "append"
    # Dealt by month, or each task would write a small file to each month's folder.
    by_month = in_even_parts(parts, ["InvoiceMonth"]).withColumn("run", F.lit(run))
    by_month.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("run", "InvoiceMonth").parquet(store_path(state_dir))
    # From here on the new parts hold.
    delivered.withColumn("run", F.lit(run).cast("long")).coalesce(1).write.mode(mode).parquet(deliveries_path(state_dir))
    store = current_parts(spark, state_dir, delivery).where(F.col("InvoiceMonth").isin(months))
    arrived = store.select(*[f.name for f in PART_SCHEMA.fields]).join(touched, DAILY_KEY, "left_semi")
    # An empty part for each key gives those that lost all their lines totals of zero.
    nothing = touched.selectExpr(*DAILY_KEY, "string(null) InvoiceNo", "string(null) StockCode", "0L Quantity", "cast(0 as decimal(28,3)) TotalPrice")
    totals = daily_groups(arrived.unionByName(nothing))
    rows = totals.withColumn("run", F.lit(run)).select(*[F.col(f.name).cast(f.dataType) for f in DAILY_SCHEMA.fields])
    rows.write.mode(mode).partitionBy("run").parquet(daily_path(state_dir))
    return days


def read_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily rollup held in the state (net-zero groups dropped)."""
    path = daily_path(state_dir)
    if not path_exists(spark, path):
        return spark.createDataFrame([], DAILY_SCHEMA).select(*DAILY_COLUMNS)
    upserts = spark.read.schema(DAILY_SCHEMA).parquet(path)
    latest = upserts.groupBy(*DAILY_KEY).agg(*[F.max_by(c, "run").alias(c) for c in DAILY_MEASURES])
    return latest.where((F.col("Items_net") != 0) & (F.col("Total_value") != 0)).select(*DAILY_COLUMNS)
