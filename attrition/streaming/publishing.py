"""Publishing the churn feature table every month as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators.daily import in_even_parts
from attrition.schema import FEATURE_KEY, LABEL_COLUMN
from attrition.session import fresh_dir
from attrition.sources.tables import partition_values, read_invoice_lines
from attrition.sources.versions import VersionedTable, version_changes
from attrition.streaming.features import read_features, refresh_features
from attrition.streaming.jobs import merge_nightly_batch


def publish_landed_months(lines: DataFrame, state_dir: str, table: VersionedTable) -> None:
    """Publish one version for each calendar month in which lines landed, in order.

    A version holds the features of all lines that landed before the next month and is
    labelled with that month's first day.  Each run merges its own month into the
    stored daily table and revises the windows that it touches.  Published months are
    skipped, and a run that stopped half-way is repeated.
    """
    spark = lines.sparkSession
    cutoff = F.add_months(F.trunc("ingested_at", "month"), 1)
    published = [v.label for v in table.versions()]
    waiting = lines.where(F.col("ingested_at").isNotNull()).withColumn("cutoff", cutoff).where(~F.col("cutoff").cast("string").isin(published))
    # Stored by month, or every run would read all lines to find its own.
    landed = fresh_dir(spark, "landed")
    in_even_parts(waiting, ["cutoff"]).write.partitionBy("cutoff").parquet(landed)
    for label in sorted(partition_values(spark, landed, "cutoff")):
        month = spark.read.schema(lines.schema).parquet(f"{landed}/cutoff={label}")
        schema = refresh_features(spark, state_dir, merge_nightly_batch(month, state_dir, key="month"))
        table.publish(read_features(spark, state_dir, schema), label)


def publish_feature_versions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every month's feature table, and say what late lines changed in each."""
    work = fresh_dir(spark, "published")
    table = VersionedTable(spark, f"{work}/features")
    publish_landed_months(read_invoice_lines(spark, data_dir, with_ingested_at=True), f"{work}/state", table)
    changes = version_changes(table, FEATURE_KEY, LABEL_COLUMN)
    return changes.withColumn("label", F.to_date("label")).withColumnRenamed("label", "cutoff")
