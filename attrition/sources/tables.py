"""Readers for the Parquet tables the pipeline consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.schema import LINE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``).

    Works for any Hadoop URI (``file:``, ``s3a:``, ``gs:``) because the path
    is passed to Spark untouched apart from a trailing slash.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str, with_ingested_at: bool = False) -> DataFrame:
    """Raw invoice lines.  Only the ten line columns are selected unless
    ``with_ingested_at`` is set, so the scan's ReadSchema stays minimal."""
    cols = LINE_COLUMNS + (["ingested_at"] if with_ingested_at else [])
    return read_table(spark, data_dir, "invoice_lines").select(*cols)


def read_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_scores")


def read_retail_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_export")


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for ``path`` and the path as its object, so the same calls
    work for local folders and object stores."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the first partition column of a table, from its folder names alone;
    none if the table does not exist."""
    fs, jpath = file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]
