"""The ETL job: raw invoice lines to clipped churn features on storage.

``run_etl`` chains cleaning, the daily rollup, the window calendar, the
feature build and Tukey clipping, and writes the result as a period-named
Parquet data set.  The daily table and the feature table are each read by
several later stages, so they are written once as Parquet in the shared work
folder and read back (a lineage cut); every other step is a lazy
transformation that Catalyst plans end to end.  Only the period names, the calendar (one row per
window) and, with encoding, the month vocabulary reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import cleaning, daily, features, outliers, prepare, quality, windows
from attrition.operators.features import ChurnFrames
from attrition.operators.windows import ChurnWindows
from attrition.session import cut_lineage, fresh_dir
from attrition.sources import csv_export, shop_exports, sinks
from attrition.sources.tables import read_invoice_lines, read_retail_export, read_table
from attrition.schema import FEATURE_COLUMNS


@dataclass(frozen=True)
class EtlResult:
    data_path: str
    encoder_path: str | None
    period_start: str | None
    period_end: str | None


def feature_stages(
    clean: DataFrame,
    obs_months: int = 3,
    label_months: int = 3,
    threshold: float = features.DEFAULT_THRESHOLD,
    clip_columns: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned lines -> (daily rollup, churn features, winsorized features)."""
    d = cut_lineage(daily.daily_rollup(clean), "daily")
    cal = windows.local_calendar(d, ChurnWindows(obs_months, label_months))
    feats = cut_lineage(ChurnFrames(d, cal, threshold).features(), "features")
    clipped = outliers.winsorize(feats, FEATURE_COLUMNS if clip_columns is None else clip_columns)
    return d, feats, clipped


def run_etl(
    lines: DataFrame,
    out_dir: str,
    obs_months: int = 3,
    label_months: int = 3,
    threshold: float = features.DEFAULT_THRESHOLD,
    encode: bool = False,
    already_clean: bool = False,
    enforce_contracts: bool = False,
) -> EtlResult:
    """Run the ETL and write ``<out_dir>/data_<start>_<end>.parquet``.

    ``lines`` are raw invoice lines, or, with ``already_clean``, a frame
    with the cleaned-line columns supplied by the caller (no cleaning is
    applied again).  With ``encode`` the month feature is one-hot encoded and
    the fitted vocabulary is written beside the data as
    ``encoder_data_<start>_<end>``.  With ``enforce_contracts`` every stage
    is checked against its data contract first and nothing is written when
    a rule is violated.
    """
    spark = lines.sparkSession
    clean = lines if already_clean else cleaning.clean_transactions(lines)
    start, end = cleaning.period_names(clean)
    d, feats, clipped = feature_stages(clean, obs_months, label_months, threshold)
    if enforce_contracts:
        quality.assert_contracts(quality.contract_check(spark, clean, d, feats, clipped))
    path = sinks.data_path(out_dir, start, end)
    vocab_path = None
    if encode:
        clipped = cut_lineage(clipped, "clipped")
        vocab = prepare.fit_one_hot(clipped)
        vocab_path = sinks.encoder_path(out_dir, start, end)
        sinks.write_parquet(vocab.to_frame(spark), vocab_path)
        sinks.write_parquet(prepare.apply_one_hot(clipped, vocab), path)
    else:
        sinks.write_parquet(clipped, path)
    return EtlResult(path, vocab_path, start, end)


def ingest_exports(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse export lines ``(file_name, line_no, line)`` into typed invoice
    lines, and write the rejected ones with their text and reason to
    ``quarantine_path``.  The classified lines are stored, so each is parsed
    once."""
    classified = cut_lineage(csv_export.parse_export_lines(lines), "exports")
    sinks.write_parquet(csv_export.quarantined_lines(classified), quarantine_path)
    return csv_export.parsed_lines(classified)


def run_etl_from_exports(lines: DataFrame, out_dir: str, **etl_options) -> EtlResult:
    """The ETL over export lines; rejected lines go to
    ``<out_dir>/quarantine.parquet``.  ``etl_options`` are those of
    :func:`run_etl`."""
    parsed = ingest_exports(lines, f"{out_dir.rstrip('/')}/quarantine.parquet")
    return run_etl(parsed.drop("file_name", "line_no"), out_dir, **etl_options)


def run_etl_from_csv(
    spark: SparkSession, path: str, out_dir: str, reader_options: dict[str, str] | None = None, **etl_options
) -> EtlResult:
    """The ETL from a folder of CSV exports to the written features."""
    return run_etl_from_exports(csv_export.read_export_files(spark, path, reader_options), out_dir, **etl_options)


# --- reports that run the job into a fresh folder and read the data back ---


def etl_job_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL on the invoice lines and return the written rows."""
    result = run_etl(read_invoice_lines(spark, data_dir), fresh_dir(spark, "etl"))
    return spark.read.parquet(result.data_path)


def etl_job_encoded_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL with month one-hot encoding; returns the written encoded rows."""
    result = run_etl(read_invoice_lines(spark, data_dir), fresh_dir(spark, "etl-encoded"), encode=True)
    return spark.read.parquet(result.data_path)


def etl_job_from_frame_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL on a caller-supplied cleaned frame instead of the raw lines."""
    clean = cleaning.clean_transactions(read_invoice_lines(spark, data_dir))
    result = run_etl(clean, fresh_dir(spark, "etl-frame"), already_clean=True)
    return spark.read.parquet(result.data_path)


def etl_job_csv_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL from the raw CSV exports; returns the written rows."""
    result = run_etl_from_exports(read_retail_export(spark, data_dir), fresh_dir(spark, "etl-csv"))
    return spark.read.parquet(result.data_path)


def etl_export_history_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL from several years of monthly exports, whose column order changed
    over time; returns the written rows."""
    result = run_etl_from_exports(read_table(spark, data_dir, "export_history"), fresh_dir(spark, "etl-history"))
    return spark.read.parquet(result.data_path)


def csv_ingest_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines parsed from the CSV exports."""
    return ingest_exports(read_retail_export(spark, data_dir), f"{fresh_dir(spark, 'ingest')}/quarantine.parquet")


#: Shops that don't write commas and decimal points.
SHOP_FORMATS = {"south": shop_exports.ExportFormat(";", ","), "east": shop_exports.ExportFormat("\t", ".")}


def shop_exports_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines of several shops' exports, in which a record may span
    several text lines."""
    lines = read_table(spark, data_dir, "shop_exports")
    return shop_exports.ingest_shop_exports(lines, SHOP_FORMATS, f"{fresh_dir(spark, 'shops')}/quarantine.parquet")


def csv_quarantine_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines read, header, blank, parsed, quarantined."""
    return csv_export.quarantine_report(csv_export.parse_export_lines(read_retail_export(spark, data_dir)))
