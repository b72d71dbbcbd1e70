"""Sampling and data-quality reports over the invoice lines of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import outliers, quality, sampling
from attrition.plans.churn import churn_frames, clean_lines
from attrition.session import cut_lineage


def stratified_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of at most 100 cleaned lines per month."""
    return sampling.stratified_sample(clean_lines(spark, data_dir), n=100, seed=42)


def stratified_sample_fraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month Bernoulli sample aiming at 100 cleaned lines per month."""
    return sampling.stratified_sample_fraction(clean_lines(spark, data_dir), n=100, seed=42)


def contract_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract violations of every ETL stage."""
    frames = churn_frames(spark, data_dir)
    feats = cut_lineage(frames.features())
    clipped = outliers.winsorize(feats)
    return quality.contract_check(spark, clean_lines(spark, data_dir), frames.daily, feats, clipped)
