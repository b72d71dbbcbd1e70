"""Reports for the model-input preparation steps, over the 3/3-month
feature table built from the invoice lines of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import outliers, prepare
from attrition.plans.churn import churn_frames
from attrition.session import cut_lineage


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship feature table, materialised because clipping reads it
    twice (for the fences and for the rows)."""
    return cut_lineage(churn_frames(spark, data_dir).features())


def clipped_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(outliers.winsorize(feature_table(spark, data_dir)))


def tukey_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and fences per window and feature."""
    return outliers.tukey_bounds(feature_table(spark, data_dir))


def tukey_bounds_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and fences per window and feature."""
    return outliers.tukey_bounds_approx(feature_table(spark, data_dir))


def winsorize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features clipped to exact per-window fences."""
    return outliers.winsorize(feature_table(spark, data_dir))


def winsorize_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features clipped to approximate per-window fences."""
    return outliers.winsorize_approx(feature_table(spark, data_dir))


def one_hot_vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month vocabulary fitted on the clipped rows."""
    return prepare.fit_one_hot(clipped_table(spark, data_dir)).to_frame(spark)


def encoded_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, prepare.Vocabulary]:
    clipped = clipped_table(spark, data_dir)
    vocab = prepare.fit_one_hot(clipped)
    return prepare.apply_one_hot(clipped, vocab), vocab


def one_hot_encode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped rows with the month replaced by its one-hot array."""
    return encoded_table(spark, data_dir)[0]


def temporal_split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test assignment of the clipped rows."""
    return prepare.temporal_split(clipped_table(spark, data_dir)).select("CustomerID", "window_id", "split")


def split_and_scaler(encoded: DataFrame, vocab: prepare.Vocabulary) -> tuple[DataFrame, prepare.ScalerStats]:
    split = cut_lineage(prepare.temporal_split(encoded))
    stats = prepare.fit_scaler(split.where(F.col("split") == "train"), vocab)
    return split, stats


def scaler_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-scaling statistics fitted on the training split."""
    encoded, vocab = encoded_table(spark, data_dir)
    _, stats = split_and_scaler(encoded, vocab)
    return stats.to_frame(spark)


def scaled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded, vocab = encoded_table(spark, data_dir)
    split, stats = split_and_scaler(encoded, vocab)
    scaled = prepare.apply_scaler(split, vocab, stats)
    cols = ["CustomerID", "window_id", "split"] + [c for c in scaled.columns if c not in ("CustomerID", "window_id", "split")]
    return scaled.select(*cols)


def standard_scale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split scaled with the training statistics."""
    return scaled_table(spark, data_dir)


def feature_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input arrays and labels."""
    return prepare.feature_vectors(scaled_table(spark, data_dir))
