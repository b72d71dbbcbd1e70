"""Model-comparison reports over a table of labelled churn scores.

The ``churn_scores`` table holds one probability per (model, customer,
window) with the true label and the split it belongs to.  Each report reads
it from a data folder and returns a lazy DataFrame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import metrics
from attrition.session import fresh_dir
from attrition.sources.tables import read_churn_scores


def scored(spark: SparkSession, data_dir: str, split: str = "test") -> DataFrame:
    return metrics.scored_rows(read_churn_scores(spark, data_dir), split)


def roc_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact test ROC-AUC per model."""
    return metrics.roc_auc(scored(spark, data_dir))


def roc_auc_binned_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned test ROC-AUC per model."""
    return metrics.roc_auc_binned(scored(spark, data_dir))


def roc_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned test ROC curve per model."""
    return metrics.roc_curve(scored(spark, data_dir))


def binary_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(scored(spark, data_dir))


def threshold_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_metrics(scored(spark, data_dir))


def confusion_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(scored(spark, data_dir))


def model_leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.model_leaderboard(scored(spark, data_dir))


def best_model_choice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner on the validation split."""
    return metrics.best_model(scored(spark, data_dir, "validation"))


def best_model_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test confusion matrix of the validation winner (a one-row semi-join)."""
    best = metrics.best_model(scored(spark, data_dir, "validation")).select("model")
    test = scored(spark, data_dir, "test").join(F.broadcast(best), "model", "left_semi")
    return metrics.confusion_matrix(test)


def predict_classes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 prediction for every distinct score row (null score, null class)."""
    df = read_churn_scores(spark, data_dir).dropDuplicates(["score_id"])
    return df.select(
        "score_id",
        "model",
        "CustomerID",
        "window_id",
        "split",
        "score",
        F.when(F.col("score").isNotNull(), (F.col("score") > F.lit(0.5)).cast("int")).alias("prediction"),
    )


def metrics_document(scored_model: DataFrame) -> dict:
    """``{"roc_auc": ..., "classification_report": {...}}`` for one model's
    scored rows.  The report has at most five entries, so it is assembled
    on the driver from two small aggregates."""
    auc_row = metrics.roc_auc(scored_model).first()
    report = {}
    for r in metrics.classification_report(scored_model).collect():
        if r["entry"] == "accuracy":
            report["accuracy"] = r["f1_score"]
        else:
            report[r["entry"]] = {
                "precision": r["precision"],
                "recall": r["recall"],
                "f1-score": r["f1_score"],
                "support": r["support"],
            }
    ordered = {k: report[k] for k in ("0", "1", "accuracy", "macro avg", "weighted avg") if k in report}
    return {"roc_auc": None if auc_row is None else auc_row["auc"], "classification_report": ordered}


def write_metrics_json(spark: SparkSession, document: dict, path: str) -> str:
    """Write one JSON document as the file ``path``, replacing an earlier file.
    Hadoop's file systems take the bytes, so any store works."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(json.dumps(document).encode()))
    finally:
        out.close()
    return path


def read_metrics_json(spark: SparkSession, path: str, model: str) -> DataFrame:
    doc = spark.read.json(path)
    rep = F.col("classification_report")
    return doc.select(
        F.lit(model).alias("model"),
        F.col("roc_auc").cast("double").alias("roc_auc"),
        rep.getField("accuracy").cast("double").alias("accuracy"),
        rep.getField("macro avg").getField("f1-score").cast("double").alias("macro_f1"),
        rep.getField("weighted avg").getField("f1-score").cast("double").alias("weighted_f1"),
        rep.getField("weighted avg").getField("support").cast("long").alias("support"),
    )


def metrics_json_report(spark: SparkSession, data_dir: str, model: str | None = None, path: str | None = None) -> DataFrame:
    """Write the test metrics of one model (default: the validation winner)
    as JSON and return the headline numbers read back from the file."""
    if model is None:
        best = best_model_choice_report(spark, data_dir).first()
        if best is None:
            return spark.createDataFrame(
                [], "model string, roc_auc double, accuracy double, macro_f1 double, weighted_f1 double, support bigint"
            )
        model = best["model"]
    test = scored(spark, data_dir, "test").where(F.col("model") == model)
    path = path or f"{fresh_dir(spark, 'metrics')}/metrics.json"
    write_metrics_json(spark, metrics_document(test), path)
    return read_metrics_json(spark, path, model)


def model_calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split reliability table per model (score deciles)."""
    return metrics.calibration_table(scored(spark, data_dir))
