"""Every report with reference SQL agrees with DuckDB on the small data set
and on the odd-rows copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

import oracle
from attrition.plans import checks, churn, churn_sql, etl, etl_sql, prepare, prepare_sql, scores, scores_sql

CASES = {
    "clean_transactions": (churn.clean_transactions_report, churn_sql.CLEAN_TRANSACTIONS_SQL),
    "period_bounds": (churn.period_bounds_report, churn_sql.PERIOD_BOUNDS_SQL),
    "daily_rollup": (churn.daily_rollup_report, churn_sql.DAILY_ROLLUP_SQL),
    "cleaning_report": (churn.cleaning_report, churn_sql.CLEANING_REPORT_SQL),
    "window_calendar": (churn.window_calendar_report, churn_sql.WINDOW_CALENDAR_SQL),
    "window_assignment": (churn.window_assignment_report, churn_sql.WINDOW_ASSIGNMENT_SQL),
    "window_anchors": (churn.window_anchors_report, churn_sql.WINDOW_ANCHORS_SQL),
    "window_population": (churn.window_population_report, churn_sql.WINDOW_POPULATION_SQL),
    "purchase_features": (churn.purchase_features_report, churn_sql.PURCHASE_FEATURES_SQL),
    "return_features": (churn.return_features_report, churn_sql.RETURN_FEATURES_SQL),
    "value_features": (churn.value_features_report, churn_sql.VALUE_FEATURES_SQL),
    "time_features": (churn.time_features_report, churn_sql.TIME_FEATURES_SQL),
    "label_window_spend": (churn.label_window_spend_report, churn_sql.LABEL_WINDOW_SPEND_SQL),
    "absent_customers": (churn.absent_customers_report, churn_sql.ABSENT_CUSTOMERS_SQL),
    "churn_labels": (churn.churn_labels_report, churn_sql.CHURN_LABELS_SQL),
    "returns_only_customers": (churn.returns_only_customers_report, churn_sql.RETURNS_ONLY_CUSTOMERS_SQL),
    "churn_features": (churn.churn_features_table, churn_sql.CHURN_FEATURES_SQL),
    "churn_features_overlap": (churn.churn_features_overlap_table, churn_sql.CHURN_FEATURES_OVERLAP_SQL),
    "churn_features_yearly": (churn.churn_features_yearly_table, churn_sql.CHURN_FEATURES_YEARLY_SQL),
    "churn_rate_by_window": (churn.churn_rate_by_window_report, churn_sql.CHURN_RATE_BY_WINDOW_SQL),
    "churn_rate_by_threshold": (churn.churn_rate_by_threshold_report, churn_sql.CHURN_RATE_BY_THRESHOLD_SQL),
    "customer_churn_history": (churn.customer_churn_history_report, churn_sql.CUSTOMER_CHURN_HISTORY_SQL),
    "customer_window_trajectory": (churn.customer_window_trajectory_report, churn_sql.CUSTOMER_WINDOW_TRAJECTORY_SQL),
    "churn_by_country": (churn.churn_by_country_report, churn_sql.CHURN_BY_COUNTRY_SQL),
    "cohort_retention": (churn.cohort_retention_report, churn_sql.COHORT_RETENTION_SQL),
    "feature_drift": (churn.feature_drift_report, churn_sql.FEATURE_DRIFT_SQL),
    "roc_auc": (scores.roc_auc_report, scores_sql.ROC_AUC_SQL),
    "binary_metrics": (scores.binary_metrics_report, scores_sql.BINARY_METRICS_SQL),
    "threshold_metrics": (scores.threshold_metrics_report, scores_sql.THRESHOLD_METRICS_SQL),
    "confusion_matrix": (scores.confusion_matrix_report, scores_sql.CONFUSION_MATRIX_SQL),
    "classification_report": (scores.classification_report, scores_sql.CLASSIFICATION_REPORT_SQL),
    "model_leaderboard": (scores.model_leaderboard_report, scores_sql.MODEL_LEADERBOARD_SQL),
    "best_model_choice": (scores.best_model_choice_report, scores_sql.BEST_MODEL_CHOICE_SQL),
    "best_model_confusion": (scores.best_model_confusion_report, scores_sql.BEST_MODEL_CONFUSION_SQL),
    "predict_classes": (scores.predict_classes_report, scores_sql.PREDICT_CLASSES_SQL),
    "roc_curve": (scores.roc_curve_report, scores_sql.ROC_CURVE_SQL),
    "model_calibration": (scores.model_calibration_report, scores_sql.MODEL_CALIBRATION_SQL),
    "tukey_bounds": (prepare.tukey_bounds_report, prepare_sql.TUKEY_BOUNDS_SQL),
    "winsorize": (prepare.winsorize_report, prepare_sql.WINSORIZE_SQL),
    "one_hot_vocabulary": (prepare.one_hot_vocabulary_report, prepare_sql.ONE_HOT_VOCABULARY_SQL),
    "one_hot_encode": (prepare.one_hot_encode_report, prepare_sql.ONE_HOT_ENCODE_SQL),
    "temporal_split": (prepare.temporal_split_report, prepare_sql.TEMPORAL_SPLIT_SQL),
    "scaler_stats": (prepare.scaler_stats_report, prepare_sql.SCALER_STATS_SQL),
    "standard_scale": (prepare.standard_scale_report, prepare_sql.STANDARD_SCALE_SQL),
    "feature_vectors": (prepare.feature_vectors_report, prepare_sql.FEATURE_VECTORS_SQL),
    "contract_check": (checks.contract_check_report, prepare_sql.CONTRACT_CHECK_SQL),
    "etl_job": (etl.etl_job_output, prepare_sql.WINSORIZE_SQL),
    "etl_job_encoded": (etl.etl_job_encoded_output, prepare_sql.ONE_HOT_ENCODE_SQL),
    "csv_ingest": (etl.csv_ingest_output, etl_sql.CSV_INGEST_SQL),
    "csv_quarantine_report": (etl.csv_quarantine_output, etl_sql.CSV_QUARANTINE_REPORT_SQL),
}


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name):
    fn, sql = CASES[name]
    for d in _dirs(data_root):
        got = oracle.rows_of_spark(fn(spark, d))
        want = oracle.rows_of_duck(oracle.duck(d), sql)
        problems = oracle.compare(got, want)
        assert not problems, (d, problems)
