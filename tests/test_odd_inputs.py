"""Inputs that once gave wrong results or failed."""

from pyspark.sql import functions as F

from attrition.operators import metrics, quality, sampling
from attrition.schema import CHURN_FEATURE_COLUMNS, CLEAN_LINE_SCHEMA
from attrition.sources.csv_export import HEADER, parse_export_lines


def test_csv_line_with_an_empty_first_field(spark):
    rows = [("f", 1, HEADER), ("f", 2, ",A1,Cup,2,2022-01-03 10:00:00,1.50,17850.0,Spain,False,3.00"), ("f", 3, "1,A1,Cup,2,2022-01-03 10:00:00,1.50,17850d,Spain,False,3.00")]
    _, first, second = parse_export_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string")).orderBy("line_no").collect()
    assert (first["kind"], first["InvoiceNo"], first["StockCode"], first["CustomerID"]) == ("parsed", None, "A1", 17850.0)
    assert second["kind"] == "quarantined"


def test_copies_of_a_line_are_sampled_independently(spark):
    lines = spark.range(5000).select(F.lit("a").alias("x"), F.to_date(F.lit("2022-01-03")).alias("InvoiceDate"))
    assert 60 <= sampling.stratified_sample_fraction(lines, 100).count() <= 140


def test_binned_auc_of_one_class_is_null(spark):
    scored = spark.createDataFrame([("m", 1, 0.2), ("m", 1, 0.8)], "model string, label int, score double")
    assert metrics.roc_auc_binned(scored).first()["auc"] is None


def test_contract_check_reports_missing_and_wrong_columns(spark):
    lines = spark.createDataFrame([], CLEAN_LINE_SCHEMA)
    daily = spark.createDataFrame([("1",)], "CustomerID string")
    features = spark.createDataFrame([("1", 1, "x")], "CustomerID string, window_id int, churn string")
    found = {(r["stage"], r["rule"]): r["violations"] for r in quality.contract_check(spark, lines, daily, features, features).collect()}
    assert found["daily", "missing_columns"] > 0
    assert found["features", "missing_columns"] == len(CHURN_FEATURE_COLUMNS) - 2
    assert found["features", "churn_not_binary"] == 1
    assert found["lines", "empty"] == 1
