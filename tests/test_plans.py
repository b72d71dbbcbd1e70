"""Physical plan checks: no Python in the hot path, pushed-down filters and
pruned scans, broadcast only of calendar-sized tables."""

from pyspark.sql import functions as F

from attrition.operators import metrics
from attrition.plans import churn
from attrition.sources.tables import read_churn_scores
from attrition.streaming.state import line_parts


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_broadcasts_calendar(spark, small_dir):
    plan = _plan(churn.churn_features_table(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastExchange" in plan


def test_clean_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(churn.clean_transactions_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(CustomerID)" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_score_scan_pushes_split_filter(spark, small_dir):
    # The ranking metrics store these counts, so the scan stands in their plan.
    plan = _plan(metrics.score_counts(metrics.scored_rows(read_churn_scores(spark, small_dir))))
    assert "EqualTo(split,test)" in plan


def test_sample_limits_each_month_before_the_shuffle(spark, small_dir):
    from attrition.plans import checks

    plan = _plan(checks.stratified_sample_report(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_daily_rollup_expands_into_three_groups_only(spark, small_dir):
    plan = _plan(churn.daily_rollup_report(spark, small_dir))
    expand = [line for line in plan.split("\n") if "Expand [" in line]
    assert len(expand) == 1
    # "Expand [[p1], [p2], [p3]], [output]": three projections (sums,
    # invoices, products) give three "], [" separators in all.
    assert expand[0].count("], [") == 3


def test_lines_are_dealt_into_even_parts_before_they_are_grouped(spark, small_dir):
    plan = _plan(churn.daily_rollup_report(spark, small_dir))
    before_grouping = plan[plan.rindex("HashAggregate") :]
    assert "REBALANCE_PARTITIONS_BY_COL" in before_grouping


def test_delivered_lines_are_dealt_into_even_parts_before_they_are_summed(spark, small_dir):
    lines = churn.clean_transactions_report(spark, small_dir).withColumn("delivery", F.lit(1))
    plan = _plan(line_parts(lines, "delivery"))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan[plan.rindex("HashAggregate") :]
