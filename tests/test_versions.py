"""Tables published version by version."""

import pytest
from pyspark.sql import functions as F

import oracle
from attrition.operators import cleaning, daily, windows
from attrition.operators.features import ChurnFrames
from attrition.schema import CHURN_FEATURE_COLUMNS, FEATURE_KEY
from attrition.sources.tables import read_invoice_lines
from attrition.sources.versions import VersionedTable, version_changes
from attrition.streaming.publishing import publish_landed_months

SCHEMA = "id int, part string, x double, churn int"


def test_a_write_that_stops_half_way_leaves_the_old_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(LookupError):
        table.read()
    first = spark.createDataFrame([(1, "a", 1.0, 0)], SCHEMA)
    assert table.publish(first, "january").number == 1
    broken = spark.range(0, 100, 1, 4).select(F.col("id").cast("int"), F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).cast("string").alias("part"))
    with pytest.raises(Exception, match="stopped"):
        table.publish(broken, "february")
    assert table.read().collect() == first.collect()
    second = spark.createDataFrame([(2, "b", 2.0, 1)], SCHEMA)
    assert table.publish(second, "february").number == 2
    assert table.publish(first, "february").number == 2  # published before: nothing is written
    assert table.read().collect() == second.collect()
    assert table.read(1).collect() == first.collect()
    assert [(v.number, v.label) for v in table.versions()] == [(1, "january"), (2, "february")]


def test_changes_between_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert version_changes(table, ["id", "part"], "churn").collect() == []
    versions = [
        [],
        [(1, "a", 1.0, 0), (1, "b", None, 0), (2, "a", 3.0, 1), (3, "a", 0.0, 1)],
        [(1, "a", 1.0 + 1e-12, 0), (1, "b", None, 1), (2, "a", None, 1), (4, "a", 0.0, 1), (5, "a", 0.0, 1)],
        [],
    ]
    for i, rows in enumerate(versions):
        table.publish(spark.createDataFrame(rows, SCHEMA), f"month {i}")
    found = version_changes(table, ["id", "part"], "churn").orderBy("version").collect()
    assert [tuple(r) for r in found] == [
        (1, "month 0", 0, 0, 0, 0, 0),
        (2, "month 1", 4, 4, 0, 0, 0),
        (3, "month 2", 5, 2, 1, 2, 1),
        (4, "month 3", 0, 0, 5, 0, 0),
    ]


def test_monthly_feature_versions(spark, small_dir, tmp_path):
    lines = read_invoice_lines(spark, small_dir, with_ingested_at=True).where("ingested_at < '2022-01-01'")
    table = VersionedTable(spark, str(tmp_path / "features"))
    # The first months are published before the rest has landed.
    publish_landed_months(lines.where("ingested_at < '2021-09-01'"), str(tmp_path / "state"), table)
    early = len(table.versions())
    publish_landed_months(lines, str(tmp_path / "state"), table)
    labels = [v.label for v in table.versions()]
    assert 0 < early < len(labels) and labels == sorted(set(labels))
    for number in (early, len(labels)):
        seen = lines.where(F.col("ingested_at") < F.lit(labels[number - 1]).cast("timestamp_ntz")).drop("ingested_at")
        rollup = daily.daily_rollup(cleaning.clean_transactions(seen))
        want = ChurnFrames(rollup, windows.local_calendar(rollup)).features().select(*CHURN_FEATURE_COLUMNS)
        assert not oracle.compare(oracle.rows_of_spark(table.read(number)), oracle.rows_of_spark(want))
    rows = 0
    for r in version_changes(table, FEATURE_KEY, "churn").orderBy("version").collect():
        assert r["rows"] == rows + r["added"] - r["removed"] and r["relabelled"] <= r["changed"]
        rows = r["rows"]
    assert rows > 0
