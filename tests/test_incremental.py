"""A scheduled run leaves the features of the lines that its cut-off admits."""

import datetime as dt

import golden
from pyspark.sql import functions as F

import oracle
from attrition.operators import cleaning, daily, windows
from attrition.operators.features import ChurnFrames
from attrition.operators.windows import ChurnWindows
from attrition.sources.tables import read_invoice_lines
from attrition.sources.versions import VersionedTable
from attrition.streaming import features, jobs, publishing
from attrition.streaming.features import read_features
from attrition.streaming.state import read_daily


def test_an_earlier_cutoff_removes_later_lines(spark, small_dir, tmp_path):
    lines = read_invoice_lines(spark, small_dir, with_ingested_at=True)
    low, high = lines.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    early, state = low + (high - low) * 0.6, str(tmp_path / "state")
    jobs.run_incremental(lines, high, state)
    for cutoff in (early, low - dt.timedelta(days=1)):
        schema = jobs.run_incremental(lines, cutoff, state)
        rollup = daily.daily_rollup(cleaning.clean_transactions(lines.where(F.col("ingested_at") <= F.lit(cutoff)).drop("ingested_at")))
        assert not oracle.compare(oracle.rows_of_spark(read_daily(spark, state)), oracle.rows_of_spark(rollup))
        want = ChurnFrames(rollup, windows.local_calendar(rollup, ChurnWindows(3, 3))).features()
        got = read_features(spark, state, schema)
        assert not oracle.compare(oracle.rows_of_spark(got), oracle.rows_of_spark(want.select(*got.columns)))


def bought(spark, days, landed):
    """Made-up purchases of one customer."""
    rows = [(str(i), "A", "mug", 1, f"{d} 10:00:00", "2", 1.0, "UK", False, "2") for i, d in enumerate(days)]
    return golden.lines_frame(spark, rows).withColumn("ingested_at", F.lit(landed).cast("timestamp_ntz"))


def test_a_late_line_reads_only_the_days_of_its_windows(spark, tmp_path, monkeypatch):
    state, stored = str(tmp_path / "state"), []
    months = [f"{y}-{m:02}-01" for y in (2020, 2021) for m in range(1, 13)]
    features.refresh_features(spark, state, jobs.merge_nightly_batch(bought(spark, [*months, "2021-12-31"], "2022-01-01"), state))
    keep = features.cut_lineage

    def noted(rows, label):
        out = keep(rows, label)
        stored.extend([r["InvoiceDate"] for r in out.collect()] if label == "daily" else [])
        return out

    monkeypatch.setattr(features, "cut_lineage", noted)
    features.refresh_features(spark, state, jobs.merge_nightly_batch(bought(spark, ["2021-02-10"], "2022-01-02"), state))
    # The label months of one window and the observed months of the next.
    assert (min(stored), max(stored), len(stored)) == (dt.date(2020, 10, 1), dt.date(2021, 6, 1), 10)


def test_each_monthly_run_reads_only_what_landed_in_its_month(spark, tmp_path, monkeypatch):
    both = bought(spark, ["2021-01-01"], "2021-01-31").unionByName(bought(spark, ["2021-01-02", "2021-02-03"], "2021-02-28"))
    both.coalesce(1).write.parquet(str(tmp_path / "lines"))
    merge, read = publishing.merge_nightly_batch, []

    def noted(lines, *args, **kwargs):
        read.append((len(lines.inputFiles()), spark.read.parquet(*lines.inputFiles()).count()))
        return merge(lines, *args, **kwargs)

    monkeypatch.setattr(publishing, "merge_nightly_batch", noted)
    table = VersionedTable(spark, str(tmp_path / "table"))
    publishing.publish_landed_months(spark.read.parquet(str(tmp_path / "lines")), str(tmp_path / "state"), table)
    assert read == [(1, 1), (1, 2)]
    assert [v.label for v in table.versions()] == ["2021-02-01", "2021-03-01"]
