"""ETL job output naming, overwrite semantics and read-back equality."""

import os

from pyspark.sql import functions as F

from attrition.operators import cleaning, outliers
from attrition.plans import churn, etl
from attrition.sources.tables import read_invoice_lines
from golden import GOLDEN_LINES, lines_frame


def test_etl_writes_period_named_data(spark, small_dir, tmp_path):
    out = str(tmp_path / "out") + "/"
    lines = read_invoice_lines(spark, small_dir)
    res = etl.run_etl(lines, out)
    start, end = cleaning.period_names(cleaning.clean_transactions(lines))
    assert res.data_path == f"{out.rstrip('/')}/data_{start}_{end}.parquet"
    written = spark.read.parquet(res.data_path)
    expected = outliers.winsorize(churn.churn_features_table(spark, small_dir))
    rows = sorted(map(tuple, written.collect()))
    assert rows == sorted(map(tuple, expected.collect()))
    # Rerun overwrites: still exactly one copy.
    etl.run_etl(lines, out)
    assert sorted(map(tuple, spark.read.parquet(res.data_path).collect())) == rows


def test_etl_from_frame_equals_raw_run(spark, small_dir, tmp_path):
    lines = read_invoice_lines(spark, small_dir)
    a = etl.run_etl(lines, str(tmp_path / "a"))
    b = etl.run_etl(cleaning.clean_transactions(lines), str(tmp_path / "b"), already_clean=True)
    assert os.path.basename(a.data_path) == os.path.basename(b.data_path)
    ra = sorted(map(tuple, spark.read.parquet(a.data_path).collect()))
    rb = sorted(map(tuple, spark.read.parquet(b.data_path).collect()))
    assert ra == rb


def test_etl_from_csv_folder(spark, small_dir, tmp_path):
    """Invoice lines written as made-up monthly exports give the features of the
    lines themselves; a broken line is set aside with its reason."""
    lines = read_invoice_lines(spark, small_dir)
    rows = lines.withColumn("IsCancelled", F.initcap(F.col("IsCancelled").cast("string"))).toPandas()
    folder = tmp_path / "exports"
    folder.mkdir()
    for k, (month, part) in enumerate(rows.groupby(rows["InvoiceDate"].dt.strftime("%Y%m"))):
        part = part[list(reversed(part.columns))] if k % 2 else part
        part.to_csv(folder / f"{month}.csv", index=False, date_format="%Y-%m-%d %H:%M:%S")
    (folder / "broken.csv").write_text("InvoiceNo,Country\n1,Spain\n")
    (folder / "notes.txt").write_text("left out by the reader option\n")
    done = etl.run_etl_from_csv(spark, str(folder), str(tmp_path / "out"), {"pathGlobFilter": "*.csv"})
    want = etl.run_etl(lines, str(tmp_path / "want"))
    assert os.path.basename(done.data_path) == os.path.basename(want.data_path)
    got = sorted(map(tuple, spark.read.parquet(done.data_path).collect()))
    assert got == sorted(map(tuple, spark.read.parquet(want.data_path).collect())) and got
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet")).collect()
    assert {(r.file_name, r.line, r.reason) for r in rejected} == {
        ("broken.csv", "InvoiceNo,Country", "bad_header"), ("broken.csv", "1,Spain", "bad_header")
    }


def test_etl_encoded_writes_vocabulary(spark, small_dir, tmp_path):
    res = etl.run_etl(read_invoice_lines(spark, small_dir), str(tmp_path / "e"), encode=True)
    vocab = spark.read.parquet(res.encoder_path).orderBy("position").collect()
    data = spark.read.parquet(res.data_path)
    assert "month_onehot" in data.columns and "month_frecuency" not in data.columns
    assert data.where(F.aggregate("month_onehot", F.lit(0.0), lambda a, x: a + x) != 1.0).count() == 0
    assert [r.position for r in vocab] == list(range(len(vocab)))
    assert os.path.basename(res.encoder_path).startswith("encoder_data_")


def test_etl_with_no_complete_window_writes_empty_schema(spark, tmp_path):
    rows = [r for r in GOLDEN_LINES if r[0] != "C1007"]
    res = etl.run_etl(lines_frame(spark, rows), str(tmp_path / "x"))
    back = spark.read.parquet(res.data_path)
    assert back.count() == 0 and len(back.columns) == 22


def test_etl_can_enforce_contracts(spark, small_dir, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    lines = read_invoice_lines(spark, small_dir)
    res = etl.run_etl(lines, str(tmp_path / "ok"), enforce_contracts=True)
    assert spark.read.parquet(res.data_path).count() > 0
    # Made-up broken input: no line has a customer, so the cleaned stage is
    # empty and the "empty" rule stops the run before anything is written.
    broken = lines.withColumn("CustomerID", F.lit(None).cast("double"))
    with pytest.raises(ValueError, match="data contract violations"):
        etl.run_etl(broken, str(tmp_path / "bad"), enforce_contracts=True)
    assert not (tmp_path / "bad").exists()
