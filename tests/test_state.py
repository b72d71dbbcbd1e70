"""Merging deliveries into the stored daily table."""

import datetime as dt
from functools import reduce

import golden
import oracle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.operators import cleaning, daily
from attrition.sources.tables import partition_values
from attrition.streaming import jobs
from attrition.streaming.state import DAILY_SCHEMA, daily_path, read_daily


def landed(spark, rows, day):
    return golden.lines_frame(spark, rows).withColumn("ingested_at", F.lit(dt.datetime(2020, 7, day)).cast("timestamp_ntz"))


def line(invoice, product, units, customer=1.0, day="2020-01-05", country="UK"):
    return (invoice, product, "mug", units, f"{day} 10:00:00", "2", customer, country, invoice.startswith("C"), str(2 * units))


# Made-up deliveries: a repeated invoice and product, a return that empties a day, and a purchase that fills it again.
NIGHTS = [
    [line("1", "A", 2), line("1", "A", 2), line("2", "B", 1, customer=2.0), line("3", "A", 1, customer=3.0, day="2020-02-01"), line("8", "A", 1, customer=4.0)],
    [line("1", "A", 3), line("C4", "B", -1, customer=2.0), line("5", "A", 9, country=None)],
    [line("6", "B", 4, customer=2.0), line("7", "C", 1, customer=None)],
]


def expected(spark, nights):
    rows = [r for night in nights for r in night]
    return oracle.rows_of_spark(daily.daily_rollup(cleaning.clean_transactions(golden.lines_frame(spark, rows))))


def test_each_night_updates_the_days_it_touches(spark, tmp_path):
    state = str(tmp_path / "state")
    for i, night in enumerate(NIGHTS):
        jobs.merge_nightly_batch(landed(spark, night, i + 1), state)
        assert not oracle.compare(oracle.rows_of_spark(read_daily(spark, state)), expected(spark, NIGHTS[: i + 1]))
    # Customer 2 was gone after the second night and is back after the third.
    upserts = spark.read.schema(DAILY_SCHEMA).parquet(daily_path(state))
    written = {(r["run"], r["CustomerID"]) for r in upserts.collect()}
    assert written == {(1, "1"), (1, "2"), (1, "3"), (1, "4"), (2, "1"), (2, "2"), (3, "2")}


def test_merging_a_night_again_changes_nothing_and_a_corrected_one_replaces_it(spark, tmp_path):
    state = str(tmp_path / "state")
    for i in (0, 1, 2, 0, 1):
        jobs.merge_nightly_batch(landed(spark, NIGHTS[i], i + 1), state)
    assert not oracle.compare(oracle.rows_of_spark(read_daily(spark, state)), expected(spark, NIGHTS))
    corrected = [line("1", "A", 5), *NIGHTS[0][2:4]]  # customer 4 bought nothing after all
    jobs.merge_nightly_batch(landed(spark, corrected, 1), state)
    assert not oracle.compare(oracle.rows_of_spark(read_daily(spark, state)), expected(spark, [corrected, *NIGHTS[1:]]))


def test_a_corrected_night_may_lose_a_whole_month(spark, tmp_path):
    state = str(tmp_path / "state")
    for i in (0, 1):
        jobs.merge_nightly_batch(landed(spark, NIGHTS[i], i + 1), state)
    corrected = [r for r in NIGHTS[0] if r[0] != "3"]  # the only purchase of February
    days = jobs.merge_nightly_batch(landed(spark, corrected, 1), state)
    assert dt.date(2020, 2, 1) in days
    assert not oracle.compare(oracle.rows_of_spark(read_daily(spark, state)), expected(spark, [corrected, NIGHTS[1]]))


def test_many_nights_merged_at_once_are_stored_in_few_files(spark, tmp_path):
    nights = [landed(spark, [line(str(n), "A", 1)], n) for n in range(1, 16)]
    jobs.merge_nightly_batch(reduce(DataFrame.unionByName, nights), str(tmp_path))
    assert len(list((tmp_path / "parts").rglob("*.parquet"))) == 1


def test_a_night_without_lines(spark, tmp_path):
    state = str(tmp_path / "state")
    assert jobs.merge_nightly_batch(landed(spark, NIGHTS[0], 1).limit(0), state) == []
    assert read_daily(spark, state).count() == 0
    assert partition_values(spark, daily_path(state), "run") == []
