"""Continuous and incremental ETL runs.

* :func:`start_clean_stream` cleans invoice lines as they land and appends
  them to a Parquet sink.  The file sink and the checkpoint together give
  exactly-once output: a restart resumes after the last committed batch.
* :func:`start_daily_stream` and :func:`start_features_stream` feed each
  micro-batch through :func:`attrition.streaming.state.merge_lines` inside
  ``foreachBatch``; the merge is idempotent per batch id, so a batch that is
  replayed after a failure leaves the same state.
* :func:`merge_nightly_batch` is the scheduled variant: one delivery of
  lines keyed by the calendar date they landed.
* :func:`run_incremental` keeps a stored feature table current for a
  cut-off time ``R`` (lines with ``ingested_at <= R``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attrition.operators.cleaning import clean_transactions
from attrition.operators.features import DEFAULT_THRESHOLD
from attrition.schema import RAW_LINE_SCHEMA
from attrition.streaming.features import refresh_features
from attrition.sources.tables import path_exists
from attrition.streaming.state import merge_lines

LANDED_SCHEMA = T.StructType(RAW_LINE_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampNTZType())])


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines landing as Parquet files in ``landing_dir``, as a
    stream with the declared schema."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_clean_stream(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Clean landing lines continuously into ``sink_dir`` (append)."""
    writer = (
        clean_transactions(landed_lines(spark, landing_dir))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def _batch_merger(state_dir: str, with_features: bool, obs_months: int, label_months: int, threshold: float):
    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = clean_transactions(batch.drop("ingested_at")).withColumn("batch_id", F.lit(int(batch_id)))
        days = merge_lines(lines, state_dir, "batch_id")
        if with_features:
            refresh_features(batch.sparkSession, state_dir, days, obs_months, label_months, threshold)

    return merge


def start_daily_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the daily rollup in ``state_dir`` from landing lines."""
    writer = (
        landed_lines(spark, landing_dir)
        .writeStream.foreachBatch(_batch_merger(state_dir, False, 3, 3, DEFAULT_THRESHOLD))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_features_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    obs_months: int = 3,
    label_months: int = 3,
    threshold: float = DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the daily rollup and the churn-feature table in
    ``state_dir``; windows are emitted once complete and revised in place
    when late lines change them."""
    writer = (
        landed_lines(spark, landing_dir)
        .writeStream.foreachBatch(_batch_merger(state_dir, True, obs_months, label_months, threshold))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_nightly_batch(lines: DataFrame, state_dir: str, key: str = "day", rebuild: bool = False) -> list:
    """Upsert one delivery of raw lines into the stored daily table.

    Lines are keyed by the calendar date they landed (``ingested_at``), so a
    delivery may hold one night or several; re-merging a night already
    merged replaces its lines with the same content.  A night
    must be delivered whole (all its lines up to the run's cut-off).  With
    ``key="month"`` lines are keyed by landing month instead, for runs that
    always re-deliver whole landing months (fewer, larger deliveries).  With ``rebuild``
    the delivery replaces all that was stored."""
    landed = lines.withColumn(
        "landed", F.to_date("ingested_at") if key == "day" else F.trunc(F.to_date("ingested_at"), "month")
    ).drop("ingested_at")
    cleaned = clean_transactions(landed, carry=["landed"])
    return merge_lines(cleaned, state_dir, "landed", rebuild)


def _cutoff_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/cutoff"


def run_incremental(
    lines: DataFrame,
    cutoff,
    state_dir: str,
    obs_months: int = 3,
    label_months: int = 3,
    threshold: float = DEFAULT_THRESHOLD,
) -> T.StructType:
    """Bring the stored feature table up to cut-off ``cutoff``.

    Lines that landed up to the cut-off are merged by landing month; only
    landing months from the previous run's cut-off onwards are re-merged
    (each whole up to the new cut-off), so a run reads the new deliveries,
    not the history.  The windows they touch are then refreshed.  Running
    again with the same cut-off leaves the same table.  An earlier cut-off than
    the previous one builds the state anew, without the lines that landed later.
    """
    spark = lines.sparkSession
    seen = lines.where(F.col("ingested_at") <= F.lit(cutoff))
    previous = None
    if path_exists(spark, _cutoff_path(state_dir)):
        row = spark.read.parquet(_cutoff_path(state_dir)).first()
        previous = row["cutoff"] if row else None
    back = previous is not None and previous > cutoff
    if previous is not None and not back:
        start = F.trunc(F.to_date(F.lit(previous)), "month")
        seen = seen.where(F.trunc(F.to_date("ingested_at"), "month") >= start)
    days = merge_nightly_batch(seen, state_dir, key="month", rebuild=back)
    schema = refresh_features(spark, state_dir, days, obs_months, label_months, threshold, rebuild=back)
    spark.createDataFrame([(cutoff,)], "cutoff timestamp_ntz").write.mode("overwrite").parquet(_cutoff_path(state_dir))
    return schema
