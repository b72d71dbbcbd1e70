"""Writers for the job outputs.

Outputs are named after the period the data covers (``data_<start>_<end>``
with ``yyyyMM`` months) and always written in overwrite mode: a rerun, or a
rerun after a stop part-way, leaves exactly one complete copy.  Spark's file
committer only publishes a task's files when the job commits, so readers
never see a half-written data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def period_stem(start: str | None, end: str | None) -> str:
    return f"data_{start}_{end}"


def data_path(folder: str, start: str | None, end: str | None) -> str:
    """``<folder>/data_<start>_<end>.parquet``; a trailing ``/`` on the
    folder is ignored."""
    return f"{folder.rstrip('/')}/{period_stem(start, end)}.parquet"


def encoder_path(folder: str, start: str | None, end: str | None) -> str:
    """``<folder>/encoder_data_<start>_<end>`` beside the data."""
    return f"{folder.rstrip('/')}/encoder_{period_stem(start, end)}"


def artifact_path(folder: str, artifact: str, start: str | None, end: str | None) -> str:
    """``<folder>/<artifact>_data_<start>_<end>.parquet``."""
    return f"{folder.rstrip('/')}/{artifact}_{period_stem(start, end)}.parquet"


def write_parquet(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as Parquet; an empty frame still writes
    its full schema."""
    df.write.mode("overwrite").parquet(path)
    return path
