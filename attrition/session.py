"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write intermediate or output data need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the helpers read it from the session and only create a private folder when
the session runs in local mode without one (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder (``spark.checkpoint.dir``).

    When the setting is absent and the master is local, a fresh private
    folder is created and registered as the checkpoint folder.  On a cluster
    the setting is required, because a machine-local folder is not visible
    to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    folder = tempfile.mkdtemp(prefix="attrition-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused sub-folder of the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it
    back.

    Used for tables that later stages read several times: the plan above is
    computed once, a lost executor never forces it to be recomputed, and the
    re-read table keeps column pruning, filter pushdown and real size
    statistics (which a checkpointed RDD would lose).
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
