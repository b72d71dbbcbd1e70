"""A Parquet table that is replaced version by version, with old ones kept.

Each version is written to a folder of its own.  It becomes visible with one last step:
an empty file, whose name holds the version's number, its label and its folder.  A
write that stops half-way leaves no such file, so readers stay on the version before,
and the next attempt takes another folder.  One job at a time may publish.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.sources.tables import file_system

RELATIVE_TOLERANCE = 1e-9


class Version(NamedTuple):
    number: int
    label: str
    attempt: str


class VersionedTable:
    """The versions published under ``path``, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[Version]:
        """All published versions, oldest first."""
        fs, folder = file_system(self.spark, f"{self.path}/_published")
        names = [f.getPath().getName().split("~") for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(Version(int(number), label, attempt) for number, label, attempt in names)

    def _folder(self, version: Version) -> str:
        return f"{self.path}/version={version.number}/attempt={version.attempt}"

    def publish(self, rows: DataFrame, label: str) -> Version:
        """Write ``rows`` as the next version.  A label that was published before keeps
        its version, and nothing is written."""
        if "~" in label or "/" in label:
            raise ValueError(f"a label may not hold '~' or '/': {label}")
        published = self.versions()
        for version in published:
            if version.label == label:
                return version
        version = Version(len(published) + 1, label, f"a{uuid.uuid4().hex[:12]}")
        rows.write.parquet(self._folder(version))
        fs, marker = file_system(self.spark, f"{self.path}/_published/{'~'.join(map(str, version))}")
        fs.create(marker, False).close()
        return version

    def read(self, number: int | None = None) -> DataFrame:
        """The rows of one version, by default the latest."""
        published = {v.number: v for v in self.versions()}
        number = max(published, default=0) if number is None else number
        if number not in published:
            raise LookupError(f"{self.path} has no published version {number or ''}".rstrip())
        return self.spark.read.parquet(self._folder(published[number]))

    def history(self) -> DataFrame:
        """The rows of all versions, with their ``version``."""
        folders = [self._folder(v) for v in self.versions()]
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop("attempt")


def _differs(field: T.StructField) -> F.Column:
    new, old = F.col(f"new.{field.name}"), F.col(f"old.{field.name}")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        near = F.abs(new - old) <= RELATIVE_TOLERANCE * F.greatest(F.abs(new), F.abs(old))
        return ~(new.eqNullSafe(old) | F.coalesce(near, F.lit(False)))
    return ~new.eqNullSafe(old)


def version_changes(table: VersionedTable, key: list[str], label_col: str) -> DataFrame:
    """One row per version: its ``rows``, and against the version before it the keys
    ``added``, ``removed`` and ``changed``, and those whose ``label_col`` changed
    (``relabelled``).  The first is compared with an empty table.  All versions are
    compared in one join."""
    spark = table.spark
    published = [(v.number, v.label) for v in table.versions()]
    listed = spark.createDataFrame(published, "version int, label string")
    counts = ["rows", "added", "removed", "changed", "relabelled"]
    if not published:
        return listed.select("*", *[F.lit(0).cast("long").alias(c) for c in counts])
    rows = table.history().withColumn("_there", F.lit(True))
    before = rows.withColumn("version", F.col("version") + 1)
    by = ["version", *key]
    pairs = rows.alias("new").join(before.alias("old"), reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in by]), "full")
    others = {f.name: _differs(f) for f in rows.schema.fields if f.name not in (*by, "_there")}
    new, old = F.col("new._there").isNotNull(), F.col("old._there").isNotNull()
    found = pairs.groupBy(F.coalesce("new.version", "old.version").alias("version")).agg(
        F.count_if(new).alias("rows"),
        F.count_if(new & ~old).alias("added"),
        F.count_if(old & ~new).alias("removed"),
        F.count_if(new & old & reduce(or_, others.values())).alias("changed"),
        F.count_if(new & old & others[label_col]).alias("relabelled"),
    )
    return listed.join(found, "version", "left").select("version", "label", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
