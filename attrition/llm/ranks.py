"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranks_within(df: DataFrame, keys: list[str], order: list[Column], name: str, parts: int = 64) -> DataFrame:
    """Add ``name``: 0, 1, ... within each group of ``keys``, in an order that
    depends on the values of ``order`` alone.

    A group is dealt into ``parts`` parts by a hash of ``order``; rows are
    ranked inside their part, and the sizes of the earlier parts are added.
    So no task needs a whole group, however large it is.  Null keys form a
    group of their own.
    """
    part, before = f"{name}_part", f"{name}_before"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(*keys, part).agg(F.count("*").alias(before))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(*keys, part).orderBy(*order))
    ranked = dealt.withColumn(name, inside).alias("r")
    same = F.lit(True)
    for k in [*keys, part]:
        same = same & F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}"))
    return ranked.join(sizes.alias("s"), same).select(
        *[F.col(f"r.{c}") for c in df.columns], (F.col(f"r.{name}") - 1 + F.col(f"s.{before}")).alias(name)
    )
