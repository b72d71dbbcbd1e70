"""Per-month samples of cleaned lines.

The exact sampler ranks lines by a seeded 64-bit hash of their whole content, so
it depends only on the data and the seed.  The sampler by fraction draws a seeded
random number for each line, so copies of one line are kept independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_MONTH = "sample_month"


def _row_hash(df: DataFrame, seed: int) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns])


def stratified_sample(clean: DataFrame, n: int = 100, seed: int = 42, date_col: str = "InvoiceDate") -> DataFrame:
    """At most ``n`` lines per calendar month, without replacement.

    Lines are ranked by the seeded hash within their month and the first
    ``n`` are kept.  Spark plans ``row_number() <= n`` with a partial
    per-partition limit before the shuffle (WindowGroupLimit), so each
    month sends at most ``n`` rows per input partition to its final task,
    however large the month is.
    """
    cols = clean.columns
    month = F.trunc(F.col(date_col), "month")
    ranked = clean.withColumn(SAMPLE_MONTH, month).withColumn("_h", _row_hash(clean, seed))
    w = Window.partitionBy(SAMPLE_MONTH).orderBy("_h", *cols)
    return ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select(*cols, SAMPLE_MONTH)


def stratified_sample_fraction(
    clean: DataFrame, n: int = 100, seed: int = 42, date_col: str = "InvoiceDate"
) -> DataFrame:
    """Keep each line of a month with ``m`` lines with probability
    ``min(1, n / m)``: one grouped count per month (one row per month,
    broadcast) and a narrow filter, with no per-month sort.  Lines without a date
    count as one month."""
    cols = clean.columns
    with_month = clean.withColumn(SAMPLE_MONTH, F.trunc(F.col(date_col), "month"))
    drawn = with_month.withColumn("_u", F.rand(seed))
    sizes = with_month.groupBy(F.col(SAMPLE_MONTH).alias("_month")).agg(F.count(F.lit(1)).alias("_m"))
    p = F.least(F.lit(1.0), F.lit(float(n)) / F.col("_m"))
    return (
        drawn.join(F.broadcast(sizes), F.col(SAMPLE_MONTH).eqNullSafe(F.col("_month")))
        .where(F.col("_u") < p)
        .select(*cols, SAMPLE_MONTH)
    )
