"""Model-input preparation: one-hot month encoding, time split, scaling and
feature assembly.

The fitted state of each step is small and bounded (the month vocabulary has
at most 12 month numbers plus the clipped fence values of each window; the
scaler has one row per model input column), so it is fitted with one Spark
aggregate, brought to the driver as a handful of values and applied as
literal column expressions -- a single narrow ``select`` over the rows, with
no join.  MLlib's ``StringIndexer`` / ``StandardScaler`` are not used because
they order categories as text and scale with the sample deviation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.schema import MONTH_COLUMN, NUMERIC_FEATURES

ONEHOT_COLUMN = "month_onehot"

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("category", T.DoubleType(), False),
        T.StructField("column_name", T.StringType(), False),
    ]
)

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("mean", T.DoubleType(), True),
        T.StructField("std", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), True),
    ]
)


def category_column_name(value: float, prefix: str = MONTH_COLUMN) -> str:
    """``month_frecuency_12`` for whole numbers, ``month_frecuency_9_5``
    otherwise (a dot would need quoting in Spark column names)."""
    if float(value).is_integer():
        return f"{prefix}_{int(value)}"
    return f"{prefix}_{repr(float(value)).replace('.', '_')}"


@dataclass(frozen=True)
class Vocabulary:
    """Fitted categories of one column, in ascending numeric order."""

    categories: tuple[float, ...]
    prefix: str = MONTH_COLUMN

    @property
    def column_names(self) -> list[str]:
        return [category_column_name(v, self.prefix) for v in self.categories]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, float(v), n) for i, (v, n) in enumerate(zip(self.categories, self.column_names))]
        return spark.createDataFrame(rows, VOCABULARY_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame, prefix: str = MONTH_COLUMN) -> "Vocabulary":
        rows = df.orderBy("position").select("category").collect()
        return cls(tuple(float(r["category"]) for r in rows), prefix)


def fit_one_hot(df: DataFrame, col: str = MONTH_COLUMN) -> Vocabulary:
    """Distinct non-null values of ``col`` in ascending numeric order.

    ``distinct`` runs distributed; only the few distinct values reach the
    driver."""
    values = (
        df.where(F.col(col).isNotNull())
        .select(F.col(col).cast("double").alias("v"))
        .distinct()
        .orderBy("v")
        .collect()
    )
    return Vocabulary(tuple(float(r["v"]) for r in values), col)


def one_hot_array(col: F.Column, vocab: Vocabulary) -> F.Column:
    """Array of 0/1 doubles, one per category; a null or unseen value gives
    all zeros."""
    if not vocab.categories:
        return F.array().cast("array<double>")
    return F.array(
        *[F.when(col.cast("double") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocab.categories]
    )


def apply_one_hot(df: DataFrame, vocab: Vocabulary, col: str = MONTH_COLUMN, out: str = ONEHOT_COLUMN) -> DataFrame:
    """Replace ``col`` by its one-hot array in column ``out`` (appended)."""
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, one_hot_array(F.col(col), vocab).alias(out))


def temporal_split(df: DataFrame, target: int | None = None) -> DataFrame:
    """Add ``split``: windows before ``T - 1`` train, ``T - 1`` validation,
    ``T`` test; later windows are dropped.  ``T`` defaults to the last
    window present (one aggregate value)."""
    if target is None:
        target = df.agg(F.max("window_id")).first()[0]
    if target is None:
        return df.withColumn("split", F.lit(None).cast("string")).limit(0)
    t = int(target)
    wid = F.col("window_id")
    split = F.when(wid < t - 1, "train").when(wid == t - 1, "validation").otherwise("test")
    return df.where(wid <= t).withColumn("split", split)


@dataclass(frozen=True)
class ScalerStats:
    """Per model-input column: mean, population deviation and divisor."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    @property
    def scales(self) -> tuple[float | None, ...]:
        return tuple(None if s is None else (1.0 if s == 0 else s) for s in self.stds)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, f, m, s, sc)
            for i, (f, m, s, sc) in enumerate(zip(self.features, self.means, self.stds, self.scales))
        ]
        return spark.createDataFrame(rows, SCALER_SCHEMA)


def model_input_columns(vocab: Vocabulary, numeric: list[str] | None = None) -> list[str]:
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    return list(numeric) + vocab.column_names


def _input_exprs(vocab: Vocabulary, numeric: list[str]) -> list[F.Column]:
    exprs = [F.col(c).cast("double") for c in numeric]
    exprs += [F.element_at(F.col(ONEHOT_COLUMN), i + 1) for i in range(len(vocab.categories))]
    return exprs


def fit_scaler(encoded: DataFrame, vocab: Vocabulary, numeric: list[str] | None = None) -> ScalerStats:
    """Mean and population deviation of every model input over the rows
    given (the caller passes the training split).  One aggregate row."""
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    names = model_input_columns(vocab, numeric)
    exprs = _input_exprs(vocab, numeric)
    aggs = []
    for i, e in enumerate(exprs):
        aggs += [F.avg(e).alias(f"m{i}"), F.stddev_pop(e).alias(f"s{i}")]
    row = encoded.agg(*aggs).first()
    means = tuple(row[f"m{i}"] for i in range(len(names)))
    stds = tuple(row[f"s{i}"] for i in range(len(names)))
    return ScalerStats(tuple(names), means, stds)


def _scaled(e: F.Column, mean: float | None, scale: float | None) -> F.Column:
    if mean is None or scale is None:
        return F.lit(None).cast("double")
    return (e - F.lit(float(mean))) / F.lit(float(scale))


def apply_scaler(encoded: DataFrame, vocab: Vocabulary, stats: ScalerStats, numeric: list[str] | None = None) -> DataFrame:
    """``(x - mean) / scale`` for the numeric features and each one-hot entry;
    nulls stay null.  Other columns are kept in place."""
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    exprs = _input_exprs(vocab, numeric)
    scaled = [_scaled(e, m, s) for e, m, s in zip(exprs, stats.means, stats.scales)]
    n = len(numeric)
    out = []
    for name in encoded.columns:
        if name in numeric:
            i = numeric.index(name)
            out.append(scaled[i].alias(name))
        elif name == ONEHOT_COLUMN:
            arr = F.array(*scaled[n:]) if len(scaled) > n else F.array().cast("array<double>")
            out.append(arr.alias(ONEHOT_COLUMN))
        else:
            out.append(F.col(name))
    return encoded.select(*out)


def feature_vectors(scaled: DataFrame, numeric: list[str] | None = None, label: str = "churn") -> DataFrame:
    """``features`` = scaled numeric features then one-hot entries, nulls as
    0.0 (the training mean after scaling); ``label`` = the churn label."""
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    parts = F.concat(
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric]),
        F.transform(F.col(ONEHOT_COLUMN), lambda x: F.coalesce(x, F.lit(0.0))),
    )
    return scaled.select("CustomerID", "window_id", "split", parts.alias("features"), F.col(label).cast("int").alias("label"))
