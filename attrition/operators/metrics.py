"""Evaluation of scored customers, grouped by model.

Every metric takes a scored table with ``model``, ``label`` (0/1) and
``score`` (probability of churn) and returns one row per model (or per model
and class / threshold / curve point), so a single job evaluates every
candidate.

Ranking metrics (exact ROC-AUC and the ROC curve) need running counts over
scores in order.  Instead of a global sort in one task, scores are first
aggregated to one row per distinct ``(model, score)``, then cut into ordered
buckets of about equal row count, wherever the scores crowd: running sums are
taken inside each ``(model, bucket)``, and the totals of higher buckets (one row
for each model and bucket) are added as offsets.  No task holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.session import cut_lineage

# Number of score bins of each class for the binned ROC-AUC.
AUC_BINS = 256
# percentile_approx accuracy: rank error at most n / accuracy.
AUC_ACCURACY = 10_000
# Preferred order of the project's candidate models, used to break ties.
MODEL_ORDER = ["logistic_regression", "random_forest", "boosted_depthwise", "boosted_leafwise"]


def scored_rows(
    scores: DataFrame,
    split: str | None = "test",
    label_col: str = "churn",
    id_col: str | None = "score_id",
) -> DataFrame:
    """``(model, label, score)`` of one split: repeated ids once, null
    scores dropped.  The split filter is applied before de-duplication so
    it reaches the Parquet scan."""
    df = scores
    if split is not None:
        df = df.where(F.col("split") == split)
    if id_col is not None:
        df = df.dropDuplicates([id_col])
    return df.where(F.col("score").isNotNull()).select(
        "model", F.col(label_col).cast("int").alias("label"), F.col("score").cast("double").alias("score")
    )


def predictions(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction`` = 1 when ``score > threshold`` (strictly)."""
    return scored.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))


def score_counts(scored: DataFrame) -> DataFrame:
    """One row per (model, distinct score): positives and negatives."""
    return scored.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def in_score_ranges(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Store ``counts`` with a ``bucket``: ranges of about equal row count, by default
    as many as a shuffle has partitions, with higher numbers for higher scores."""
    by = ["model", F.col("score").desc()]
    ranged = counts.repartitionByRange(buckets, *by) if buckets else counts.repartitionByRange(*by)
    return cut_lineage(ranged.withColumn("bucket", -F.spark_partition_id()), "score-counts")


def cumulative_from_top(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ``tp`` and ``fp``: positives and negatives with score >= this
    score, per model, plus ``P`` and ``N`` (model totals) and ``bucket``."""
    c = in_score_ranges(counts, buckets)
    within = Window.partitionBy("model", "bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    c = c.withColumn("cpos", F.sum("pos").over(within)).withColumn("cneg", F.sum("neg").over(within))
    per_bucket = c.groupBy("model", "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    higher = Window.partitionBy("model").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = Window.partitionBy("model")
    offsets = per_bucket.select(
        "model",
        "bucket",
        F.coalesce(F.sum("bpos").over(higher), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(higher), F.lit(0)).alias("oneg"),
        F.sum("bpos").over(totals).alias("P"),
        F.sum("bneg").over(totals).alias("N"),
    )
    return c.join(offsets, ["model", "bucket"]).select(
        "model",
        "bucket",
        "score",
        "pos",
        "neg",
        (F.col("opos") + F.col("cpos")).alias("tp"),
        (F.col("oneg") + F.col("cneg")).alias("fp"),
        "P",
        "N",
    )


def _auc_from_counts(counts: DataFrame, buckets: int | None) -> DataFrame:
    cum = cumulative_from_top(counts, buckets)
    # For each distinct score: pos * (negatives strictly below + half the tied negatives).
    pairs = F.col("pos") * (F.col("N") - F.col("fp") + F.col("neg") * F.lit(0.5))
    per_model = cum.groupBy("model").agg(
        F.sum(pairs.cast("double")).alias("num"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return per_model.select(
        "model",
        F.col("P").cast("long").alias("positives"),
        F.col("N").cast("long").alias("negatives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P").cast("double") * F.col("N"))).alias(
            "auc"
        ),
    )


def roc_auc(scored: DataFrame, buckets: int | None = None) -> DataFrame:
    """Exact ROC-AUC per model (ties earn half credit); null with one class."""
    return _auc_from_counts(score_counts(scored), buckets)


def roc_auc_binned(scored: DataFrame, bins: int = AUC_BINS) -> DataFrame:
    """ROC-AUC per model from the scores of each class cut into ``bins`` bins of
    equal row count, each standing for its middle score.

    Heavily tied scores fill whole bins, so they stay ties.  A class is misjudged by at
    most half a bin and the rank error of the quantile sketch, wherever its
    scores crowd, so the result is within ``1 / bins + 2 / AUC_ACCURACY`` of the
    exact AUC.  One pass, and memory per model is bounded; null with one class.
    """
    middles = [(i + 0.5) / bins for i in range(bins)]

    def bin_scores(label: int) -> F.Column:
        return F.percentile_approx(F.when(F.col("label") == label, F.col("score")), middles, AUC_ACCURACY)

    per_model = scored.groupBy("model").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        bin_scores(1).alias("_pos"),
        bin_scores(0).alias("_neg"),
    )

    def beaten(p: F.Column) -> F.Column:
        return F.aggregate("_neg", F.lit(0.0), lambda wins, q: wins + F.when(q < p, 1.0).when(q == p, 0.5).otherwise(0.0))

    wins = F.aggregate("_pos", F.lit(0.0), lambda total, p: total + beaten(p))
    return per_model.select("model", "positives", "negatives", (wins / F.lit(float(bins * bins))).alias("auc"))


def roc_curve(scored: DataFrame, buckets: int | None = None) -> DataFrame:
    """ROC points per model: a start point (0, 0), then one point per
    distinct score in descending order, where an inner point is dropped when
    the step into it equals the step out of it.  Models with one class only
    give no rows."""
    cum = cumulative_from_top(score_counts(scored), buckets)
    desc_in_bucket = Window.partitionBy("model", "bucket").orderBy(F.col("score").desc())
    cum = cum.withColumn("rn", F.row_number().over(desc_in_bucket)).withColumn(
        "next_pos", F.lead("pos").over(desc_in_bucket)
    ).withColumn("next_neg", F.lead("neg").over(desc_in_bucket))
    # First (highest) score of every non-empty bucket, and that of the next
    # lower bucket, to look across bucket edges.
    firsts = cum.groupBy("model", "bucket").agg(
        F.max_by(F.struct("pos", "neg"), F.col("score")).alias("first"),
        F.max("rn").alias("bucket_rows"),
    )
    down = Window.partitionBy("model").orderBy(F.col("bucket").desc())
    firsts = firsts.select(
        "model",
        "bucket",
        "bucket_rows",
        F.lead(F.col("first")).over(down).alias("next_first"),
        F.lag(F.col("bucket")).over(down).alias("higher_bucket"),
    )
    j = cum.join(firsts, ["model", "bucket"])
    next_pos = F.coalesce(F.col("next_pos"), F.col("next_first.pos"))
    next_neg = F.coalesce(F.col("next_neg"), F.col("next_first.neg"))
    is_first = (F.col("rn") == 1) & F.col("higher_bucket").isNull()
    is_last = next_pos.isNull()
    straight = (F.col("pos") == next_pos) & (F.col("neg") == next_neg)
    kept = j.where((F.col("P") > 0) & (F.col("N") > 0) & (is_first | is_last | ~straight))
    # Number the kept points: position within bucket plus kept points above.
    kept = kept.withColumn("krn", F.row_number().over(desc_in_bucket))
    kept_per_bucket = kept.groupBy("model", "bucket").agg(F.count(F.lit(1)).alias("kb"))
    above = Window.partitionBy("model").orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    kept_offsets = kept_per_bucket.select(
        "model", "bucket", F.coalesce(F.sum("kb").over(above), F.lit(0)).alias("koff")
    )
    points = kept.join(kept_offsets, ["model", "bucket"]).select(
        "model",
        (F.col("koff") + F.col("krn")).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    starts = (
        kept.select("model").distinct()
        .select(
            "model",
            F.lit(0).alias("point"),
            F.lit(None).cast("double").alias("threshold"),
            F.lit(0.0).alias("fpr"),
            F.lit(0.0).alias("tpr"),
        )
    )
    return starts.unionByName(points)


def _safe_div(num: F.Column, den: F.Column) -> F.Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _confusion_counts(scored_pred: DataFrame, keys: list[str]) -> DataFrame:
    lab, pred = F.col("label"), F.col("prediction")
    return scored_pred.groupBy(*keys).agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    )


def _ratios(df: DataFrame) -> list[F.Column]:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return [
        _safe_div(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    ]


def binary_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts and accuracy / precision / recall / F1 for class 1 per model."""
    counts = _confusion_counts(predictions(scored, threshold), ["model"])
    return counts.select("model", "tp", "fp", "tn", "fn", *_ratios(counts))


def threshold_metrics(scored: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """:func:`binary_metrics` at several thresholds in one pass: each row is
    expanded once per threshold (a generator, not a join)."""
    thresholds = [0.3, 0.5, 0.95] if thresholds is None else thresholds
    expanded = scored.select(
        "model", "label", "score", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    ).withColumn("prediction", (F.col("score") > F.col("threshold")).cast("int"))
    counts = _confusion_counts(expanded, ["model", "threshold"])
    return counts.select("model", "threshold", "tp", "fp", "tn", "fn", *_ratios(counts))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows per (model, actual, predicted) over the classes seen as a label
    or a prediction of that model, zero cells included."""
    p = predictions(scored, threshold)
    cells = p.groupBy("model", F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    classes = (
        p.select("model", F.col("label").alias("c"))
        .unionByName(p.select("model", F.col("prediction").alias("c")))
        .distinct()
    )
    grid = classes.select("model", F.col("c").alias("actual")).join(
        classes.select("model", F.col("c").alias("predicted")), "model"
    )
    return grid.join(cells, ["model", "actual", "predicted"], "left").select(
        "model",
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per class: precision, recall, F1 and support; then accuracy, macro and
    weighted averages, per model (the layout of a classic report)."""
    p = predictions(scored, threshold)
    classes = (
        p.select("model", F.col("label").alias("c"))
        .unionByName(p.select("model", F.col("prediction").alias("c")))
        .distinct()
    )
    per = p.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        *[
            agg
            for c in (0, 1)
            for agg in (
                F.count_if((F.col("label") == c) & (F.col("prediction") == c)).alias(f"tp{c}"),
                F.count_if(F.col("prediction") == c).alias(f"pp{c}"),
                F.count_if(F.col("label") == c).alias(f"sup{c}"),
            )
        ],
    )
    j = classes.join(per, "model")
    c = F.col("c")
    tp = F.when(c == 0, F.col("tp0")).otherwise(F.col("tp1"))
    pp = F.when(c == 0, F.col("pp0")).otherwise(F.col("pp1"))
    sup = F.when(c == 0, F.col("sup0")).otherwise(F.col("sup1"))
    class_rows = j.select(
        "model",
        c.cast("string").alias("entry"),
        _safe_div(tp, pp).alias("precision"),
        _safe_div(tp, sup).alias("recall"),
        _safe_div(F.lit(2) * tp, pp + sup).alias("f1_score"),
        sup.cast("long").alias("support"),
        F.col("n"),
        F.col("correct"),
    )
    summary = class_rows.groupBy("model").agg(
        F.first("n").alias("n"),
        F.first("correct").alias("correct"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1_score").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1_score") * F.col("support")).alias("wf"),
    )
    acc = _safe_div(F.col("correct"), F.col("n"))
    rows = F.array(
        F.struct(
            F.lit("accuracy").alias("entry"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            acc.alias("f1_score"),
        ),
        F.struct(
            F.lit("macro avg").alias("entry"),
            F.col("mp").alias("precision"),
            F.col("mr").alias("recall"),
            F.col("mf").alias("f1_score"),
        ),
        F.struct(
            F.lit("weighted avg").alias("entry"),
            _safe_div(F.col("wp"), F.col("n")).alias("precision"),
            _safe_div(F.col("wr"), F.col("n")).alias("recall"),
            _safe_div(F.col("wf"), F.col("n")).alias("f1_score"),
        ),
    )
    summary_rows = summary.select("model", F.col("n").cast("long").alias("support"), F.inline(rows))
    return class_rows.select("model", "entry", "precision", "recall", "f1_score", "support").unionByName(
        summary_rows.select("model", "entry", "precision", "recall", "f1_score", "support")
    )


def model_order(col: F.Column, order: list[str] | None = None) -> F.Column:
    """Sort key putting the known candidates first in their listed order."""
    order = MODEL_ORDER if order is None else order
    key = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        key = F.when(col == name, F.lit(i)).otherwise(key)
    return key


def model_leaderboard(scored: DataFrame, threshold: float = 0.5, order: list[str] | None = None) -> DataFrame:
    """AUC and threshold metrics per model, ranked by AUC (null last; ties
    in candidate order, then by name).  The ranking window runs over one row
    per model."""
    auc = roc_auc(scored).select("model", "auc")
    bm = binary_metrics(scored, threshold).select("model", "accuracy", "precision", "recall", "f1")
    j = auc.join(bm, "model")
    w = Window.orderBy(F.col("auc").desc_nulls_last(), model_order(F.col("model"), order), F.col("model"))
    return j.select(
        "model",
        F.row_number().over(w).cast("int").alias("rank"),
        "auc",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def best_model(scored_validation: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The model with the highest non-null validation AUC (one row)."""
    auc = roc_auc(scored_validation).where(F.col("auc").isNotNull())
    return (
        auc.orderBy(F.col("auc").desc(), model_order(F.col("model"), order), F.col("model"))
        .limit(1)
        .select("model", F.col("auc").alias("validation_auc"))
    )


def calibration_table(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Reliability table per model: scores cut into ``bins`` equal-width bins
    of [0, 1] (a score of 1 falls in the top bin); per non-empty bin the row
    count, mean score, observed churn rate and their gap.  A well-calibrated
    model has observed rates close to its mean scores."""
    b = F.least(F.greatest(F.floor(F.col("score") * F.lit(bins)), F.lit(0)), F.lit(bins - 1))
    return (
        scored.withColumn("bin", b)
        .groupBy("model", "bin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("score").alias("mean_score"),
            F.avg(F.col("label").cast("double")).alias("churn_rate"),
        )
        .select(
            "model",
            F.col("bin").cast("int"),
            (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
            "rows",
            "mean_score",
            "churn_rate",
            (F.col("churn_rate") - F.col("mean_score")).alias("gap"),
        )
    )
