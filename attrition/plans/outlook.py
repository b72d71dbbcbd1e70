"""Using the churn model: who is at risk today, why, and whether the model has
held up over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import cleaning, daily, metrics, models, outliers, prepare, windows
from attrition.operators.attribution import linear_contributions
from attrition.operators.features import ChurnFrames
from attrition.operators.windows import ChurnWindows
from attrition.plans import etl, training
from attrition.schema import FEATURE_COLUMNS, NUMERIC_FEATURES
from attrition.session import cut_lineage
from attrition.sources.tables import read_invoice_lines

#: Needs dates of the label months, which a current customer does not have yet.
LABEL_DEPENDENT = "customer_longevity"

BACKTEST_SCHEMA = (
    "target_window int, train_rows bigint, validation_rows bigint, test_rows bigint, validation_auc double, test_auc double"
)
CURRENT_SCORES_SCHEMA = (
    "CustomerID string, window_id int, obs_ini date, obs_end date, recency_days int, "
    "total_value_obs decimal(38,3), probability double, prediction int"
)


def explain_scores_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature's share in the churn score of each test customer, strongest
    reason first, by the logistic regression."""
    inputs = training.model_inputs(spark, data_dir)
    model = models.fit("logistic_regression", inputs.vectors.where("split = 'train'"))
    return linear_contributions(model, models.churn_probability(model, inputs.vectors.where("split = 'test'")))


def _label_counts(vectors: DataFrame) -> dict[str, dict[int, int]]:
    counts: dict[str, dict[int, int]] = {"train": {}, "validation": {}, "test": {}}
    for r in vectors.groupBy("split", "label").count().collect():
        counts[r["split"]][r["label"]] = r["count"]
    return counts


def rolling_backtest(features: DataFrame, model: str = "logistic_regression", estimator=None) -> DataFrame:
    """Train and test ``model`` once for every window that has training windows before
    the one ahead of it, as if that window were the latest.

    ``features`` are clipped churn features.  Each fit sees only rows up to its target
    window, so later data never changes an earlier result.  An AUC is null where the
    rows scored, or those trained on, have one class only.  There is one fit per
    window, so their number follows the length of the history and not its volume.
    """
    spark = features.sparkSession
    present = sorted(r["window_id"] for r in features.select("window_id").distinct().collect())
    targets = [t for t in present if present[0] < t - 1]
    sizes, scores = [], None
    for target in targets:
        inputs = training.inputs_from_features(features, target=target)
        counts = _label_counts(inputs.vectors)
        sizes.append((target, *[sum(counts[s].values()) for s in ("train", "validation", "test")]))
        if len(counts["train"]) < 2:
            continue
        fitted = models.fit(model, inputs.vectors.where("split = 'train'"), estimator)
        scored = training.scored_split_rows(fitted, inputs)
        keyed = scored.select(F.concat_ws(" ", F.lit(target), "split").alias("model"), "label", "score")
        scores = keyed if scores is None else scores.unionByName(keyed)
    auc = {} if scores is None else {r["model"]: r["auc"] for r in metrics.roc_auc(scores).collect()}
    rows = [(*size, auc.get(f"{size[0]} validation"), auc.get(f"{size[0]} test")) for size in sizes]
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


def rolling_backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rolling_backtest`` of the logistic regression over all windows."""
    clean = cleaning.clean_transactions(read_invoice_lines(spark, data_dir))
    return rolling_backtest(cut_lineage(etl.feature_stages(clean)[2], "clipped"))


def score_current_customers(lines: DataFrame, candidates: training.Candidates | None = None, lengths: ChurnWindows = ChurnWindows()) -> DataFrame:
    """Churn probability of everyone who bought something in the observation window
    after the last labelled one, whose label months still lie ahead.

    The candidates are fitted on the labelled windows, and the best on validation scores
    the current one.  All windows get their features and fences in one pass.  The
    result is empty where the history has no training or no validation rows, or
    validation cannot rank the candidates.
    """
    spark = lines.sparkSession
    rollup = cut_lineage(daily.daily_rollup(cleaning.clean_transactions(lines)), "daily")
    labelled = windows.window_calendar(rollup, lengths)
    calendar = [tuple(r) for r in labelled.collect()]
    nobody = spark.createDataFrame([], CURRENT_SCORES_SCHEMA)
    if not calendar:
        return nobody
    last = windows.literal_frame(spark, calendar[-1:], labelled.schema)
    current = tuple(windows.next_window(last, lengths).first())
    extended = windows.literal_frame(spark, [*calendar, current], labelled.schema)
    features = cut_lineage(ChurnFrames(rollup, extended).features().drop(LABEL_DEPENDENT), "features")
    clipped = cut_lineage(outliers.winsorize(features, [c for c in FEATURE_COLUMNS if c != LABEL_DEPENDENT]), "clipped")
    is_current = F.col("window_id") == current[0]

    numeric = [c for c in NUMERIC_FEATURES if c != LABEL_DEPENDENT]
    inputs = training.inputs_from_features(clipped.where(~is_current), numeric=numeric)
    counts = _label_counts(inputs.vectors)
    if not counts["train"] or not counts["validation"]:
        return nobody
    model = training.best_on_validation(inputs, candidates)[1]
    if model is None:
        return nobody
    encoded = prepare.apply_one_hot(clipped.where(is_current).withColumn("split", F.lit("current")), inputs.vocab)
    vectors = prepare.feature_vectors(prepare.apply_scaler(encoded, inputs.vocab, inputs.scaler, numeric), numeric)
    scored = models.churn_probability(model, models.with_vector(vectors)).select("CustomerID", "score")
    return features.where(is_current).join(scored, "CustomerID").select(
        "CustomerID",
        "window_id",
        F.lit(current[1]).alias("obs_ini"),
        F.lit(current[2]).alias("obs_end"),
        "recency_days",
        "total_value_obs",
        F.col("score").alias("probability"),
        (F.col("score") > 0.5).cast("int").alias("prediction"),
    )


def score_current_customers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's customers of the shop with their churn probability."""
    return score_current_customers(read_invoice_lines(spark, data_dir))
