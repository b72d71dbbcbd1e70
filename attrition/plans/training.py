"""Training, selection, persistence and evaluation of the churn models.

The model inputs come from the encoded ETL output: time split, scaler fitted
on the training split only, scaled vectors.  Each candidate is fitted on the
training rows, scored on validation and test, and the winner is chosen on
validation AUC only.

Every job fits its own models, so a model always belongs to the features it
scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import metrics, models, prepare
from attrition.operators.leafwise import LeafwiseBoostingClassifier
from attrition.plans import etl
from attrition.plans.scores import metrics_document, write_metrics_json
from attrition.session import cut_lineage, fresh_dir
from attrition.sources import sinks
from attrition.sources.tables import read_invoice_lines


#: Names of the library's own classifiers, or any MLlib classifiers by name.
#: Those read the vector column ``fv`` and the label column ``label``.
Candidates = list[str] | dict[str, object]


@dataclass
class ModelInputs:
    vectors: DataFrame  # CustomerID, window_id, split, features, label, fv
    vocab: prepare.Vocabulary
    scaler: prepare.ScalerStats
    scaled: DataFrame
    period: tuple[str | None, str | None]


def inputs_from_features(
    features: DataFrame,
    period: tuple[str | None, str | None] = (None, None),
    target: int | None = None,
    numeric: list[str] | None = None,
) -> ModelInputs:
    """Clipped churn features -> time split -> vocabulary and scaler fitted on
    the training split -> vectors.  ``target`` is the test window, by default the last
    one; ``numeric`` names the numeric features to use, by default all."""
    split = cut_lineage(prepare.temporal_split(features, target), "split")
    vocab = prepare.fit_one_hot(split.where(F.col("split") == "train"))
    encoded = prepare.apply_one_hot(split, vocab)
    scaler = prepare.fit_scaler(encoded.where(F.col("split") == "train"), vocab, numeric)
    scaled = prepare.apply_scaler(encoded, vocab, scaler, numeric)
    vectors = cut_lineage(prepare.feature_vectors(scaled, numeric), "vectors")
    return ModelInputs(models.with_vector(vectors), vocab, scaler, scaled, period)


def build_inputs(spark: SparkSession, lines: DataFrame, work_dir: str) -> ModelInputs:
    """The ETL on raw lines, then ``inputs_from_features`` on what it wrote."""
    result = etl.run_etl(lines, f"{work_dir}/etl")
    return inputs_from_features(spark.read.parquet(result.data_path), (result.period_start, result.period_end))


def model_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    return build_inputs(spark, read_invoice_lines(spark, data_dir), fresh_dir(spark, "training"))


def scored_split_rows(model, inputs: ModelInputs, splits=("validation", "test")) -> DataFrame:
    rows = inputs.vectors.where(F.col("split").isin(list(splits)))
    return models.churn_probability(model, rows).select("CustomerID", "window_id", "split", "label", "score")


def train_candidate(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit one candidate and score its validation and test rows."""
    inputs = model_inputs(spark, data_dir)
    return scored_split_rows(models.fit(name, inputs.vectors.where(F.col("split") == "train")), inputs)


def train_logistic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_candidate(spark, data_dir, "logistic_regression")


def train_random_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_candidate(spark, data_dir, "random_forest")


def train_boosted_depthwise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_candidate(spark, data_dir, "boosted_depthwise")


def train_boosted_leafwise_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_candidate(spark, data_dir, "boosted_leafwise")


def all_scores(inputs: ModelInputs, candidates: Candidates) -> tuple[DataFrame, dict]:
    """Fit every candidate; its validation and test scores in one table
    ``(model, split, CustomerID, window_id, label, score)``.

    The candidates are fitted side by side, since most of their many Spark jobs are too
    short to keep a cluster busy."""
    train = inputs.vectors.where(F.col("split") == "train")
    given = candidates if isinstance(candidates, dict) else dict.fromkeys(candidates)
    fit = inheritable_thread_target(train.sparkSession)(lambda candidate: models.fit(candidate[0], train, candidate[1]))
    with ThreadPool(max(len(given), 1)) as pool:
        fitted = dict(zip(given, pool.map(fit, given.items(), chunksize=1), strict=True))
    parts = [scored_split_rows(m, inputs).withColumn("model", F.lit(name)) for name, m in fitted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return cut_lineage(out, "scores"), fitted


def compare_candidates(scores: DataFrame, candidates: list[str]) -> DataFrame:
    """Validation and test AUC per candidate, and the validation winner."""
    val = metrics.roc_auc(scores.where(F.col("split") == "validation")).select(
        "model", F.col("auc").alias("validation_auc")
    )
    test = metrics.roc_auc(scores.where(F.col("split") == "test")).select("model", F.col("auc").alias("test_auc"))
    best = metrics.best_model(scores.where(F.col("split") == "validation"), candidates).select(
        "model", F.lit(True).alias("chosen")
    )
    pos = F.lit(len(candidates))
    for i, name in reversed(list(enumerate(candidates))):
        pos = F.when(F.col("model") == name, F.lit(i)).otherwise(pos)
    return (
        val.join(test, "model", "full")
        .join(F.broadcast(best), "model", "left")
        .select(
            "model",
            pos.cast("int").alias("position"),
            "validation_auc",
            "test_auc",
            F.coalesce(F.col("chosen"), F.lit(False)).alias("chosen"),
        )
    )


def train_models_report(spark: SparkSession, data_dir: str, candidates: list[str] | None = None) -> DataFrame:
    """Every candidate fitted on train and ranked on validation."""
    candidates = models.CANDIDATES if candidates is None else candidates
    inputs = model_inputs(spark, data_dir)
    scores, _ = all_scores(inputs, candidates)
    return compare_candidates(scores, candidates).select(
        "model", "position", "validation_auc", F.col("chosen").alias("best")
    )


@dataclass
class TrainingResult:
    comparison: DataFrame
    chosen: str | None
    model_path: str | None
    metrics_path: str | None
    inputs: ModelInputs


def run_training(spark: SparkSession, data_dir: str, out_dir: str, candidates: Candidates | None = None) -> TrainingResult:
    """``train_and_choose`` on the features of the folder's invoice lines."""
    return train_and_choose(spark, model_inputs(spark, data_dir), out_dir, candidates)


def train_and_choose(spark: SparkSession, inputs: ModelInputs, out_dir: str, candidates: Candidates | None = None) -> TrainingResult:
    """Fit every candidate, choose on validation, save the chosen model with
    its scaler and vocabulary, and write its test metrics as JSON.  For a stored
    feature table, pass ``inputs_from_features`` of it."""
    candidates = models.CANDIDATES if candidates is None else candidates
    scores, fitted = all_scores(inputs, candidates)
    comparison = cut_lineage(compare_candidates(scores, list(candidates)), "comparison")
    row = comparison.where("chosen").select("model").first()
    if row is None:
        return TrainingResult(comparison, None, None, None, inputs)
    chosen = row["model"]
    model_path = f"{out_dir.rstrip('/')}/model_{chosen}"
    fitted[chosen].write().overwrite().save(model_path)
    sinks.write_parquet(inputs.scaler.to_frame(spark), f"{out_dir.rstrip('/')}/scaler")
    sinks.write_parquet(inputs.vocab.to_frame(spark), f"{out_dir.rstrip('/')}/encoder")
    test = scores.where((F.col("split") == "test") & (F.col("model") == chosen))
    metrics_path = write_metrics_json(spark, metrics_document(test), f"{out_dir.rstrip('/')}/metrics.json")
    return TrainingResult(comparison, chosen, model_path, metrics_path, inputs)


def training_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test AUC per candidate and which one was chosen."""
    result = run_training(spark, data_dir, fresh_dir(spark, "training-job"))
    return result.comparison.select("model", "validation_auc", "test_auc", "chosen")


def evaluate_saved_model(spark: SparkSession, model_name: str, model_path: str, vectors: DataFrame, metrics_path: str | None = None) -> dict:
    """Load a saved model, score the test rows and compute the metrics."""
    model = models.load(model_name, model_path)
    test = models.churn_probability(model, vectors.where(F.col("split") == "test"))
    scored = cut_lineage(test.select(F.lit(model_name).alias("model"), "label", "score"), "evaluation")
    if metrics_path:
        write_metrics_json(spark, metrics_document(scored), metrics_path)
    return {
        "scored": scored,
        "auc": metrics.roc_auc(scored),
        "binary": metrics.binary_metrics(scored),
        "confusion": metrics.confusion_matrix(scored),
        "roc_curve": metrics.roc_curve(scored),
    }


def evaluation_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chosen saved model, score test rows, report AUC and the
    class-1 metrics."""
    out = fresh_dir(spark, "evaluation-job")
    result = run_training(spark, data_dir, out)
    if result.chosen is None:
        return spark.createDataFrame(
            [], "n_test bigint, roc_auc double, accuracy double, precision double, recall double, f1 double"
        )
    ev = evaluate_saved_model(spark, result.chosen, result.model_path, result.inputs.vectors, f"{out}/evaluation.json")
    b = ev["binary"]
    return ev["auc"].join(b, "model").select(
        (F.col("positives") + F.col("negatives")).alias("n_test"),
        F.col("auc").alias("roc_auc"),
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def best_on_validation(inputs: ModelInputs, candidates: Candidates | None = None) -> tuple[str | None, object]:
    """Name and model of the fitted candidate that ranks the validation rows best;
    two nulls where they have one class only."""
    candidates = models.CANDIDATES if candidates is None else candidates
    scores, fitted = all_scores(inputs, candidates)
    row = metrics.best_model(scores.where(F.col("split") == "validation"), list(candidates)).first()
    return (row["model"], fitted[row["model"]]) if row else (None, None)


def chosen_model(spark: SparkSession, data_dir: str):
    inputs = model_inputs(spark, data_dir)
    return (*best_on_validation(inputs), inputs)


def score_probabilities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and 0/1 prediction of the chosen model for every
    test customer."""
    name, model, inputs = chosen_model(spark, data_dir)
    test = inputs.vectors.where(F.col("split") == "test")
    if model is None:
        return test.select("CustomerID", "window_id", "label").withColumn("probability", F.lit(None).cast("double")).withColumn("prediction", F.lit(None).cast("int"))
    scored = models.churn_probability(model, test)
    return scored.select(
        "CustomerID",
        "window_id",
        "label",
        F.col("score").alias("probability"),
        (F.col("score") > F.lit(0.5)).cast("int").alias("prediction"),
    )


def model_roundtrip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the chosen model, load it back and score the test rows with
    both; the two scores must agree exactly."""
    name, model, inputs = chosen_model(spark, data_dir)
    test = inputs.vectors.where(F.col("split") == "test")
    if model is None:
        return test.select("CustomerID", "window_id", *[F.lit(None).cast("double").alias(c) for c in ("score_before", "score_after")])
    path = f"{fresh_dir(spark, 'roundtrip')}/model_{name}"
    model.write().overwrite().save(path)
    loaded = models.load(name, path)
    before = models.churn_probability(model, test).select("CustomerID", "window_id", F.col("score").alias("score_before"))
    after = models.churn_probability(loaded, test).select("CustomerID", "window_id", F.col("score").alias("score_after"))
    return before.join(after, ["CustomerID", "window_id"])


def split_artifacts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scaled splits, the scaler and the vocabulary under period
    names; one row per artifact with its row count and path."""
    work = fresh_dir(spark, "artifacts")
    inputs = build_inputs(spark, read_invoice_lines(spark, data_dir), work)
    start, end = inputs.period
    rows = []
    scaled = cut_lineage(inputs.scaled, "scaled")
    counts = {r["split"]: r["count"] for r in scaled.groupBy("split").count().collect()}
    for split in ("train", "validation", "test"):
        path = sinks.artifact_path(work, split, start, end)
        sinks.write_parquet(scaled.where(F.col("split") == split), path)
        rows.append((split, int(counts.get(split, 0)), path))
    scaler_path = sinks.artifact_path(work, "scaler", start, end)
    sinks.write_parquet(inputs.scaler.to_frame(spark), scaler_path)
    rows.append(("scaler", len(inputs.scaler.features), scaler_path))
    encoder_path = sinks.artifact_path(work, "encoder", start, end)
    sinks.write_parquet(inputs.vocab.to_frame(spark), encoder_path)
    rows.append(("encoder", len(inputs.vocab.categories), encoder_path))
    return spark.createDataFrame(rows, "artifact string, rows bigint, path string")


def train_feature_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifiers of the caller's choice, trained on the features that the ETL stored:
    validation AUC of each, and which one was kept.  ``base_rate`` gives every customer
    the same chance, as a floor for the others."""
    stored = etl.run_etl(read_invoice_lines(spark, data_dir), fresh_dir(spark, "feature-table")).data_path
    inputs = inputs_from_features(spark.read.parquet(stored))
    candidates = {
        "logistic_regression": None,
        "decision_tree": DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=5, seed=models.SEED),
        "base_rate": LeafwiseBoostingClassifier(featuresCol="fv", labelCol="label", maxIter=0),
    }
    result = train_and_choose(spark, inputs, fresh_dir(spark, "chosen-model"), candidates)
    rows = {r["split"]: r["count"] for r in inputs.vectors.groupBy("split").count().collect()}
    order = spark.createDataFrame(list(zip(candidates, range(len(candidates)), strict=True)), "model string, position int")
    auc = result.comparison.select("model", "validation_auc", "chosen")
    return order.join(auc, "model", "left").select(
        "model",
        "position",
        F.lit(rows.get("train", 0)).cast("long").alias("train_rows"),
        F.lit(rows.get("validation", 0)).cast("long").alias("validation_rows"),
        "validation_auc",
        (F.col("validation_auc").isNotNull() & F.coalesce("chosen", F.lit(False))).alias("best"),
    )
