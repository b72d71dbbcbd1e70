"""Reference SQL (DuckDB dialect) for the score-evaluation reports, written
from the metric definitions (pair counting for the AUC) rather than from the
Spark plans; the test suite runs them and compares."""

from __future__ import annotations

BASE_CTE = """
base AS (
  SELECT model, churn AS label, score FROM (
    SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY score_id) AS rn
    FROM churn_scores WHERE split = 'test') WHERE rn = 1 AND score IS NOT NULL
)"""

_VALIDATION_BASE = BASE_CTE.replace("base AS", "vbase AS").replace("split = 'test'", "split = 'validation'")

AUC_CTE = """
counts AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM base GROUP BY model, score
),
tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM counts GROUP BY model),
pairs AS (
  SELECT a.model, sum(a.pos * (coalesce(b.neg_below, 0) + 0.5 * a.neg)) AS num
  FROM counts a JOIN (
    SELECT model, score, sum(neg) OVER (PARTITION BY model ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
    FROM counts) b USING (model, score)
  GROUP BY a.model
),
auc AS (
  SELECT t.model, CAST(t.P AS BIGINT) AS positives, CAST(t.N AS BIGINT) AS negatives,
    CASE WHEN t.P > 0 AND t.N > 0 THEN CAST(coalesce(p.num, 0) AS DOUBLE) / (t.P * t.N) END AS auc
  FROM tot t LEFT JOIN (SELECT model, coalesce(num, 0) AS num FROM pairs) p USING (model)
)"""

ROC_AUC_SQL = "WITH" + BASE_CTE + "," + AUC_CTE + "\nSELECT * FROM auc"

BINARY_CTE = """
pred AS (SELECT model, label, score, CAST(score > 0.5 AS INTEGER) AS prediction FROM base),
bm AS (
  SELECT model,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM pred GROUP BY model
),
bmr AS (
  SELECT model, tp, fp, tn, fn,
    CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
    CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM bm
)"""

BINARY_METRICS_SQL = "WITH" + BASE_CTE + "," + BINARY_CTE + "\nSELECT * FROM bmr"

THRESHOLD_METRICS_SQL = (
    "WITH"
    + BASE_CTE
    + """,
th AS (SELECT unnest([0.3, 0.5, 0.95]) AS threshold),
c AS (
  SELECT model, threshold,
    count(*) FILTER (WHERE label = 1 AND score > threshold) AS tp,
    count(*) FILTER (WHERE label = 0 AND score > threshold) AS fp,
    count(*) FILTER (WHERE label = 0 AND NOT score > threshold) AS tn,
    count(*) FILTER (WHERE label = 1 AND NOT score > threshold) AS fn
  FROM base, th GROUP BY model, threshold
)
SELECT model, CAST(threshold AS DOUBLE) AS threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END
FROM c"""
)

CONFUSION_CTE = """
pred AS (SELECT model, label, CAST(score > 0.5 AS INTEGER) AS prediction FROM base),
cls AS (SELECT DISTINCT model, label AS c FROM pred UNION SELECT DISTINCT model, prediction FROM pred),
cm AS (
  SELECT a.model, a.c AS actual, b.c AS predicted,
    (SELECT count(*) FROM pred p WHERE p.model = a.model AND p.label = a.c AND p.prediction = b.c) AS rows
  FROM cls a JOIN cls b USING (model)
)"""

CONFUSION_MATRIX_SQL = "WITH" + BASE_CTE + "," + CONFUSION_CTE + "\nSELECT * FROM cm"

CLASSIFICATION_REPORT_SQL = (
    "WITH"
    + BASE_CTE
    + ","
    + CONFUSION_CTE
    + """,
per AS (
  SELECT k.model, CAST(k.c AS VARCHAR) AS entry,
    (SELECT count(*) FROM pred p WHERE p.model = k.model AND p.label = k.c AND p.prediction = k.c) AS tp,
    (SELECT count(*) FROM pred p WHERE p.model = k.model AND p.prediction = k.c) AS pp,
    (SELECT count(*) FROM pred p WHERE p.model = k.model AND p.label = k.c) AS sup
  FROM cls k
),
cr AS (
  SELECT model, entry,
    CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
    CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS recall,
    CASE WHEN pp + sup > 0 THEN 2 * tp / (pp + sup) ELSE 0.0 END AS f1_score,
    sup AS support
  FROM per
),
n AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS correct FROM pred GROUP BY model)
SELECT model, entry, precision, recall, f1_score, support FROM cr
UNION ALL SELECT model, 'accuracy', NULL, NULL, correct / n, n FROM n
UNION ALL SELECT cr.model, 'macro avg', avg(precision), avg(recall), avg(f1_score), any_value(n.n)
  FROM cr JOIN n USING (model) GROUP BY cr.model
UNION ALL SELECT cr.model, 'weighted avg', sum(precision * support) / any_value(n.n),
  sum(recall * support) / any_value(n.n), sum(f1_score * support) / any_value(n.n), any_value(n.n)
  FROM cr JOIN n USING (model) GROUP BY cr.model"""
)

MODEL_RANK = """CASE model WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
  WHEN 'boosted_depthwise' THEN 2 WHEN 'boosted_leafwise' THEN 3 ELSE 4 END"""

MODEL_LEADERBOARD_SQL = (
    "WITH"
    + BASE_CTE
    + ","
    + AUC_CTE
    + ","
    + BINARY_CTE
    + f"""
SELECT a.model,
  CAST(row_number() OVER (ORDER BY a.auc DESC NULLS LAST, {MODEL_RANK.replace('model', 'a.model')}, a.model) AS INTEGER) AS rank,
  a.auc, b.accuracy, b.precision, b.recall, b.f1
FROM auc a JOIN bmr b USING (model)"""
)

_VAUC = AUC_CTE.replace("FROM base GROUP BY model, score", "FROM vbase GROUP BY model, score")

BEST_MODEL_CHOICE_SQL = (
    "WITH"
    + _VALIDATION_BASE
    + ","
    + _VAUC
    + f"""
SELECT model, auc AS validation_auc FROM auc WHERE auc IS NOT NULL
ORDER BY auc DESC, {MODEL_RANK}, model LIMIT 1"""
)

BEST_MODEL_CONFUSION_SQL = (
    "WITH"
    + _VALIDATION_BASE
    + ","
    + _VAUC
    + ", best AS (SELECT model FROM auc WHERE auc IS NOT NULL ORDER BY auc DESC, "
    + MODEL_RANK
    + ", model LIMIT 1),"
    + BASE_CTE.replace("base AS", "tbase AS")
    + ", base AS (SELECT * FROM tbase WHERE model IN (SELECT model FROM best)),"
    + CONFUSION_CTE
    + "\nSELECT * FROM cm"
)

PREDICT_CLASSES_SQL = """
SELECT score_id, model, CustomerID, window_id, split, score,
  CASE WHEN score IS NULL THEN NULL ELSE CAST(score > 0.5 AS INTEGER) END AS prediction
FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY score_id) AS rn FROM churn_scores)
WHERE rn = 1"""

ROC_CURVE_SQL = (
    "WITH"
    + BASE_CTE
    + """,
c AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM base GROUP BY model, score
),
t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY model),
cum AS (
  SELECT c.*,
    sum(pos) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
    sum(neg) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
    row_number() OVER (PARTITION BY model ORDER BY score DESC) AS rn,
    lead(pos) OVER (PARTITION BY model ORDER BY score DESC) AS npos,
    lead(neg) OVER (PARTITION BY model ORDER BY score DESC) AS nneg
  FROM c
),
kept AS (
  SELECT cum.*, t.P, t.N FROM cum JOIN t USING (model)
  WHERE t.P > 0 AND t.N > 0 AND (rn = 1 OR npos IS NULL OR NOT (pos = npos AND neg = nneg))
)
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM (SELECT DISTINCT model FROM kept)
UNION ALL
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY score DESC) AS INTEGER), score, fp / N, tp / P FROM kept"""
)

MODEL_CALIBRATION_SQL = (
    "WITH"
    + BASE_CTE
    + """
SELECT model, CAST(bin AS INTEGER) AS bin, bin / 10.0 AS bin_low, (bin + 1) / 10.0 AS bin_high,
  count(*) AS rows, avg(score) AS mean_score, avg(CAST(label AS DOUBLE)) AS churn_rate,
  avg(CAST(label AS DOUBLE)) - avg(score) AS gap
FROM (SELECT *, least(greatest(floor(score * 10), 0), 9) AS bin FROM base)
GROUP BY model, bin"""
)
