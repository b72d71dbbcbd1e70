"""Reference SQL (DuckDB dialect) for the preparation reports: Tukey fences,
clipping, month vocabulary and encoding, time split and scaling.

Built on the feature CTEs of :mod:`attrition.plans.churn_sql`; quantiles use
``quantile_cont`` (linear interpolation between order statistics)."""

from __future__ import annotations

from attrition.plans.churn_sql import churn_sql_prefix
from attrition.schema import FEATURE_COLUMNS, NUMERIC_FEATURES

_FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)

FENCES_CTE = f"""
longf AS (
  SELECT window_id, feature, value FROM (SELECT window_id, {_AS_DOUBLE} FROM features)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_FEATURE_LIST}))
),
quart AS (
  SELECT window_id, feature, count(value) AS n,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM longf GROUP BY window_id, feature
),
fences AS (
  SELECT window_id, feature, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quart
),
wide_fences AS (
  SELECT window_id,
  {", ".join(f"max(CASE WHEN feature = '{c}' THEN lower END) AS {c}__lo, max(CASE WHEN feature = '{c}' THEN upper END) AS {c}__hi" for c in FEATURE_COLUMNS)}
  FROM fences GROUP BY window_id
),
clipped AS (
  SELECT f.CustomerID, f.window_id,
  {", ".join(f"CASE WHEN f.{c} IS NULL THEN NULL WHEN CAST(f.{c} AS DOUBLE) < w.{c}__lo THEN w.{c}__lo WHEN CAST(f.{c} AS DOUBLE) > w.{c}__hi THEN w.{c}__hi ELSE CAST(f.{c} AS DOUBLE) END AS {c}" for c in FEATURE_COLUMNS)},
  f.churn
  FROM features f JOIN wide_fences w USING (window_id)
)"""

VOCAB_CTE = """
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS position, v AS category,
    CASE WHEN v = floor(v) THEN 'month_frecuency_' || CAST(CAST(v AS BIGINT) AS VARCHAR)
         ELSE 'month_frecuency_' || replace(CAST(v AS VARCHAR), '.', '_') END AS column_name
  FROM (SELECT DISTINCT month_frecuency AS v FROM clipped WHERE month_frecuency IS NOT NULL)
),
vlist AS (SELECT coalesce(list(category ORDER BY position), []) AS cats FROM vocab)"""

_NUMERIC_SELECT = ", ".join(f"c.{x}" for x in NUMERIC_FEATURES)

ENCODED_CTE = f"""
encoded AS (
  SELECT c.CustomerID, c.window_id, {_NUMERIC_SELECT}, c.churn,
    list_transform(vlist.cats, lambda v: CASE WHEN c.month_frecuency = v THEN 1.0 ELSE 0.0 END) AS month_onehot
  FROM clipped c, vlist
),
split AS (
  SELECT e.*, CASE WHEN e.window_id < t.T - 1 THEN 'train' WHEN e.window_id = t.T - 1 THEN 'validation' ELSE 'test' END AS split
  FROM encoded e, (SELECT max(window_id) AS T FROM clipped) t
  WHERE e.window_id <= t.T
)"""

_STATS_NUMERIC = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std FROM split WHERE split = 'train'"
    for i, c in enumerate(NUMERIC_FEATURES)
)

STATS_CTE = f"""
stats0 AS (
  {_STATS_NUMERIC}
  UNION ALL
  SELECT {len(NUMERIC_FEATURES)} + v.position AS position, v.column_name AS feature,
    (SELECT avg(s.month_onehot[v.position + 1]) FROM split s WHERE s.split = 'train') AS mean,
    (SELECT stddev_pop(s.month_onehot[v.position + 1]) FROM split s WHERE s.split = 'train') AS std
  FROM vocab v
),
stats AS (
  SELECT CAST(position AS INTEGER) AS position, feature, mean, std,
    CASE WHEN std IS NULL THEN NULL WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM stats0
),
slist AS (
  SELECT coalesce(list(mean ORDER BY position) FILTER (WHERE position >= {len(NUMERIC_FEATURES)}), []) AS means,
         coalesce(list(scale ORDER BY position) FILTER (WHERE position >= {len(NUMERIC_FEATURES)}), []) AS scales
  FROM stats
),
scaled AS (
  SELECT s.CustomerID, s.window_id, s.split,
  {", ".join(f"(s.{c} - (SELECT mean FROM stats WHERE position = {i})) / (SELECT scale FROM stats WHERE position = {i}) AS {c}" for i, c in enumerate(NUMERIC_FEATURES))},
  s.churn,
  list_transform(generate_series(1, len(s.month_onehot)),
    lambda i: (s.month_onehot[i] - slist.means[i]) / slist.scales[i]) AS month_onehot
  FROM split s, slist
)"""

_PREFIX = churn_sql_prefix(3, 3) + ","

TUKEY_BOUNDS_SQL = _PREFIX + FENCES_CTE + "\nSELECT * FROM fences"

WINSORIZE_SQL = _PREFIX + FENCES_CTE + "\nSELECT * FROM clipped"

ONE_HOT_VOCABULARY_SQL = _PREFIX + FENCES_CTE + "," + VOCAB_CTE + "\nSELECT position, category, column_name FROM vocab"

ONE_HOT_ENCODE_SQL = _PREFIX + FENCES_CTE + "," + VOCAB_CTE + "," + ENCODED_CTE + "\nSELECT * FROM encoded"

TEMPORAL_SPLIT_SQL = (
    _PREFIX + FENCES_CTE + "," + VOCAB_CTE + "," + ENCODED_CTE + "\nSELECT CustomerID, window_id, split FROM split"
)

SCALER_STATS_SQL = (
    _PREFIX + FENCES_CTE + "," + VOCAB_CTE + "," + ENCODED_CTE + "," + STATS_CTE + "\nSELECT * FROM stats"
)

STANDARD_SCALE_SQL = (
    _PREFIX + FENCES_CTE + "," + VOCAB_CTE + "," + ENCODED_CTE + "," + STATS_CTE + "\nSELECT * FROM scaled"
)

FEATURE_VECTORS_SQL = (
    _PREFIX
    + FENCES_CTE
    + ","
    + VOCAB_CTE
    + ","
    + ENCODED_CTE
    + ","
    + STATS_CTE
    + "\nSELECT CustomerID, window_id, split, list_concat(["
    + ", ".join(f"coalesce({c}, 0.0)" for c in NUMERIC_FEATURES)
    + "], list_transform(month_onehot, lambda x: coalesce(x, 0.0))) AS features, churn AS label FROM scaled"
)

_STRICT_FEATURES = ["CustomerID", "window_id"] + [
    c for c in FEATURE_COLUMNS if c not in ("return_value_rate", "customer_longevity")
] + ["churn"]

CONTRACT_CHECK_SQL = (
    _PREFIX
    + FENCES_CTE
    + """
SELECT *, violations = 0 AS passed FROM (
  SELECT 'lines' AS stage, 'missing_columns' AS rule, 0 AS violations
  UNION ALL SELECT 'daily', 'missing_columns', 0
  UNION ALL SELECT 'features', 'missing_columns', 0
  UNION ALL SELECT 'lines', 'empty', CASE WHEN (SELECT count(*) FROM clean) = 0 THEN 1 ELSE 0 END
  UNION ALL SELECT 'daily', 'zero_items_net', (SELECT count(*) FROM daily WHERE Items_net = 0)
  UNION ALL SELECT 'daily', 'zero_total_value', (SELECT count(*) FROM daily WHERE Total_value = 0)
  UNION ALL SELECT 'features', 'window_id_below_1', (SELECT count(*) FROM features WHERE window_id < 1)
  UNION ALL SELECT 'features', 'churn_not_binary',
    (SELECT count(*) FROM features WHERE churn IS NULL OR churn NOT IN (0, 1))
  UNION ALL SELECT 'features', 'unexpected_nulls', (SELECT count(*) FROM features WHERE """
    + " OR ".join(f"{c} IS NULL" for c in _STRICT_FEATURES)
    + """)
  UNION ALL SELECT 'clipped', 'row_count_changed',
    abs((SELECT count(*) FROM features) - (SELECT count(*) FROM clipped))
)"""
)
