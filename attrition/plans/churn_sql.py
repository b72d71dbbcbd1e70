"""Reference SQL (DuckDB dialect) for the churn-feature reports.

These statements restate what each report returns in plain SQL over the
``invoice_lines`` table, independently of the Spark plans; the test suite
runs them in DuckDB and compares.  The calendar uses a recursive CTE that
adds months to the previous start, which is how the window rules are
stated.
"""

from __future__ import annotations

EXCLUDED = "('Manual', 'Discount', 'This is a test product.')"

CLEAN_CTE = f"""
clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CAST(InvoiceDate AS DATE) AS InvoiceDate, UnitPrice,
         CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS CustomerID,
         Country, IsCancelled, TotalPrice
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
    AND NOT coalesce(Description IN {EXCLUDED}, false)
)"""

DAILY_GROUPS_CTE = """
daily_groups AS (
  SELECT CustomerID, InvoiceDate, Country,
    count(DISTINCT InvoiceNo) FILTER (WHERE NOT starts_with(InvoiceNo, 'C')) AS Invoices,
    count(DISTINCT InvoiceNo) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS Invoices_canceled,
    count(DISTINCT StockCode) FILTER (WHERE Quantity > 0) AS Unique_products_buy,
    count(DISTINCT StockCode) FILTER (WHERE Quantity < 0) AS Unique_products_return,
    CAST(sum(CASE WHEN Quantity > 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Items_buy,
    CAST(sum(CASE WHEN Quantity < 0 THEN Quantity ELSE 0 END) AS BIGINT) AS Items_return,
    CAST(sum(Quantity) AS BIGINT) AS Items_net,
    CAST(sum(CASE WHEN TotalPrice > 0 THEN TotalPrice ELSE 0 END) AS DECIMAL(28,3)) AS Value_buy,
    CAST(sum(CASE WHEN TotalPrice < 0 THEN TotalPrice ELSE 0 END) AS DECIMAL(28,3)) AS Value_return,
    CAST(sum(TotalPrice) AS DECIMAL(28,3)) AS Total_value
  FROM clean
  WHERE Country IS NOT NULL AND InvoiceDate IS NOT NULL
  GROUP BY CustomerID, InvoiceDate, Country
)"""

DAILY_CTE = """
daily AS (
  SELECT * FROM daily_groups WHERE Items_net <> 0 AND Total_value <> 0
)"""


def _calendar_cte(o: int, c: int) -> str:
    return f"""
bounds AS (SELECT min(InvoiceDate) AS d0, max(InvoiceDate) AS d1 FROM daily),
starts(k, obs_ini) AS (
  SELECT 1, d0 FROM bounds WHERE d0 IS NOT NULL
  UNION ALL
  SELECT k + 1, CAST(obs_ini + INTERVAL {o} MONTH AS DATE)
  FROM starts, bounds WHERE obs_ini <= d1
),
calendar AS (
  SELECT CAST(k AS INTEGER) AS window_id, obs_ini,
         CAST(CAST(obs_ini + INTERVAL {o} MONTH AS DATE) - 1 AS DATE) AS obs_end,
         CAST(obs_ini + INTERVAL {o} MONTH AS DATE) AS churn_ini,
         CAST(CAST(CAST(obs_ini + INTERVAL {o} MONTH AS DATE) + INTERVAL {c} MONTH AS DATE) - 1 AS DATE) AS churn_end
  FROM starts, bounds
  WHERE CAST(CAST(CAST(obs_ini + INTERVAL {o} MONTH AS DATE) + INTERVAL {c} MONTH AS DATE) - 1 AS DATE) <= d1
)"""


ASSIGN_CTE = """
obs AS (
  SELECT c.window_id, d.* FROM daily d JOIN calendar c
    ON d.InvoiceDate BETWEEN c.obs_ini AND c.obs_end
),
lab AS (
  SELECT c.window_id, d.* FROM daily d JOIN calendar c
    ON d.InvoiceDate BETWEEN c.churn_ini AND c.churn_end
  WHERE d.Items_net > 0
)"""


def _features_ctes(threshold: str) -> str:
    return f"""
months AS (
  SELECT window_id, CustomerID, month(InvoiceDate) AS m, count(*) AS n FROM obs GROUP BY ALL
),
top_month AS (
  SELECT window_id, CustomerID, m FROM (
    SELECT *, row_number() OVER (PARTITION BY window_id, CustomerID ORDER BY n DESC, m ASC) AS rn
    FROM months) WHERE rn = 1
),
tot AS (
  SELECT window_id, CustomerID,
    CAST(sum(Items_net) AS BIGINT) AS total_products,
    CAST(sum(Items_buy) AS BIGINT) AS total_products_buys,
    CAST(sum(Value_buy) AS DECIMAL(38,3)) AS value_buys,
    count(DISTINCT Unique_products_buy) AS products_unique_buys,
    CAST(sum(Invoices) AS BIGINT) AS invoices_buy,
    count(DISTINCT Items_return) AS total_products_return,
    CAST(sum(Value_return) AS DECIMAL(38,3)) AS value_return,
    count(DISTINCT Unique_products_return) AS products_unique_return,
    CAST(sum(Invoices_canceled) AS BIGINT) AS invoices_return,
    CAST(sum(Total_value) AS DECIMAL(38,3)) AS total_value_obs,
    stddev_pop(CAST(Total_value AS DOUBLE)) AS total_value_std,
    min(InvoiceDate) AS first_day, max(InvoiceDate) AS last_day,
    count(DISTINCT InvoiceDate) AS n_days
  FROM obs GROUP BY window_id, CustomerID
),
spend AS (
  SELECT window_id, CustomerID, CAST(sum(Total_value) AS DECIMAL(38,3)) AS value_churn,
         count(*) AS label_days
  FROM lab GROUP BY window_id, CustomerID
),
anchors AS (
  SELECT c.window_id,
    (SELECT max(InvoiceDate) FROM obs WHERE obs.window_id = c.window_id) AS obs_last,
    (SELECT max(InvoiceDate) FROM lab WHERE lab.window_id = c.window_id) AS label_last
  FROM calendar c
),
labelled AS (
  SELECT t.CustomerID, t.window_id,
    t.total_products, t.total_products_buys, t.value_buys, t.products_unique_buys,
    CASE WHEN t.invoices_buy > 0 THEN CAST(t.value_buys AS DOUBLE) / t.invoices_buy ELSE 0.0 END AS avg_invoice_buy,
    t.invoices_buy,
    t.total_products_return, t.value_return, t.products_unique_return,
    CASE WHEN t.invoices_return > 0 THEN CAST(t.value_return AS DOUBLE) / t.invoices_return ELSE 0.0 END AS avg_invoice_return,
    t.invoices_return,
    t.total_value_obs, t.total_value_std,
    CASE WHEN t.total_products_buys > 0 THEN CAST(t.total_products_return AS DOUBLE) / t.total_products_buys END AS return_rate,
    CASE WHEN t.value_buys > 0 THEN CAST(t.value_return AS DOUBLE) / CAST(t.value_buys AS DOUBLE) END AS return_value_rate,
    CAST(a.obs_last - t.last_day AS INTEGER) AS recency_days,
    CAST(a.label_last - t.first_day AS INTEGER) AS customer_longevity,
    CAST(CASE WHEN t.n_days > 1 THEN floor((t.last_day - t.first_day) / (t.n_days - 1))
              ELSE a.obs_last - t.last_day END AS INTEGER) AS avg_days_between_purchases,
    CAST(tm.m AS INTEGER) AS month_frecuency,
    CASE WHEN s.value_churn IS NULL THEN 1
         WHEN s.value_churn <= CAST({threshold} AS DECIMAL(10,4)) * t.total_value_obs THEN 1
         ELSE 0 END AS churn,
    s.value_churn
  FROM tot t
  JOIN anchors a USING (window_id)
  JOIN top_month tm USING (window_id, CustomerID)
  LEFT JOIN spend s USING (window_id, CustomerID)
),
features AS (
  SELECT * EXCLUDE (value_churn) FROM labelled WHERE total_products_buys > 0
)"""


def churn_sql_prefix(o: int = 3, c: int = 3, threshold: str = "0.2") -> str:
    """``WITH RECURSIVE`` prefix defining clean, daily, calendar, obs, lab
    and the feature CTEs for the given window lengths."""
    return (
        "WITH RECURSIVE"
        + CLEAN_CTE
        + ","
        + DAILY_GROUPS_CTE
        + ","
        + DAILY_CTE
        + ","
        + _calendar_cte(o, c)
        + ","
        + ASSIGN_CTE
        + ","
        + _features_ctes(threshold)
        + "\n"
    )


_P33 = churn_sql_prefix(3, 3)

CLEAN_TRANSACTIONS_SQL = "WITH" + CLEAN_CTE + "\nSELECT * FROM clean"

PERIOD_BOUNDS_SQL = (
    "WITH"
    + CLEAN_CTE
    + "\nSELECT strftime(min(InvoiceDate), '%Y%m') AS period_start, "
    "strftime(max(InvoiceDate), '%Y%m') AS period_end FROM clean"
)

DAILY_ROLLUP_SQL = "WITH" + CLEAN_CTE + "," + DAILY_GROUPS_CTE + "," + DAILY_CTE + "\nSELECT * FROM daily"

CLEANING_REPORT_SQL = f"""
WITH {CLEAN_CTE.strip()}, {DAILY_GROUPS_CTE.strip()},
raw AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE CustomerID IS NULL OR isnan(CustomerID)) AS no_customer,
    count(*) FILTER (WHERE NOT (CustomerID IS NULL OR isnan(CustomerID))
                       AND coalesce(Description IN {EXCLUDED}, false)) AS excluded
  FROM invoice_lines
),
nc AS (SELECT count(*) FILTER (WHERE Country IS NULL) AS null_country FROM clean),
g AS (SELECT count(*) AS groups, count(*) FILTER (WHERE Items_net = 0 OR Total_value = 0) AS net_zero FROM daily_groups)
SELECT 'no_customer' AS rule, 'line' AS unit, no_customer AS removed, total - no_customer AS remaining FROM raw
UNION ALL SELECT 'excluded_description', 'line', excluded, total - no_customer - excluded FROM raw
UNION ALL SELECT 'null_group_key', 'line', null_country, total - no_customer - excluded - null_country FROM raw, nc
UNION ALL SELECT 'net_zero_day', 'daily_row', net_zero, groups - net_zero FROM g
"""

WINDOW_CALENDAR_SQL = _P33 + "SELECT * FROM calendar"

WINDOW_ASSIGNMENT_SQL = (
    _P33
    + "SELECT window_id, 'observation' AS role, CustomerID, InvoiceDate, Country FROM obs "
    "UNION ALL SELECT window_id, 'label', CustomerID, InvoiceDate, Country FROM lab"
)

WINDOW_ANCHORS_SQL = _P33 + "SELECT window_id, obs_last, label_last FROM anchors"

WINDOW_POPULATION_SQL = (
    _P33
    + "SELECT window_id, CustomerID, count(*) AS daily_rows, count(DISTINCT InvoiceDate) AS active_days "
    "FROM obs GROUP BY window_id, CustomerID"
)

PURCHASE_FEATURES_SQL = (
    _P33
    + "SELECT CustomerID, window_id, total_products, total_products_buys, value_buys, "
    "products_unique_buys, avg_invoice_buy, invoices_buy FROM features"
)

RETURN_FEATURES_SQL = (
    _P33
    + "SELECT CustomerID, window_id, total_products_return, value_return, products_unique_return, "
    "avg_invoice_return, invoices_return, return_rate, return_value_rate FROM features"
)

VALUE_FEATURES_SQL = _P33 + "SELECT CustomerID, window_id, total_value_obs, total_value_std FROM features"

TIME_FEATURES_SQL = (
    _P33
    + "SELECT CustomerID, window_id, recency_days, customer_longevity, "
    "avg_days_between_purchases, month_frecuency FROM features"
)

LABEL_WINDOW_SPEND_SQL = _P33 + "SELECT window_id, CustomerID, value_churn, label_days FROM spend"

ABSENT_CUSTOMERS_SQL = (
    _P33
    + "SELECT t.window_id, t.CustomerID FROM tot t "
    "WHERE NOT EXISTS (SELECT 1 FROM spend s WHERE s.window_id = t.window_id AND s.CustomerID = t.CustomerID)"
)

CHURN_LABELS_SQL = _P33 + "SELECT window_id, CustomerID, total_value_obs, value_churn, churn FROM labelled"

RETURNS_ONLY_CUSTOMERS_SQL = (
    _P33 + "SELECT window_id, CustomerID, value_return, total_value_obs FROM tot WHERE total_products_buys = 0"
)

CHURN_FEATURES_SQL = _P33 + "SELECT * FROM features"

CHURN_FEATURES_OVERLAP_SQL = churn_sql_prefix(2, 5) + "SELECT * FROM features"

CHURN_FEATURES_YEARLY_SQL = churn_sql_prefix(12, 6) + "SELECT * FROM features"

CHURN_RATE_BY_WINDOW_SQL = (
    _P33
    + """SELECT c.window_id, c.obs_ini, c.churn_end,
  count(f.CustomerID) AS customers,
  coalesce(sum(f.churn), 0) AS churned,
  CASE WHEN count(f.CustomerID) > 0 THEN coalesce(sum(f.churn), 0) / count(f.CustomerID) END AS churn_rate
FROM calendar c LEFT JOIN features f USING (window_id)
GROUP BY c.window_id, c.obs_ini, c.churn_end"""
)

CHURN_RATE_BY_THRESHOLD_SQL = (
    _P33
    + """, th(threshold) AS (VALUES (0.0), (0.2), (0.5), (1.0))
SELECT l.window_id, CAST(th.threshold AS DOUBLE) AS threshold, count(*) AS customers,
  count(*) FILTER (WHERE l.value_churn IS NULL
     OR l.value_churn <= CAST(th.threshold AS DECIMAL(10,4)) * l.total_value_obs) AS churned,
  churned / customers AS churn_rate
FROM labelled l, th WHERE l.total_products_buys > 0
GROUP BY l.window_id, th.threshold"""
)

CUSTOMER_CHURN_HISTORY_SQL = (
    _P33
    + """SELECT CustomerID, count(*) AS windows, CAST(sum(churn) AS BIGINT) AS windows_churned,
  min(window_id) AS first_window, max(window_id) AS last_window,
  CAST(sum(total_value_obs) AS DECIMAL(38,3)) AS total_value_obs,
  sum(churn) / count(*) AS churn_rate, arg_max(churn, window_id) AS last_churn
FROM features GROUP BY CustomerID"""
)

CUSTOMER_WINDOW_TRAJECTORY_SQL = (
    _P33
    + """SELECT CustomerID, window_id,
  CAST(row_number() OVER w AS INTEGER) AS window_seq, churn, total_value_obs,
  lag(window_id) OVER w AS prev_window_id, lag(churn) OVER w AS prev_churn,
  lag(total_value_obs) OVER w AS prev_total_value_obs,
  total_value_obs - lag(total_value_obs) OVER w AS value_change,
  coalesce(lag(window_id) OVER w = window_id - 1, false) AS consecutive
FROM features
WINDOW w AS (PARTITION BY CustomerID ORDER BY window_id)"""
)

CHURN_BY_COUNTRY_SQL = (
    _P33
    + """, home AS (
  SELECT window_id, CustomerID, trim(Country, ' ') AS country FROM obs
  QUALIFY row_number() OVER (PARTITION BY window_id, CustomerID ORDER BY InvoiceDate, trim(Country, ' ')) = 1
)
SELECT window_id, country, count(*) AS customers, CAST(sum(churn) AS BIGINT) AS churned, sum(churn) / count(*) AS churn_rate
FROM features JOIN home USING (window_id, CustomerID) GROUP BY window_id, country"""
)

COHORT_RETENTION_SQL = (
    "WITH"
    + CLEAN_CTE
    + ","
    + DAILY_GROUPS_CTE
    + ","
    + DAILY_CTE
    + """,
buys AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m, Total_value FROM daily WHERE Items_net > 0),
born AS (SELECT CustomerID, min(m) AS cohort_month FROM buys GROUP BY CustomerID),
sizes AS (SELECT cohort_month, count(*) AS customers FROM born GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, customers,
    unnest(range(0, date_diff('month', cohort_month, (SELECT max(m) FROM buys)) + 1)) AS month_offset
  FROM sizes
),
spent AS (
  SELECT cohort_month, date_diff('month', cohort_month, m) AS month_offset, count(DISTINCT CustomerID) AS active, sum(Total_value) AS v
  FROM buys JOIN born USING (CustomerID) GROUP BY ALL
)
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, customers, coalesce(active, 0) AS active,
  coalesce(active, 0) / customers AS retention, CAST(coalesce(v, 0) AS DECIMAL(38,3)) AS total_value
FROM grid LEFT JOIN spent USING (cohort_month, month_offset)"""
)


def _feature_drift_sql() -> str:
    from attrition.schema import FEATURE_COLUMNS

    wide = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURE_COLUMNS)
    quartiles = "quantile_cont(value, 0.25), quantile_cont(value, 0.5), quantile_cont(value, 0.75)"
    return (
        _P33
        + f""", wide AS (SELECT window_id, {wide} FROM features),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURE_COLUMNS)}))),
own(window_id, feature, n, mean, q1, median, q3) AS (
  SELECT window_id, feature, count(value), avg(value), {quartiles} FROM long GROUP BY window_id, feature
),
train(feature, train_mean, train_q1, train_median, train_q3) AS (
  SELECT feature, avg(value), {quartiles} FROM long
  WHERE window_id < (SELECT max(window_id) FROM features) - 1 GROUP BY feature
)
SELECT window_id, feature, n, mean, q1, median, q3, train_mean, train_q1, train_median, train_q3,
  median < train_q1 OR median > train_q3 AS drifted
FROM own LEFT JOIN train USING (feature)"""
    )


FEATURE_DRIFT_SQL = _feature_drift_sql()
