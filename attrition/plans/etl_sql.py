"""Reference SQL (DuckDB dialect) for the CSV export reports: the same
grammar, null tokens and typing rules as the Spark reader, restated with
DuckDB's regular-expression functions."""

from __future__ import annotations

from attrition.sources.csv_export import FIELD_PATTERN, LINE_PATTERN, NULL_TOKENS, TIMESTAMP_PATTERN

_NULLS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

# DuckDB's expressions know no possessive repetition, and need none.
_LINE, _FIELD = (p.replace("*+", "*") for p in (LINE_PATTERN, FIELD_PATTERN))


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_FIELDS = ",\n    ".join(
    f"""CASE WHEN u{i} IN ({_NULLS}) THEN NULL ELSE u{i} END AS f{i}""" for i in range(10)
)
_UNQUOTED = ",\n    ".join(
    f"""CASE WHEN starts_with(toks[{i + 1}], '"') AND ends_with(toks[{i + 1}], '"') AND length(toks[{i + 1}]) >= 2
      THEN replace(toks[{i + 1}][2:length(toks[{i + 1}]) - 1], '""', '"') ELSE toks[{i + 1}] END AS u{i}"""
    for i in range(10)
)

CLASSIFIED_CTE = f"""
src AS (
  SELECT file_name, line_no, line,
    regexp_full_match(line, {_sql_str(_LINE)}) AS well_formed,
    regexp_extract_all(',' || line, {_sql_str(_FIELD)}, 1) AS toks
  FROM retail_export
),
unq AS (SELECT file_name, line_no, line, well_formed, len(toks) AS n_fields, {_UNQUOTED} FROM src),
fld AS (SELECT file_name, line_no, line, well_formed, n_fields, {_FIELDS} FROM unq),
typed AS (
  SELECT *,
    f0 AS InvoiceNo, f1 AS StockCode, f2 AS Description,
    CASE WHEN regexp_full_match(trim(f3), '[+-]?[0-9]+') THEN TRY_CAST(trim(f3) AS BIGINT) END AS Quantity,
    CASE WHEN regexp_full_match(f4, {_sql_str(TIMESTAMP_PATTERN.strip('^$'))})
         THEN TRY_CAST(replace(f4, 'T', ' ') AS TIMESTAMP) END AS InvoiceDate,
    TRY_CAST(f5 AS DECIMAL(18,3)) AS UnitPrice,
    TRY_CAST(f6 AS DOUBLE) AS CustomerID,
    f7 AS Country,
    CASE f8 WHEN 'True' THEN true WHEN 'False' THEN false END AS IsCancelled,
    TRY_CAST(f9 AS DECIMAL(18,3)) AS TotalPrice
  FROM fld
),
classified AS (
  SELECT *,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN line = '' THEN 'blank'
         WHEN NOT well_formed OR n_fields <> 10
           OR (f3 IS NOT NULL AND Quantity IS NULL) OR (f4 IS NOT NULL AND InvoiceDate IS NULL)
           OR (f5 IS NOT NULL AND UnitPrice IS NULL) OR (f6 IS NOT NULL AND CustomerID IS NULL)
           OR (f8 IS NOT NULL AND IsCancelled IS NULL) OR (f9 IS NOT NULL AND TotalPrice IS NULL)
         THEN 'quarantined'
         ELSE 'parsed' END AS kind
  FROM typed
)"""

CSV_INGEST_SQL = (
    "WITH"
    + CLASSIFIED_CTE
    + """
SELECT file_name, line_no, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
  CustomerID, Country, IsCancelled, TotalPrice
FROM classified WHERE kind = 'parsed'"""
)

CSV_QUARANTINE_REPORT_SQL = (
    "WITH"
    + CLASSIFIED_CTE
    + """
SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'header') AS header,
  count(*) FILTER (WHERE kind = 'blank') AS blank,
  count(*) FILTER (WHERE kind = 'parsed') AS parsed,
  count(*) FILTER (WHERE kind = 'quarantined') AS quarantined
FROM classified GROUP BY file_name"""
)


def _over_csv_lines(sql: str) -> str:
    """Run a statement written over ``invoice_lines`` on the parsed CSV
    export rows instead."""
    body = sql.replace("FROM invoice_lines", "FROM csv_lines")
    assert body.startswith("WITH RECURSIVE")
    return (
        "WITH RECURSIVE"
        + CLASSIFIED_CTE
        + """,
csv_lines AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
    IsCancelled, TotalPrice FROM classified WHERE kind = 'parsed'
),"""
        + body[len("WITH RECURSIVE"):]
    )


def _etl_csv_sql() -> str:
    from attrition.plans.prepare_sql import WINSORIZE_SQL

    return _over_csv_lines(WINSORIZE_SQL)


ETL_JOB_CSV_SQL = _etl_csv_sql()
