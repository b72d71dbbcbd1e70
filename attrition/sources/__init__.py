"""Sources and sinks: Parquet tables, the CSV export reader, and writers."""

from attrition.sources.tables import (
    read_churn_scores,
    read_invoice_lines,
    read_retail_export,
    read_table,
    table_path,
)

__all__ = [
    "read_churn_scores",
    "read_invoice_lines",
    "read_retail_export",
    "read_table",
    "table_path",
]
