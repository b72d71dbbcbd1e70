"""Column names and declared schemas shared by every stage."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice line columns, in the order the shop system and the CSV export use.
LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
    "IsCancelled",
    "TotalPrice",
]

MONEY = T.DecimalType(18, 3)

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("IsCancelled", T.BooleanType()),
        T.StructField("TotalPrice", MONEY),
    ]
)

CLEAN_LINE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.DateType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("IsCancelled", T.BooleanType()),
        T.StructField("TotalPrice", MONEY),
    ]
)

DAILY_KEY = ["CustomerID", "InvoiceDate", "Country"]

DAILY_MEASURES = [
    "Invoices",
    "Invoices_canceled",
    "Unique_products_buy",
    "Unique_products_return",
    "Items_buy",
    "Items_return",
    "Items_net",
    "Value_buy",
    "Value_return",
    "Total_value",
]

DAILY_COLUMNS = DAILY_KEY + DAILY_MEASURES

FEATURE_KEY = ["CustomerID", "window_id"]

# The 19 behaviour features, in output order.  The spelling of
# ``month_frecuency`` is kept as the project has always written it.
FEATURE_COLUMNS = [
    "total_products",
    "total_products_buys",
    "value_buys",
    "products_unique_buys",
    "avg_invoice_buy",
    "invoices_buy",
    "total_products_return",
    "value_return",
    "products_unique_return",
    "avg_invoice_return",
    "invoices_return",
    "total_value_obs",
    "total_value_std",
    "return_rate",
    "return_value_rate",
    "recency_days",
    "customer_longevity",
    "avg_days_between_purchases",
    "month_frecuency",
]

LABEL_COLUMN = "churn"

CHURN_FEATURE_COLUMNS = FEATURE_KEY + FEATURE_COLUMNS + [LABEL_COLUMN]

MONTH_COLUMN = "month_frecuency"

# The 18 numeric model inputs: every feature but the month category.
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c != MONTH_COLUMN]

# Features that may legitimately be null in the feature table.
NULLABLE_FEATURES = ["return_value_rate", "customer_longevity"]
