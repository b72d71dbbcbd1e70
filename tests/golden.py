"""Small hand-made invoice lines with hand-worked expected results.

All rows are made up for the tests."""

from decimal import Decimal

from attrition.schema import RAW_LINE_SCHEMA

# (InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
#  CustomerID, Country, IsCancelled, TotalPrice)
GOLDEN_LINES = [
    ("1001", "A", "mug", 10, "2020-01-01 09:00:00", "2", 1.0, "UK", False, "20"),
    ("1001", "B", None, 5, "2020-01-01 09:05:00", "4", 1.0, "UK", False, "20"),
    ("1002", "A", "mug", 30, "2020-02-10 12:30:00", "2", 1.0, "UK", False, "60"),
    ("C1003", "A", "mug", -4, "2020-03-02 08:00:00", "2", 1.0, "UK", True, "-8"),
    ("1004", "A", "mug", 25, "2020-05-05 10:00:00", "2", 1.0, "UK", False, "50"),
    ("1005", "B", "jar", 25, "2020-03-20 10:00:00", "4", 2.0, "FR", False, "100"),
    ("1006", "B", "jar", 5, "2020-06-15 10:00:00", "4", 2.0, "FR", False, "20"),
    ("C1007", "B", "jar", -1, "2020-06-30 23:59:00", "4", 2.0, "FR", True, "-4"),
    ("C1008", "A", "mug", -2, "2020-03-28 10:00:00", "2", 3.0, "UK", True, "-4"),
    ("1009", "D", "gift", 3, "2020-02-01 10:00:00", "0", 4.0, "UK", False, "0"),
    ("C1010", "B", "jar", -1, "2020-02-01 11:00:00", "4", 4.0, "UK", True, "-4"),
    ("1011", "A", "mug", 2, "2020-01-15 10:00:00", "2", 5.0, "UK", False, "4"),
    ("C1012", "A", "mug", -2, "2020-01-15 11:00:00", "2", 5.0, "UK", True, "-4"),
    ("1013", "A", "mug", 1, "2019-12-20 10:00:00", "2", None, "UK", False, "2"),
    ("1014", "M", "Manual", 1, "2020-01-20 10:00:00", "99", 1.0, "UK", False, "99"),
    ("1015", "A", "mug", 1, "2020-03-31 10:00:00", "2", 6.0, None, False, "2"),
]


def lines_frame(spark, rows):
    import datetime as dt

    def conv(r):
        return (
            r[0],
            r[1],
            r[2],
            r[3],
            dt.datetime.fromisoformat(r[4]),
            Decimal(r[5]),
            r[6],
            r[7],
            r[8],
            Decimal(r[9]),
        )

    return spark.createDataFrame([conv(r) for r in rows], RAW_LINE_SCHEMA)
