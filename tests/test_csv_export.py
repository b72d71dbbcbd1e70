"""CSV export parsing on made-up export lines, including deliberately
broken ones."""

import datetime as dt
from decimal import Decimal

from attrition.session import cut_lineage
from attrition.sources import csv_export

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,IsCancelled,TotalPrice"

# Made-up export file: valid, quoted, null-token and broken lines.
LINES = [
    HEADER,
    '1,A,"MUG, RED",2,2023-10-07 08:54:00,1.30,17850.0,United Kingdom,False,2.60',
    '2,B,"SAY ""HI"" ",1,2023-10-07T09:00:00,2.00,NA,France ,True,-2.00',
    "",
    "3,C,NA,1,,0.50,null,Spain,False,0.50",
    "4,D,x,l2x,2023-10-07 09:00:00,1.00,1.0,UK,False,1.00",
    "5,E,x,1,04/03/2022 10:15,1.00,1.0,UK,False,1.00",
    "6,F,x,1,2023-10-07 09:00:00,1.00,1.0,UK",
    HEADER,
    '7,G,"open quote,1,2023-10-07 09:00:00,1.00,1.0,UK,False,1.00',
    "8,,x,1,2023-10-07 09:00:00,1.00,NaN,UK,False,1.00",
    "9,H,x,1,2023-10-07 09:00:00,1.00,1.0,UK,maybe,1.00",
]


def classified(spark):
    rows = [("f1.csv", i + 1, line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, csv_export.EXPORT_LINE_SCHEMA)
    return csv_export.parse_export_lines(df)


def test_kinds_and_reasons(spark):
    got = {r.line_no: (r.kind, r.reason) for r in classified(spark).collect()}
    assert got[1] == ("header", None)
    assert got[2] == ("parsed", None)
    assert got[3] == ("parsed", None)
    assert got[4] == ("blank", None)
    assert got[5] == ("parsed", None)
    assert got[6] == ("quarantined", "bad_Quantity")
    assert got[7] == ("quarantined", "bad_InvoiceDate")
    assert got[8] == ("quarantined", "field_count")
    assert got[9][0] == "quarantined"
    assert got[10] == ("quarantined", "malformed_quotes")
    assert got[11] == ("parsed", None)
    assert got[12] == ("quarantined", "bad_IsCancelled")


def test_values(spark):
    rows = {r.line_no: r for r in csv_export.parsed_lines(classified(spark)).collect()}
    r2, r3, r5, r11 = rows[2], rows[3], rows[5], rows[11]
    assert r2.Description == "MUG, RED" and r2.Quantity == 2 and r2.CustomerID == 17850.0
    assert r2.InvoiceDate == dt.datetime(2023, 10, 7, 8, 54) and r2.UnitPrice == Decimal("1.300")
    assert r3.Description == 'SAY "HI" ' and r3.CustomerID is None and r3.Country == "France "
    assert r3.IsCancelled is True and r3.TotalPrice == Decimal("-2.000")
    assert r3.InvoiceDate == dt.datetime(2023, 10, 7, 9, 0)
    assert r5.Description is None and r5.InvoiceDate is None and r5.CustomerID is None
    assert r11.StockCode is None and r11.CustomerID is None


def test_report_law(spark):
    rep = csv_export.quarantine_report(classified(spark)).first()
    assert rep.lines == len(LINES)
    assert rep.lines == rep.header + rep.blank + rep.parsed + rep.quarantined
    assert (rep.header, rep.blank, rep.parsed) == (1, 1, 4)


def test_read_files_round_trip(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "m1.csv").write_text("\n".join(LINES) + "\n")
    (folder / "m2.csv").write_text("\n".join(LINES[:3]) + "\n")
    lines = csv_export.read_export_files(spark, str(folder))
    assert lines.count() == len(LINES) + 3
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert got[("m1.csv", 2)] == LINES[1] and got[("m2.csv", 3)] == LINES[2]
    parsed = csv_export.parsed_lines(csv_export.parse_export_lines(lines))
    assert parsed.count() == 4 + 2


def test_columns_follow_the_header(spark):
    """Made-up files with the columns in another order, with one more column,
    and with a header that lacks one."""
    names = HEADER.split(",")
    values = LINES[1].replace('"MUG, RED"', "MUG").split(",")
    turned = [",".join(["Till", *reversed(names)]), ",".join(["", *reversed(values)]), ",".join(reversed(values))]
    lacking = [",".join(names[1:]), ",".join(values[1:]), ""]
    files = {"plain": [HEADER, ",".join(values)], "turned": turned, "lacking": lacking}
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    done = csv_export.parse_export_lines(spark.createDataFrame(rows, csv_export.EXPORT_LINE_SCHEMA))
    kinds = {(r.file_name, r.line_no): (r.kind, r.reason) for r in done.collect()}
    assert kinds["turned", 2] == ("parsed", None) and kinds["turned", 3] == ("quarantined", "field_count")
    assert kinds["lacking", 1] == kinds["lacking", 2] == ("quarantined", "bad_header")
    assert kinds["lacking", 3] == ("blank", None)
    parsed = {r.file_name: tuple(r)[2:] for r in csv_export.parsed_lines(done).collect()}
    assert parsed["plain"] == parsed["turned"] and parsed["plain"][0] == "1"


def test_line_numbers_survive_file_splits(spark, tmp_path):
    # Made-up lines; small split size forces several splits per file.
    folder = tmp_path / "big"
    folder.mkdir()
    lines = [f"{i},X,item {i},1,2023-10-07 09:00:00,1.00,1.0,UK,False,1.00" for i in range(1, 4001)]
    lines[10] = ""
    (folder / "a.csv").write_text("\n".join([LINES[0]] + lines) + "\n")
    (folder / "b.csv").write_text("\n".join([LINES[0]] + lines[:50]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = csv_export.read_export_files(spark, str(folder))
        assert got.rdd.getNumPartitions() > 2
        rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 1 + 4000 + 1 + 50
    assert rows[("a.csv", 1)] == LINES[0]
    assert all(rows[("a.csv", i + 2)] == lines[i] for i in range(4000))
    assert all(rows[("b.csv", i + 2)] == lines[i] for i in range(50))


def test_very_long_quoted_fields(spark):
    """Made-up lines: a megabyte of text, and one of doubled quotes."""
    long = {1: "word, " * 180_000, 2: '"' * 500_000, 3: 'x"' * 300_000}
    lines = [f'{i},A,"{text.replace(chr(34), chr(34) * 2)}",1,2023-10-07 09:00:00,1.00,1.0,UK,False,1.00' for i, text in long.items()]
    rows = [("f.csv", i + 1, line) for i, line in enumerate([HEADER, *lines])]
    classified = cut_lineage(csv_export.parse_export_lines(spark.createDataFrame(rows, csv_export.EXPORT_LINE_SCHEMA)))
    parsed = csv_export.parsed_lines(classified)
    assert {int(r.InvoiceNo): r.Description for r in parsed.collect()} == long


def test_files_of_equal_names_keep_their_own_columns(spark, tmp_path):
    names, values = HEADER.split(","), "7,STOCK,x,1,2023-10-07 09:00:00,1.00,1.0,UK,False,1.00".split(",")
    for folder, turn in (("a", 1), ("b", -1)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "march.csv").write_text(f"{','.join(names[::turn])}\n{','.join(values[::turn])}\n,\n")
    lines = csv_export.read_export_files(spark, str(tmp_path), {"recursiveFileLookup": "true"})
    done = csv_export.parse_export_lines(lines)
    assert [(r.InvoiceNo, r.StockCode) for r in csv_export.parsed_lines(done).collect()] == [("7", "STOCK")] * 2
    assert csv_export.quarantined_lines(done).select("file_path").distinct().count() == 2
    assert csv_export.quarantine_report(done).count() == 2
