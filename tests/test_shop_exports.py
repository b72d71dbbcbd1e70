"""Exports with quoted line breaks against a reader that goes through each file
character by character.  The lines below are made up."""

import os

from pyspark.sql import functions as F

from attrition.schema import LINE_COLUMNS
from attrition.sources import shop_exports
from attrition.sources.shop_exports import ExportFormat, assemble_records, ingest_shop_exports

FORMATS = {"south": ExportFormat(";", ","), "east": ExportFormat("\t", ".")}


def records_of(lines, separator):
    """(first line, fields, closed) of each record of a file."""
    found, fields, field, quoted, start, at_start = [], [], "", False, None, True
    for number, line in lines:
        if not quoted:
            if line == "":
                continue
            start, fields, field, at_start = number, [], "", True
        i = 0
        while i < len(line):
            c = line[i]
            if quoted:
                if c == '"' and line[i + 1 : i + 2] == '"':
                    field, i = field + '"', i + 1
                elif c == '"':
                    quoted = False
                else:
                    field += c
            elif c == separator:
                fields, field, at_start = [*fields, field], "", True
                i += 1
                continue
            elif c == '"' and at_start:
                quoted = True
            else:
                field += c
            at_start = False
            i += 1
        if quoted:
            field += "\n"
        else:
            found.append((start, [*fields, field]))
    return found


def test_supplied_exports(spark, data_root, tmp_path):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_exports.parquet"))
    got = ingest_shop_exports(table, FORMATS, str(tmp_path / "quarantine")).collect()
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    files = {}
    for r in table.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    expected, bad = {}, set()
    for name, lines in files.items():
        form = FORMATS.get(name.split("_")[0], ExportFormat())
        for start, fields in records_of(lines, form.separator)[1:]:
            expected[name, start] = fields
    assert any("\n" in (r.Description or "") for r in got)
    for r in got:
        fields = expected.pop((r.file_name, r.line_no))
        assert len(fields) == len(LINE_COLUMNS)
        assert r.Description == (fields[2] if fields[2] not in shop_exports.NULL_TOKENS else None)
        assert r.Quantity == int(fields[3])
        mark = FORMATS.get(r.file_name.split("_")[0], ExportFormat()).decimal_mark
        assert float(r.TotalPrice) == float(fields[9].replace(mark, "."))
    closed = {(r.file_name, r.line_no) for r in rejected if r.reason != "unclosed_quote"}
    assert closed == set(expected)


def test_records_do_not_depend_on_chunks(spark):
    lines = ['a,"b', "", 'c""', '",d"x', 'x"y,"z"tail', "", '"open ""', '"",1"",2",3', "plain", '"never', "closed, ", '""']
    rows = [("p", "f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, file_name string, line_no long, line string")
    want = [(start, True) for start, _ in records_of([r[2:] for r in rows], ",")] + [(10, False), (11, False), (12, False)]
    for chunk in (1, 2, 3, 100):
        got = assemble_records(df, ",", chunk).orderBy("line_no").collect()
        assert [(r.line_no, r.closed) for r in got] == want
        assert got[0].text == 'a,"b\n\nc""\n",d"x'
    assert assemble_records(df.where(F.lit(False))).count() == 0
