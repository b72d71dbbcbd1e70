"""Reader for exports whose quoted fields may hold line breaks.

Shops write their exports with separators and decimal marks of their own, and a
description can go over many lines.  Which lines belong to one record depends on all
quotes before them, yet no task reads a whole file:

* for each line, two patterns tell whether a quoted field is open at its end: one if
  the line begins outside quotes, one if it begins inside;
* a line can thus only set that state, keep it or turn it over, so stretches of
  ``CHUNK`` lines are worked out by themselves, each for both ways it may begin;
* the states at the beginnings of the stretches, one row for each, complete them.

Records are then split into fields and typed like those of
``attrition.sources.csv_export``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.schema import LINE_COLUMNS
from attrition.session import cut_lineage
from attrition.sources.csv_export import NULL_TOKENS, read_export_files, typed_fields

#: Lines of a file that are read in order by one task.
CHUNK = 50_000
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
_MONEY_AND_IDS = ["UnitPrice", "CustomerID", "TotalPrice"]


class ExportFormat(NamedTuple):
    """How a shop writes numbers and separates fields (one character each)."""

    separator: str = ","
    decimal_mark: str = "."


def _plain(separator: str) -> str:
    """Characters up to the next separator."""
    return rf"[^\x{ord(separator):02X}]*+"


def _ends_open(line: Column, separator: str) -> Column:
    """Whether a quoted field is open after ``line``, which begins a field."""
    mark, rest = rf"\x{ord(separator):02X}", _plain(separator)
    return line.rlike(rf'\A(?:(?:{_QUOTED}"{rest}|(?!"){rest}){mark})*+{_QUOTED}\z')


def assemble_records(lines: DataFrame, separator: str = ",", chunk: int = CHUNK) -> DataFrame:
    """(file_path, file_name, line_no, text, closed) for every record of
    ``(file_path, file_name, line_no, line)`` rows; ``line_no`` is its first line.

    Empty lines between records are left out.  When a file stops inside a quoted
    field, each line of its last record comes by itself, with ``closed`` false, as
    that may be the rest of the file.
    """
    from_outside, from_inside = _ends_open(F.col("line"), separator), _ends_open(F.concat(F.lit('"'), "line"), separator)
    rows = lines.withColumn("chunk", F.expr(f"line_no div {chunk}")).withColumn("open0", from_outside).withColumn("open1", from_inside)
    rows = cut_lineage(rows, "quotes")

    # The last line that sets the state, and how often it was turned over since.
    set_to = F.when(F.col("open0") == F.col("open1"), F.col("open0"))
    turned = (F.col("open0") & ~F.col("open1")).cast("int")
    upto = Window.partitionBy("file_path", "chunk").orderBy("line_no")
    rows = rows.withColumn("turns", F.sum(turned).over(upto))
    rows = rows.withColumn("last_set", F.last(F.when(set_to.isNotNull(), F.struct(set_to.alias("open"), "turns")), True).over(upto))

    def after(begin: Column) -> Column:
        since = F.col("turns") - F.coalesce("last_set.turns", F.lit(0))
        return F.coalesce("last_set.open", begin) != (since % 2 == 1)

    rows = rows.withColumn("after0", after(F.lit(False))).withColumn("after1", after(F.lit(True)))
    ends = rows.groupBy("file_path", "chunk").agg(F.max_by(F.struct("after0", "after1"), "line_no").alias("end"))
    # One row for each chunk of a file.
    by_file = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    step = lambda was, end: F.when(was, end["after1"]).otherwise(end["after0"])
    begins = ends.select("file_path", "chunk", F.aggregate(F.collect_list("end").over(by_file), F.lit(False), step).alias("begin"))
    rows = rows.join(begins, ["file_path", "chunk"])
    rows = rows.withColumn("open", F.when(F.col("begin"), F.col("after1")).otherwise(F.col("after0")))
    first = ~F.coalesce(F.lag("open").over(upto), F.col("begin"))

    rows = rows.withColumn("first", F.when(first, F.col("line_no")))
    rows = cut_lineage(rows.withColumn("record", F.last("first", True).over(upto)), "records")
    starts = rows.groupBy("file_path", "chunk").agg(F.max("first").alias("last_start"))
    starts = starts.select("file_path", "chunk", F.last("last_start", True).over(by_file).alias("earlier"))
    rows = rows.join(starts, ["file_path", "chunk"]).withColumn("record", F.coalesce("record", "earlier"))

    last = rows.groupBy("file_path").agg(F.max_by(F.struct("open", "record"), "line_no").alias("last"))
    unclosed = last.where("last.open").select("file_path", F.col("last.record").alias("stopped"))
    rows = rows.join(unclosed, "file_path", "left").withColumn("closed", ~F.coalesce(F.col("record") == F.col("stopped"), F.lit(False)))
    whole = rows.where("closed").groupBy("file_path", "file_name", "record").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    records = whole.select("file_path", "file_name", F.col("record").alias("line_no"), text.alias("text"), F.lit(True).alias("closed"))
    loose = rows.where("NOT closed").select("file_path", "file_name", "line_no", F.col("line").alias("text"), "closed")
    return records.where("text != ''").unionByName(loose)


def parse_records(records: DataFrame, form: ExportFormat) -> DataFrame:
    """The ten typed columns of every record after its file's first, the header, with
    the ``reason`` why it is rejected, or null.  Fields stand in the order of
    ``LINE_COLUMNS``; text after a closing quote belongs to the field."""
    header = records.groupBy("file_path").agg(F.min("line_no").alias("header"))
    body = records.join(header, "file_path").where(F.col("line_no") > F.col("header"))
    mark, rest = rf"\x{ord(form.separator):02X}", _plain(form.separator)
    found = F.regexp_extract_all(F.concat(F.lit(form.separator), "text"), F.lit(rf'{mark}({_QUOTED}"{rest}|{rest})'), F.lit(1))
    own = ["file_path", "file_name", "line_no", "text", "closed"]
    fields = body.select(*own, found.alias("fields"))

    def clean(field: Column) -> Column:
        quoted = F.regexp_extract(field, rf'\A({_QUOTED})"', 1)
        inner = F.concat(F.replace(F.substring(quoted, 2, F.length(quoted)), F.lit('""'), F.lit('"')), F.substring(field, F.length(quoted) + 2, F.length(field)))
        value = F.when(field.startswith('"'), inner).otherwise(field)
        return F.when(value.isin(NULL_TOKENS), None).otherwise(value)

    cleaned = fields.select(*own, F.size("fields").alias("n_fields"), F.transform("fields", clean).alias("values"))
    point = lambda i, name: F.translate(F.get("values", F.lit(i)), form.decimal_mark, ".") if name in _MONEY_AND_IDS else F.get("values", F.lit(i))
    typed = typed_fields(cleaned.select(*own, "n_fields", *[point(i, n).alias(f"f{i}") for i, n in enumerate(LINE_COLUMNS)]), [*own, "n_fields"])
    reason = F.when(~F.col("closed"), "unclosed_quote").when(F.col("n_fields") != len(LINE_COLUMNS), "field_count").otherwise(F.col("bad"))
    return typed.select("file_path", "file_name", "line_no", "text", reason.alias("reason"), *LINE_COLUMNS)


def ingest_shop_exports(lines: DataFrame, formats: dict[str, ExportFormat], quarantine_path: str) -> DataFrame:
    """Typed invoice lines of all shops' exports; rejected records are written to
    ``quarantine_path`` with their file, first line, text and reason.

    A file belongs to the shop named before the first ``_`` of its name.  Shops
    that ``formats`` doesn't name use commas and decimal points.
    """
    if "file_path" not in lines.columns:
        lines = lines.withColumn("file_path", F.col("file_name"))
    lines = lines.select("file_path", "file_name", "line_no", "line")
    shop = F.substring_index("file_name", "_", 1)
    parts = [(form, shop == name) for name, form in formats.items()] + [(ExportFormat(), ~shop.isin(list(formats)))]
    parsed = None
    for form, own in parts:
        some = parse_records(assemble_records(lines.where(own), form.separator), form)
        parsed = some if parsed is None else parsed.unionByName(some)
    parsed = cut_lineage(parsed, "shop-exports")
    parsed.where("reason IS NOT NULL").select("file_path", "file_name", "line_no", "text", "reason").write.parquet(quarantine_path)
    return parsed.where("reason IS NULL").select("file_name", "line_no", *LINE_COLUMNS)


def read_shop_exports(spark: SparkSession, path: str, formats: dict[str, ExportFormat], quarantine_path: str, encoding: str = "UTF-8") -> DataFrame:
    """``ingest_shop_exports`` of every file under ``path``."""
    return ingest_shop_exports(read_export_files(spark, path, {"encoding": encoding}), formats, quarantine_path)
