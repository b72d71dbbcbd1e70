"""Reader for the shop's CSV export files.

Each export file holds one calendar month of invoice lines: a header line,
then one CSV record per line.  The header names the columns: their order may
differ from file to file, and columns other than the ten line columns are
ignored.  Files arrive with blank lines, repeated headers, day-first or garbled values and short
records, so parsing is strict and line-based:

* a record must match the CSV grammar (fields separated by commas; a field
  in double quotes may hold commas and doubled quotes) and have as many
  fields as the file's header;
* the null tokens below are null in any column;
* every non-null field must parse to its declared type (no type guessing);
* blank lines are skipped; every other line after the header that fails a
  rule goes to quarantine with the reason, and so does every line of a file
  whose header is missing or lacks one of the ten columns.

Tokenising uses JVM regular expressions (``rlike`` / ``regexp_extract_all``)
so lines are parsed inside whole-stage code generation, partition by
partition, with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.schema import LINE_COLUMNS

# Texts read as missing in any column (the common spreadsheet / dataframe
# spellings of "no value").
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

HEADER = ",".join(LINE_COLUMNS)

# Every repetition is possessive: the JVM matches those in a loop, while others
# recurse once for each character and overflow the stack on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
# Applied to the line with a comma put before it, so that an empty first field
# is found like any other.
FIELD_PATTERN = rf",({_FIELD})"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"

NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

EXPORT_LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_export_files(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Every file under ``path`` (local folder or object-store URI) as
    ``(file_path, file_name, line_no, line)``.  ``options`` go to Spark's text reader
    (``pathGlobFilter``, ``recursiveFileLookup``, ...).

    Lines are read with the splittable text source, so a large file is read
    by many tasks.  Each split's lines are numbered in read order (ids from
    ``monotonically_increasing_id`` are consecutive within a partition), and
    the line count of the earlier splits of the same file -- a table of one
    row per (file, split), ordered by the split's byte offset -- is added as
    an offset.
    """
    raw = spark.read.options(**(options or {})).text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    # One row per file split: small for ordinary folders, but it grows with
    # the input, so the join strategy is left to adaptive execution.
    return raw.join(offsets, ["_path", "_block"]).select(
        F.col("_path").alias("file_path"),
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line",
    )


def _typed_fields() -> dict[str, F.Column]:
    """Typed value of each cleaned text field ``f0..f9``; null when the text
    is null or does not parse."""
    f = {name: F.col(f"f{i}") for i, name in enumerate(LINE_COLUMNS)}
    return {
        "InvoiceNo": f["InvoiceNo"],
        "StockCode": f["StockCode"],
        "Description": f["Description"],
        "Quantity": F.expr("try_cast(f3 as bigint)"),
        "InvoiceDate": F.when(
            f["InvoiceDate"].rlike(TIMESTAMP_PATTERN),
            F.expr("try_cast(regexp_replace(f4, 'T', ' ') as timestamp_ntz)"),
        ),
        "UnitPrice": F.expr("try_cast(f5 as decimal(18,3))"),
        "CustomerID": F.when(f["CustomerID"].rlike(NUMBER_PATTERN), F.expr("try_cast(f6 as double)")),
        "Country": f["Country"],
        "IsCancelled": F.when(f["IsCancelled"] == "True", F.lit(True)).when(f["IsCancelled"] == "False", F.lit(False)),
        "TotalPrice": F.expr("try_cast(f9 as decimal(18,3))"),
    }


def typed_fields(cleaned: DataFrame, keep: list[str]) -> DataFrame:
    """The ten typed columns of the texts ``f0..f9``, the columns to ``keep``, and
    ``bad``: ``bad_<column>`` for the first text that does not parse, if any."""
    typed = _typed_fields()
    present = [F.col(f"f{i}").isNotNull().alias(f"has{i}") for i in range(len(LINE_COLUMNS))]
    values = cleaned.select(*keep, *present, *[typed[name].alias(name) for name in LINE_COLUMNS])
    bad = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(LINE_COLUMNS))):
        bad = F.when(F.col(f"has{i}") & F.col(name).isNull(), F.lit(f"bad_{name}")).otherwise(bad)
    return values.select(*keep, *LINE_COLUMNS, bad.alias("bad"))


def _clean_token(t: F.Column) -> F.Column:
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    v = F.when(quoted, F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')).otherwise(t)
    return F.when(v.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)


def _tokens(line: F.Column) -> F.Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))


def _with_path(lines: DataFrame) -> DataFrame:
    """Files are told apart by their path, or by their name where no path is given."""
    return lines if "file_path" in lines.columns else lines.withColumn("file_path", F.col("file_name"))


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file (``file_path``): ``positions`` of the ten line columns in its header (from 1)
    and ``n_named``, the fields of the header.  Files whose header is missing
    or lacks a column have no row."""
    headers = lines.where(F.col("line_no") == 1).groupBy("file_path").agg(F.min("line").alias("header"))
    named = headers.select("file_path", F.transform(_tokens(F.col("header")), _clean_token).alias("names"))
    positions = F.array(*[F.array_position("names", F.lit(name)).cast("int") for name in LINE_COLUMNS])
    found = named.select("file_path", positions.alias("positions"), F.size("names").alias("n_named"))
    return found.where(F.forall("positions", lambda p: p > 0))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse ``(file_name, line_no, line)`` rows, with the ``file_path``
    where files of equal names may occur.

    Returns every input row with ``kind`` (``header``, ``blank``, ``parsed``
    or ``quarantined``), ``reason`` for quarantined lines, and the ten typed
    columns for parsed ones.  The work is staged (tokens, cleaned fields,
    typed values, then classification over plain columns) so each stage
    compiles to compact generated code.  A filter on ``kind`` would be
    pushed into the parsing and repeat it, so callers that derive several
    outputs write the classified lines once and filter the stored table.
    """
    line = F.col("line")
    lines = _with_path(lines)
    # One row per file: the join strategy is left to adaptive execution.
    tokens = lines.join(header_positions(lines), "file_path", "left").select(
        "file_path",
        "file_name",
        "line_no",
        "line",
        "positions",
        "n_named",
        line.rlike(LINE_PATTERN).alias("well_formed"),
        _tokens(line).alias("tokens"),
    )
    # One higher-order transform over the token array keeps the generated
    # code small however many columns a record has.
    cleaned_tokens = tokens.select(
        "file_path",
        "file_name",
        "line_no",
        "line",
        "well_formed",
        "n_named",
        F.size("tokens").alias("n_fields"),
        F.transform("positions", lambda p: _clean_token(F.get(F.col("tokens"), p - 1))).alias("values"),
    )
    cleaned = cleaned_tokens.select(
        "file_path",
        "file_name",
        "line_no",
        "line",
        "well_formed",
        "n_named",
        "n_fields",
        *[F.get(F.col("values"), i).alias(f"f{i}") for i in range(len(LINE_COLUMNS))],
    )
    values = typed_fields(cleaned, ["file_path", "file_name", "line_no", "line", "well_formed", "n_named", "n_fields"])
    is_header = (F.col("line_no") == 1) & F.col("n_named").isNotNull()
    is_blank = F.col("line") == ""
    reason = (
        F.when(is_header | is_blank, F.lit(None))
        .when(F.col("n_named").isNull(), F.lit("bad_header"))
        .when(~F.col("well_formed"), F.lit("malformed_quotes"))
        .when(F.col("n_fields") != F.col("n_named"), F.lit("field_count"))
        .otherwise(F.col("bad"))
    )
    with_reason = values.select("*", reason.alias("reason"))
    kind = (
        F.when(is_header, F.lit("header"))
        .when(is_blank, F.lit("blank"))
        .when(F.col("reason").isNull(), F.lit("parsed"))
        .otherwise(F.lit("quarantined"))
    )
    return with_reason.select(
        "file_path", "file_name", "line_no", "line", kind.alias("kind"), "reason", *LINE_COLUMNS
    )


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Parsed rows: ``file_name``, ``line_no`` and the ten typed columns."""
    return classified.where(F.col("kind") == "parsed").select("file_name", "line_no", *LINE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their file, text and the reason."""
    return classified.where(F.col("kind") == "quarantined").select("file_path", "file_name", "line_no", "line", "reason")


def quarantine_report(classified: DataFrame) -> DataFrame:
    """Per file: lines read, header, blank, parsed and quarantined lines."""
    k = F.col("kind")
    return classified.groupBy("file_path", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == "header").alias("header"),
        F.count_if(k == "blank").alias("blank"),
        F.count_if(k == "parsed").alias("parsed"),
        F.count_if(k == "quarantined").alias("quarantined"),
    ).drop("file_path")
