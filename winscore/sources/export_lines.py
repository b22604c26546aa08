"""Parse raw export text, one table row per physical line, into named export rows.

Lines arrive as ``(file_name, line_no, line)``. Line 1 of each file is its header;
a data line is read by Spark's CSV parser, where wrapping quotes are removed, doubled quotes
inside them become one and a quote within plain text is kept. Values are bound to columns through the file's
own header names, so files may order their columns differently. Blank lines and
repeated header lines are skipped; a line whose field count differs from its
header's is quarantined. The work is a projection per line plus a join with a table
of one header per file, so no file is ever gathered into a single task. Only the distinct
header lines are collected, since the parser must know how many fields to expect.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winscore.schema import EXPORT_COLUMNS, HEADER_TO_COLUMN

_BAD = "_wrong_field_count"
# Empty fields become NULL, while "" in quotes stays an empty text.
_CSV = {"sep": ";", "quote": '"', "escape": '"', "nullValue": "\0", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD}


@dataclass(frozen=True)
class ParsedLines:
    """The three outcomes of parsing: rows, quarantined lines, and all lines classified."""

    rows: DataFrame
    quarantine: DataFrame
    classified: DataFrame


def _fields_of_width(line: Column, width: int) -> Column:
    """The fields of a line as an array, or NULL if there are more or fewer than ``width``."""
    names = [f"f{i}" for i in range(width)]
    record = F.from_csv(line, ", ".join(f"{n} string" for n in [*names, _BAD]), _CSV)
    # Inside transform, the record is parsed once for all its fields.
    return F.transform(F.array(record), lambda r: F.when(r[_BAD].isNull(), F.array(*[r[n] for n in names])))[0]


def _header_columns(header: str) -> list[str]:
    """Header fields mapped to column names; unknown headers keep their own text."""
    fields = next(csv.reader([header], delimiter=";"), None) or [""]
    return [HEADER_TO_COLUMN.get(h, h) for h in fields]


def parse_export_lines(lines: DataFrame) -> ParsedLines:
    """Classify every line and bind data lines to export columns by header name."""
    first = lines.where((F.col("line_no") == 1) & F.col("line").isNotNull())
    layouts = [(r["line"], _header_columns(r["line"])) for r in first.select("line").distinct().collect()]
    # Where each column of the export is in a line, looked up once per header instead of once per value.
    placed = [(h, columns, [columns.index(c) if c in columns else -1 for c in EXPORT_COLUMNS]) for h, columns in layouts]
    known = lines.sparkSession.createDataFrame(placed, "_header_line string, _columns array<string>, _places array<int>")
    headers = first.select(F.col("file_name").alias("_h_file"), F.col("line").alias("_header_line"))
    headers = headers.join(F.broadcast(known), "_header_line")
    joined = lines.join(headers, lines["file_name"] == headers["_h_file"], "left")
    fields = F.lit(None).cast("array<string>")
    for width in sorted({len(columns) for _, columns in layouts}):
        fields = F.when(F.size("_columns") == width, _fields_of_width(F.col("line"), width)).otherwise(fields)
    blank = F.regexp_replace(F.col("line"), r"\s", "") == ""
    header = (F.col("line_no") == 1) | (F.col("line") == F.col("_header_line"))
    kind = (
        F.when(header, F.lit("header"))
        .when(blank, F.lit("blank"))
        .when(fields.isNull(), F.lit("malformed"))
        .otherwise(F.lit("data"))
    )
    classified = joined.select(
        "file_name", "line_no", "line", "_places", fields.alias("_fields"), kind.alias("kind")
    )
    data = classified.where(F.col("kind") == "data")

    def value(i: int) -> Column:
        # A place of -1 is outside the line and gives NULL.
        return F.get(F.col("_fields"), F.col("_places")[i])

    rows = data.select(
        *[value(i).alias(c) for i, c in enumerate(EXPORT_COLUMNS)], F.col("file_name"), F.col("line_no")
    )
    quarantine = classified.where(F.col("kind") == "malformed").select("file_name", "line_no", "line")
    return ParsedLines(rows, quarantine, classified.select("file_name", "line_no", "kind"))


def line_report(classified: DataFrame) -> DataFrame:
    """Per file: all lines, data rows, skipped (blank and header) lines, malformed lines."""
    kind = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "data").alias("data_rows"),
        F.count_if(kind.isin("blank", "header")).alias("skipped_lines"),
        F.count_if(kind == "malformed").alias("malformed_lines"),
    )
