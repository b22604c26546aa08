"""Read a folder of export files as they come from the CRM, each with a header of its own.

Files may order their columns differently and have further ones. Quoted fields may hold
separators and line breaks. Every row is bound to columns through the header of its own file.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winscore.schema import EXPORT_COLUMNS, HEADER_TO_COLUMN


class MissingColumn(ValueError):
    """An export file lacks a column that is needed."""


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(file, header): the first line of every file in the folder."""
    lines = spark.read.text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # The part that begins a file is read by one task in order, so its first row is the header.
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))
    return first.select(F.col("file_path").alias("file"), F.ltrim(F.col("header"), F.lit("﻿")).alias("header"))


def read_export_files(
    spark: SparkSession, folder: str, needed: Sequence[str] = tuple(EXPORT_COLUMNS), sep: str = ";"
) -> DataFrame:
    """The rows of all files as text, with the columns of the export.

    An unquoted empty field is NULL and a quoted one is ''. Columns that are not ``needed`` may
    be missing from a file and are NULL then; a missing needed one raises :class:`MissingColumn`
    before any row is read. Lines that repeat their file's header are left out. The driver
    reads the distinct headers only, however many files there are.
    """
    headers = file_headers(spark, folder)
    layouts = []
    for row in headers.select("header").distinct().collect():
        names = next(csv.reader([row["header"]], delimiter=sep), [])
        columns = [HEADER_TO_COLUMN.get(n, n) for n in names]
        if missing := [c for c in needed if c not in columns]:
            titles = {c: h for h, c in HEADER_TO_COLUMN.items()}
            raise MissingColumn(f"an export file in {folder} lacks {', '.join(f'{c} ({titles.get(c, c)})' for c in missing)}")
        # Where each column of the export is in a row, looked up once per header instead of once per value.
        places = [columns.index(c) if c in columns else -1 for c in EXPORT_COLUMNS]
        layouts.append((row["header"], names, places))
    known = spark.createDataFrame(layouts, "header string, names array<string>, places array<int>")
    by_file = headers.join(known, "header").select("file", "names", "places")

    fields = [f"f{i}" for i in range(max((len(names) for _, names, _ in layouts), default=1))]
    rows = (
        spark.read.options(sep=sep, quote='"', escape='"', multiLine=True, header=False, nullValue="\u0000", emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .schema(", ".join(f"{f} string" for f in fields))
        .csv(folder)
        .select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("_file"))
    )
    bound = rows.join(by_file, F.col("_file") == F.col("file"))
    first_name = F.ltrim(F.col("fields")[0], F.lit("﻿"))
    is_header = (first_name == F.col("names")[0]) & F.slice("fields", 2, F.size("names") - 1).eqNullSafe(F.slice("names", 2, F.size("names") - 1))

    def value(i: int, column: str) -> Column:
        # A place of -1 is outside the row and gives NULL.
        return F.get("fields", F.col("places")[i]).alias(column)

    return bound.where(~F.coalesce(is_header, F.lit(False))).select(*[value(i, c) for i, c in enumerate(EXPORT_COLUMNS)])
