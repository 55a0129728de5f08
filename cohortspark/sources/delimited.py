"""Delimited exports: tab-separated exports held as staged lines, and CSV files.

Staged lines are rows of (path, line_no, line). Line 1 of a file is its
header. Data lines split on tabs only, so commas stay inside cells; empty
lines are dropped, short rows are padded with nulls and extra cells ignored.
Cells are trimmed and sentinels become null. Names map to positions through
each file's own header, so files whose columns come in another order still
load correctly.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortspark.functions.schema import table_schema
from cohortspark.sources.csv_records import csv_records
from cohortspark.sources.tables import spread
from cohortspark.functions.cleaning import check_unique_names, clean_cell, normalize_header_col, to_integer

# Declared columns of the case export table, in order.
CASE_EXPORT_SCHEMA = table_schema(
    "CaseID string, Project string, PrimarySite string, Gender string, Files bigint, Seq bigint, "
    "Exp bigint, SNV bigint, CNV bigint, Meth bigint, Clinical bigint, Bio bigint, Mutations bigint, "
    "Genes bigint, Slides bigint")
# Declared columns of the repository file export table; sizes stay text.
FILE_EXPORT_SCHEMA = table_schema(
    "Access string, FileName string, Cases bigint, Project string, DataCategory string, "
    "DataFormat string, FileSize string, Annotations bigint")


def headers(lines: DataFrame) -> DataFrame:
    """Normalized header names per file, from line 1."""
    return (lines.where(F.col("line_no") == 1)
            .select("path", F.transform(F.split(F.col("line"), "\t", -1),
                                        lambda h: normalize_header_col(F.trim(h))).alias("_names")))


def check_headers(header_df: DataFrame) -> None:
    """Fail when a header rewrite makes two equal names in a file."""
    clash = (header_df.where(F.size(F.array_distinct("_names")) != F.size("_names"))
             .select("path", "_names").limit(5).collect())
    for row in clash:
        check_unique_names(list(row["_names"]))


def clean_export(lines: DataFrame, schema: StructType) -> DataFrame:
    """Typed records of tab-separated exports: path, line_no, declared columns.

    Integer columns keep only whole numbers; other text is null there. The
    header join is on ``path``, one header row per file.
    """
    hdr = headers(lines)
    check_headers(hdr)
    data = (spread(lines.where((F.col("line_no") > 1) & (F.col("line") != "")))
            .select("path", "line_no", F.split(F.col("line"), "\t", -1).alias("_cells")))
    joined = data.join(hdr, "path")
    cols = []
    for f in schema.fields:
        pos = F.array_position(F.col("_names"), F.lit(f.name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("_cells"), pos))
        cell = clean_cell(raw)
        if isinstance(f.dataType, LongType):
            cell = to_integer(cell)
        cols.append(cell.cast(f.dataType).alias(f.name))
    return joined.select("path", "line_no", *cols)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, *,
             delimiter: str = ",", quote: str = '"', skip_leading_rows: int = 0,
             allow_quoted_newlines: bool = True, null_marker: str = "",
             header: bool = False) -> DataFrame:
    """Load CSV with the repository's load options.

    Defaults: comma, double quote, no skipped rows, quoted newlines allowed,
    the empty string as null. Large files are split over many tasks, also when
    cells hold line breaks. ``skip_leading_rows`` and then the ``header`` are
    counted in records of each file; without a schema all columns are text,
    named ``_c0`` and so on after the first record that is kept.
    """
    skip = skip_leading_rows + (1 if header else 0)
    options = {"sep": delimiter, "quote": quote, "escape": quote, "nullValue": null_marker, "mode": "PERMISSIVE"}
    if allow_quoted_newlines:
        records = csv_records(spark, path, quote)
    else:  # every line is a record
        records = csv_records(spark, path, "\n")
    records = records.where(F.col("record") > skip)
    if schema is None:
        first = records.orderBy("path", "record").select("text").first()
        width = len(next(csv.reader([first[0]], delimiter=delimiter, quotechar=quote))) if first else 0
        schema = StructType([StructField(f"_c{k}", StringType()) for k in range(width)])
    if not schema.fields:
        return records.select()
    return records.select(F.from_csv("text", schema.toDDL(), options).alias("row")).select("row.*")
