"""Cell and header cleaning for staged exports."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that stand for "no value" in exports: empty, the word null, and
# the spreadsheet sentinel of an apostrophe and two hyphens.
NULL_SENTINELS = ("", "null", "'--")

_INTEGER_RE = r"^[+-]?[0-9]+$"
# JSON numbers, whole and any.
_WHOLE_RE = r"\A-?(0|[1-9][0-9]*)\z"
_NUMBER_RE = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def normalize_header(name: str) -> str:
    """'# Mutations' -> 'Mutations', 'Case ID' -> 'CaseID'."""
    if name.startswith("# "):
        name = name[2:]
    return name.replace(" ", "")


def normalize_header_col(col: Column) -> Column:
    return F.replace(F.regexp_replace(col, r"^# ", ""), F.lit(" "), F.lit(""))


def check_unique_names(names: list[str]) -> None:
    seen = set()
    for n in names:
        if n in seen:
            raise ValueError(f"header rewrite makes two columns named {n!r}")
        seen.add(n)


def valid_name(name: str) -> bool:
    return re.fullmatch(r"[a-zA-Z0-9][_a-zA-Z0-9]*", name) is not None and len(name) <= 63


def clean_cell(col: Column, sentinels=NULL_SENTINELS) -> Column:
    """Trim spaces, then null out empty cells and sentinels."""
    trimmed = F.trim(col)
    return F.when(trimmed.isin(*sentinels), F.lit(None)).otherwise(trimmed)


def to_integer(col: Column) -> Column:
    """Whole numbers only; anything else, such as '1.5' or '7 MB', is null."""
    return F.when(col.rlike(_INTEGER_RE), col.try_cast("bigint"))


def normalize_columns(df):
    """Rename a DataFrame's columns as export headers are rewritten; two
    columns that end up with one name are an error."""
    names = [normalize_header(c.strip()) for c in df.columns]
    check_unique_names(names)
    bad = [n for n in names if not valid_name(n)]
    if bad:
        raise ValueError(f"not valid column names after rewriting: {bad}")
    return df.toDF(*names)


def describe_cells(df, columns: list[str]):
    """Per column, the number of non-null cells and the one type that fits all.

    ``bigint`` if every cell is a JSON number without fraction or exponent that
    fits 64 bits, ``double`` if every cell is a JSON number, else ``string``.
    Those have no leading zeros, so zero-padded ids stay text; so do empty columns.
    """
    cells = df.select(*[F.trim(F.col(f"`{c}`")).alias(c) for c in columns]).unpivot([], [f"`{c}`" for c in columns], "column_name", "cell")
    cells = cells.where(F.col("cell").isNotNull())
    whole = F.col("cell").rlike(_WHOLE_RE) & F.col("cell").try_cast("bigint").isNotNull()
    found = cells.groupBy("column_name").agg(F.count("*").alias("filled"), F.bool_and(whole).alias("whole"),
                                             F.bool_and(F.col("cell").rlike(_NUMBER_RE)).alias("number"))
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return named.join(found, "column_name", "left").select(
        "column_name", F.when(F.col("whole"), "bigint").when(F.col("number"), "double").otherwise("string").alias("datatype"),
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))


def infer_cell_types(df, columns: list[str]) -> dict[str, str]:
    """The type of every column, as ``describe_cells`` finds it."""
    return {r.column_name: r.datatype for r in describe_cells(df, columns).collect()}


def coerce_cells(df, types: dict[str, str]):
    """Cast trimmed cells to the chosen types; other columns are unchanged."""
    return df.select(*[
        (F.trim(F.col(f"`{c}`")).try_cast(types[c]) if c in types and types[c] != "string"
         else F.col(f"`{c}`")).alias(c) for c in df.columns])
