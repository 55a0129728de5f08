"""JSON-lines loads against a declared table schema, with quarantine.

Each line is one candidate row. A line is good when it is one JSON object,
with nothing after it, and every declared field it holds has the declared type: strings take
JSON strings, doubles any JSON number, longs whole numbers, booleans true or
false, and null is always allowed. Absent fields load as null. Field names
match case-sensitively; undeclared fields do not make a line bad but are
reported. Typing uses Spark's variant type, so a number is never silently
accepted as a string or the reverse.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructType, TimestampType)

from cohortspark.functions.json import whole_json
from cohortspark.sources.tables import spread

log = logging.getLogger(__name__)

_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_WHOLE_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_ndjson(spark, path: str, schema: StructType, max_bad_records: int = 0) -> DataFrame:
    """Load JSON-lines files against a declared schema; absent fields are
    null, undeclared fields and blank lines are ignored.

    More than ``max_bad_records`` bad lines are an error that names some of
    them; up to that number they are logged and left out."""
    lines = spark.read.text(path).where(F.trim("value") != "").select(F.col("_metadata.file_path").alias("_file"), F.col("value").alias("_line"))
    judged = judge_lines(lines, schema, "_line")
    bad = judged.where(~F.col("_good")).select("_file", "_reason", "_line").limit(max_bad_records + 1).collect()
    if bad:
        some = "; ".join(f"{file}: {reason}: {line[:80]}" for file, reason, line in bad[:5])
        if len(bad) > max_bad_records:
            raise ValueError(f"more than {max_bad_records} bad lines, such as {some}")
        log.warning("%d bad lines left out, such as %s", len(bad), some)
    return judged.where("_good").select(*[F.col(f"`{f.name}`") for f in schema.fields])


def _field(column: str, name: str) -> Column:
    return F.col(column).getField(name)


def _fields_of(column: str, types: dict[str, str]) -> Column:
    """The named fields of a variant object as a struct; absent fields and values that don't fit are null."""
    fields = ",".join("`" + name.replace("`", "``") + "`:" + kind for name, kind in types.items())
    return F.try_variant_get(F.col(column), "$", f"struct<{fields}>")


def _kind_ok(kind: Column, dtype: DataType) -> Column:
    """Whether a value of variant kind ``kind`` is accepted for ``dtype``; absent and null values are."""
    kind = F.coalesce(kind, F.lit("VOID"))
    if isinstance(dtype, (StringType, TimestampType)):
        return kind.isin("VOID", "STRING")
    if isinstance(dtype, (DoubleType, FloatType)):
        return kind.isin("VOID", *_NUMBER_KINDS) | kind.startswith("DECIMAL(")
    if isinstance(dtype, (LongType, IntegerType)):
        return kind.isin("VOID", *_WHOLE_KINDS)
    if isinstance(dtype, BooleanType):
        return kind.isin("VOID", "BOOLEAN")
    return kind.isin("VOID", "STRING") | kind.startswith("OBJECT<") | kind.startswith("ARRAY<")


def judge_lines(lines: DataFrame, schema: StructType, line_col: str = "line") -> DataFrame:
    """Add ``_good``, ``_reason``, ``_unknown`` and the typed declared fields.

    All checks are built-in expressions evaluated JVM-side, line by line; an
    input arriving in fewer partitions than there are cores is spread first.
    The outcome passes through a one-element array, since a filter on it would
    otherwise move below the checks and parse the line anew for each of them.
    """
    judged = (lines if lines.isStreaming else spread(lines)).withColumn("_v", whole_json(F.col(line_col)))
    # One pass over the object takes out all fields; a value that is no object gives null.
    judged = judged.withColumn("_raw", _fields_of("_v", {f.name: "variant" for f in schema.fields}))
    is_object = F.col("_raw").isNotNull()
    wrong = F.array_compact(F.array(*[F.when(~_kind_ok(F.schema_of_variant(_field("_raw", f.name)), f.dataType), F.lit(f.name))
                                      for f in schema.fields]).cast("array<string>"))
    declared = F.array(*[F.lit(f.name) for f in schema.fields])
    keys = F.json_object_keys(F.col(line_col))
    reason = (F.when(F.trim(F.col(line_col)) == "", F.lit("empty line"))
              .when(F.col("_v").isNull(), F.lit("invalid JSON"))
              .when(~is_object, F.lit("not a JSON object"))
              .when(F.size(F.col("_wrong")) > 0,
                    F.concat(F.lit("wrong type: "), F.array_join(F.col("_wrong"), ", "))))
    typed = {f.name: "string" if isinstance(f.dataType, TimestampType) else f.dataType.simpleString() for f in schema.fields}
    judged = (judged.withColumn("_wrong", F.when(is_object, wrong))
              .withColumn("_reason", reason)
              .withColumn("_good", F.col("_reason").isNull())
              .withColumn("_unknown", F.when(is_object, F.array_except(keys, declared)))
              .withColumn("_typed", F.when(F.col("_good"), _fields_of("_v", typed))))
    values = {f.name: F.try_to_timestamp(_field("_typed", f.name)) if isinstance(f.dataType, TimestampType) else _field("_typed", f.name)
              for f in schema.fields}
    outcome = F.struct("_reason", "_good", "_unknown", *[value.alias(name) for name, value in values.items()])
    return judged.select(*[F.col(f"`{c}`") for c in lines.columns], F.explode(F.array(outcome)).alias("_outcome")).select(
        *[F.col(f"`{c}`") for c in lines.columns], "_outcome.*")


def unknown_names(judged: DataFrame) -> DataFrame:
    """Distinct undeclared names per file, computed with a map-side distinct."""
    return (judged.select("path", F.explode("_unknown").alias("name")).distinct())


def file_report(judged: DataFrame, max_bad_records: int) -> DataFrame:
    """Per file: good and bad line counts, undeclared names and whether the
    file is within its bad-line budget.

    Names are made distinct before they are gathered, so a file with
    millions of lines contributes each name once."""
    counts = judged.groupBy("path").agg(
        F.count_if(F.col("_good")).cast("bigint").alias("row_count"),
        F.count_if(~F.col("_good")).cast("bigint").alias("bad_row_count"))
    names = unknown_names(judged).groupBy("path").agg(F.array_sort(F.collect_list("name")).alias("unknown_fields"))
    return (counts.join(names, "path", "left")
            .select("path", "row_count", "bad_row_count",
                    F.coalesce("unknown_fields", F.array().cast("array<string>")).alias("unknown_fields"),
                    (F.col("bad_row_count") <= F.lit(max_bad_records)).alias("loaded")))


def quarantine(judged: DataFrame) -> DataFrame:
    """Bad lines with where they came from and why."""
    return judged.where(~F.col("_good")).select("path", "line_no", F.col("_reason").alias("reason"), "line")


def good_rows(judged: DataFrame, schema: StructType) -> DataFrame:
    return judged.where(F.col("_good")).select("path", "line_no", *[F.col(f"`{f.name}`") for f in schema.fields])


def with_load_columns(rows: DataFrame, schema: StructType, load_tag: str) -> DataFrame:
    """Declared columns plus the load tag and a system row id.

    The id is a hash of file and line, so a replayed load gives the same ids.
    """
    row_id = F.sha2(F.concat_ws("\u0000", F.col("path"), F.col("line_no").cast("string")), 256)
    return rows.select(*[F.col(f"`{f.name}`") for f in schema.fields],
                       F.lit(load_tag).alias("_load_tag"), F.substring(row_id, 1, 32).alias("_row_id"))


def upsert_rows(old: DataFrame, incoming: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Replace old rows by key with incoming rows; repeated incoming keys fail.

    A key on several incoming rows is rejected: none of its rows apply and
    they are returned separately. Old rows whose key is null or not applied
    stay as they are, repeats included. Adds an ``origin`` column.
    """
    counted = incoming.where(F.col(key).isNotNull())
    per_key = counted.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    applied_keys = per_key.where(F.col("_n") == 1).select(key)
    rejected = counted.join(per_key.where(F.col("_n") > 1).select(key), key, "left_semi")
    applied = counted.join(applied_keys, key, "left_semi")
    kept = old.join(applied_keys, old[key].eqNullSafe(applied_keys[key]), "left_anti")
    cols = old.columns
    new = (kept.select(*[F.col(f"`{c}`") for c in cols], F.lit("old").alias("origin"))
           .unionByName(applied.select(*[F.col(f"`{c}`") for c in cols], F.lit("incoming").alias("origin"))))
    return new, rejected
