"""Concatenated, pretty-printed JSON objects held as staged lines.

LIMS exports hold a sequence of top-level JSON objects spread over many
lines. JSON strings cannot contain raw newlines, so each line's bracket depth
change can be read after blanking its string literals; a running sum over a
file's lines gives the depth before each line, and a new object starts on a
non-blank line at depth 0. The running sums are computed per block of lines
plus block offsets, so a long file is spread over many tasks. Lines are then
grouped per object, not per file, and parsed JVM-side against the declared
table schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cohortspark.functions.schema import conform_schema, table_schema
from cohortspark.functions.dates import parse_stamp_utc
from cohortspark.functions.json import whole_json

# Declared LIMS tables (column names and types).
DONORS_SCHEMA = table_schema(
    "id string, data_use_requirement string, primary_consent string, secondary_consent string, "
    "sponsor string, age_category string, age_unit string, sex string, ethnicity string, organism string, "
    "phenotype string, aliases array<string>, donated array<string>, created_at timestamp, "
    "modified_at timestamp, age_lower_bound double, age_upper_bound double")
BIOSAMPLES_SCHEMA = table_schema(
    "id string, data_use_requirement string, primary_consent string, secondary_consent string, "
    "sponsor string, cell_isolation_method string, organ string, replication_type string, "
    "sample_type string, derived_from string, aliases array<string>, donated_by array<string>, "
    "derived array<string>, used_by array<string>, created_at timestamp, modified_at timestamp, "
    "obtained_at timestamp")
FILES_SCHEMA = table_schema("id string, path string, created_at timestamp, size bigint, md5sum string")
LIMS_SCHEMAS = {"donors": DONORS_SCHEMA, "biosamples": BIOSAMPLES_SCHEMA}

_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
# Inside a value, objects are parted by commas; a bare '} {' ends one object and starts the next.
_TWO_OBJECTS = r"\}\s*\{"
_PIECE = rf'(?:{_STRING_LITERAL}|[^"}}]++|\}}(?!\s*\{{)|")*+\}}?'


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def running_sum(df: DataFrame, value: str, out: str) -> DataFrame:
    """Running sum of ``value`` over each file's lines in line order.

    Lines carry a ``_block`` number; each block's total is
    summed per file (one small row per block), earlier blocks' totals give the
    block's offset, and only the within-block running sum needs ordered rows.
    A file of any length is thus spread over many tasks.
    """
    totals = df.groupBy("path", "_block").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("path", "_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy("path", "_block").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.join(offsets, ["path", "_block"])
            .withColumn(out, F.col("_offset") + F.sum(value).over(within)).drop("_offset"))


def split_objects(lines: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """One row per top-level object: path, ordinal (1-based) and its text.

    Several objects may share a line. A top-level array comes back whole.
    """
    pieces = F.filter(F.regexp_extract_all("line", F.lit(_PIECE), F.lit(0)), lambda p: p != "")
    parted = F.when(F.col("line").rlike(_TWO_OBJECTS), pieces).otherwise(F.array("line"))
    lines = (lines.select("path", "line_no", F.posexplode(parted).alias("_piece", "line"))
             .withColumn("line_no", F.struct("line_no", "_piece")).drop("_piece"))
    stripped = F.regexp_replace(F.col("line"), _STRING_LITERAL, '""')
    delta = _count(stripped, "{") + _count(stripped, "[") - _count(stripped, "}") - _count(stripped, "]")
    marked = (lines.withColumn("_delta", delta)
              .withColumn("_block", F.floor(F.col("line_no.line_no") / F.lit(block_lines))))
    marked = running_sum(marked, "_delta", "_after")
    marked = marked.withColumn("_start", ((F.col("_after") - F.col("_delta") == 0)
                                          & (F.trim(F.col("line")) != "")).cast("int"))
    marked = running_sum(marked, "_start", "ordinal").withColumn("ordinal", F.col("ordinal").cast("bigint"))
    body = marked.where(F.col("ordinal") > 0)
    return (body.groupBy("path", "ordinal")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_ls"))
            .select("path", "ordinal", F.array_join(F.transform("_ls", lambda x: x["line"]), "\n").alias("text")))


def check_objects(objects: DataFrame) -> None:
    """Fail if any piece of a file is not one JSON object or one array of objects."""
    kind = F.schema_of_variant(whole_json(F.col("text")))
    bad = objects.where(~F.coalesce(kind.rlike("^(ARRAY<)?OBJECT|^ARRAY<VOID>"), F.lit(False))).select("path", "ordinal").limit(5)
    rows = bad.collect()
    if rows:
        where = ", ".join(f"{r.path} object {r.ordinal}" for r in rows)
        raise ValueError(f"LIMS file does not parse as concatenated JSON objects: {where}")


def unnest_arrays(objects: DataFrame) -> DataFrame:
    """The elements of top-level arrays as objects of their own, numbered from the array's place."""
    elements = F.when(F.trim("text").startswith("["), F.from_json("text", "array<string>")).otherwise(F.array("text"))
    return (objects.select("path", "ordinal", F.posexplode(elements).alias("_at", "text"))
            .select("path", (F.col("ordinal") + F.col("_at")).alias("ordinal"), "text"))


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Every JSON object of the files at ``path``: path, ordinal and text, whatever the layout."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("line_no"),
                                         F.col("value").alias("line"))
    return unnest_arrays(split_objects(lines))


def undeclared_fields(objects: DataFrame, schema: StructType) -> DataFrame:
    """Top-level fields that the schema lacks, with how many objects hold each."""
    names = F.array_except(F.json_object_keys("text"), F.array(*map(F.lit, schema.names)))
    return objects.select(F.explode(names).alias("field")).groupBy("field").agg(F.count("*").alias("objects"))


def typed_records(objects: DataFrame, schema: StructType) -> DataFrame:
    """Objects as rows of the declared columns; other fields are dropped."""
    as_text = StructType([StructField(f.name, StringType()) if isinstance(f.dataType, TimestampType) else f for f in schema.fields])
    return conform_schema(objects.select(F.from_json("text", as_text).alias("_o")).select("_o.*"), schema)


def conform(objects: DataFrame, schema: StructType) -> DataFrame:
    """Parse object text into the declared columns; integers fill doubles and
    'yyyy-MM-dd HH:mm:ss UTC' text fills timestamps."""
    as_text = StructType([StructField(f.name, StringType()) if isinstance(f.dataType, TimestampType) else f
                          for f in schema.fields])
    parsed = objects.withColumn("_o", F.from_json("text", as_text))
    cols = []
    for f in schema.fields:
        c = F.col(f"_o.`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            c = parse_stamp_utc(F.regexp_replace(c, r"\s*UTC$", ""))
        cols.append(c.alias(f.name))
    return parsed.select(*[x for x in objects.columns if x != "text"], *cols)


def lims_kind(path: Column) -> Column:
    """'donors' or 'biosamples', from the file name."""
    return F.regexp_extract(path, r"/(donors|biosamples)[^/]*$", 1)
