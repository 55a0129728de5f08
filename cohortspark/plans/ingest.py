"""Ready-made ingest jobs over staged source lines.

Staged files arrive as (path, line_no, line) rows. These jobs judge and load
JSON-lines sample files, upsert sample rows, clean tab-separated exports and
split LIMS object files, writing every product to a fresh location.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortspark.functions.cleaning import coerce_cells, describe_cells
from cohortspark.functions.paths import record_id_from_path
from cohortspark.functions.schema import table_schema
from cohortspark.operators.aggs import terms_facet
from cohortspark.operators.json_profile import profile_objects
from cohortspark.operators.lineage import trace_sources
from cohortspark.operators.records import flatten_nested
from cohortspark.sources import delimited, lims
from cohortspark.sources import json_lines as jl
from cohortspark.sources.sinks import write_and_read, write_ndjson, write_table
from cohortspark.sources.tables import read_table

log = logging.getLogger(__name__)

SAMPLE_LINES = "/staging/sample_info/"
CASE_LINES = "/staging/cases/"
FILE_LINES = "/staging/files/"
LIMS_LINES = "/staging/lims/"

# Declared schema of the sample table.
SAMPLE_INFO_SCHEMA = table_schema(
    "Sample string, Family_ID string, Population string, Population_Description string, Gender string, "
    "Relationship string, Siblings string, Super_Population string, Super_Population_Description string, "
    "Phase1_LC_Platform string, Phase1_LC_Centers string, Phase1_E_Platform string, Phase1_E_Centers string, "
    "In_Low_Coverage_Pilot boolean, Has_Sequence_in_Phase1 boolean, LC_Passed_QC boolean, E_Passed_QC boolean, "
    "Has_Omni_Genotypes boolean, Total_LC_Sequence double, LC_Non_Duplicated_Aligned_Coverage double, "
    "Total_Exome_Sequence double, EBV_Coverage double, LC_Indel_Ratio double, E_Indel_Ratio double")


def staged(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Staged lines of the files under one prefix (pushed down to the scan)."""
    return read_table(spark, data_dir, "source_lines").where(F.col("path").startswith(prefix))


def judged_sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sample lines with their goodness, reason and typed fields."""
    return jl.judge_lines(staged(spark, data_dir, SAMPLE_LINES), SAMPLE_INFO_SCHEMA)


def load_sample_rows(spark: SparkSession, data_dir: str, max_bad_records: int = 5,
                     load_tag: str = "staged_sample_load") -> DataFrame:
    """Load staged sample files with a per-file bad-line budget.

    Writes the per-file report, the quarantined lines, and the sample table
    with the good rows of files within budget appended; returns the report.
    """
    judged = judged_sample_lines(spark, data_dir).persist()
    try:
        report = spark.read.parquet(write_table(jl.file_report(judged, max_bad_records), "sample_load_report"))
        write_table(jl.quarantine(judged), "sample_load_quarantine")
        loaded = report.where("loaded").select("path")
        good = jl.good_rows(judged, SAMPLE_INFO_SCHEMA).join(loaded, "path", "left_semi")
        table = append_rows(read_table(spark, data_dir, "sample_info"), jl.with_load_columns(good, SAMPLE_INFO_SCHEMA, load_tag))
        log.info("sample table with the rows of %s at %s", load_tag, table)
    finally:
        judged.unpersist()
    return report.select("path", "row_count", "bad_row_count", "unknown_fields", "loaded")


def append_rows(table: DataFrame, rows: DataFrame) -> str:
    """Write old and new rows together to a new location and return its path.

    Columns that only the new rows have (load tag, row id) are null in old rows.
    """
    return write_table(table.unionByName(rows, allowMissingColumns=True), "sample_info_append")


def upserted_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sample table after replacing rows by Sample with good staged
    rows; repeated incoming keys are rejected with their lines. Writes both."""
    judged = write_and_read(judged_sample_lines(spark, data_dir).where("_good"), "sample_lines")
    incoming = jl.good_rows(judged, SAMPLE_INFO_SCHEMA)
    old = read_table(spark, data_dir, "sample_info")
    new, rejected = jl.upsert_rows(old, incoming.drop("path", "line_no"), "Sample")
    rejected_lines = incoming.join(rejected.select("Sample").distinct(), "Sample", "left_semi")
    write_table(judged.join(rejected_lines.select("path", "line_no"), ["path", "line_no"], "left_semi")
                .select("path", "line_no", "Sample", "line"), "sample_upsert_rejected")
    return write_and_read(new, "sample_info_upsert")


def upsert_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample row after the staged rows are applied, and where it comes from."""
    return upserted_samples(spark, data_dir).select("Sample", "Family_ID", "Population", "EBV_Coverage", "origin")


def _cleaned(spark: SparkSession, data_dir: str, prefix: str, schema: StructType, job: str) -> DataFrame:
    records = delimited.clean_export(staged(spark, data_dir, prefix), schema)
    path = write_ndjson(records, job)
    full = table_schema("path string, line_no bigint").fields + schema.fields
    return spark.read.schema(StructType(full)).json(path)


def clean_case_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed case records from tab-separated exports, written as JSON lines."""
    return _cleaned(spark, data_dir, CASE_LINES, delimited.CASE_EXPORT_SCHEMA, "case_export")


def clean_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repository file records; sizes such as '1.03 GB' stay text."""
    return _cleaned(spark, data_dir, FILE_LINES, delimited.FILE_EXPORT_SCHEMA, "file_export")


def flatten_samples(spark: SparkSession, path: str, sample_fields: str) -> DataFrame:
    """Samples nested in files of JSON case arrays, as flat rows of the given fields.

    Writes the rows as JSON lines and returns them read back. A file that is
    not valid JSON is an error.
    """
    cases = (spark.read.option("multiLine", "true").option("mode", "FAILFAST")
             .schema(f"samples array<struct<{sample_fields}>>").json(path))
    rows = flatten_nested(cases, "samples")
    return spark.read.schema(rows.schema).json(write_ndjson(rows, "flat_samples"))


def type_untyped_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft the schema of each export table from its cells; write typed records."""
    drafts = None
    for table, prefix in (("case", CASE_LINES), ("file", FILE_LINES)):
        lines = staged(spark, data_dir, prefix)
        names = sorted(r[0] for r in delimited.headers(lines).select(F.explode("_names")).distinct().collect())
        as_text = StructType([StructField(n, StringType()) for n in names])
        records = write_and_read(delimited.clean_export(lines, as_text), f"{table}_cells")
        types = write_and_read(describe_cells(records, names), f"{table}_types")
        write_table(coerce_cells(records, {r.column_name: r.datatype for r in types.collect()}), f"{table}_typed")
        draft = types.select(F.lit(table).alias("table_name"), "column_name",
                             F.when(F.col("datatype") == "bigint", "INTEGER").when(F.col("datatype") == "double", "FLOAT")
                             .otherwise("STRING").alias("datatype"), "filled")
        drafts = draft if drafts is None else drafts.union(draft)
    return drafts


def case_site_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case records per primary site, every site kept, ranked by count."""
    records = delimited.clean_export(staged(spark, data_dir, CASE_LINES), delimited.CASE_EXPORT_SCHEMA)
    return terms_facet(records, "PrimarySite", size=None, count_name="case_count")


# Columns of the combined LIMS object view, with their types.
LIMS_COLUMNS = {"path": "string", "ordinal": "bigint", "kind": "string", "id": "string", "sex": "string",
                "age_lower_bound": "double", "age_upper_bound": "double", "donated": "array<string>",
                "donated_by": "array<string>", "sample_type": "string", "derived_from": "string",
                "created_at": "timestamp"}


def lims_objects(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Objects of the staged LIMS files, one typed table per kind."""
    objects = write_and_read(lims.split_objects(staged(spark, data_dir, LIMS_LINES)), "lims_objects")
    lims.check_objects(objects)
    objects = lims.unnest_arrays(objects).withColumn("kind", lims.lims_kind(F.col("path")))
    strange = [r.path for r in objects.where("kind = ''").select("path").distinct().limit(5).collect()]
    if strange:
        raise ValueError(f"LIMS files of unknown kind: {strange}")
    return {kind: lims.conform(objects.where(F.col("kind") == kind), schema)
            for kind, schema in lims.LIMS_SCHEMAS.items()}


def parse_lims_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per donor or biosample object; each kind is written
    with its declared schema."""
    tables = {k: write_and_read(df, f"lims_{k}") for k, df in lims_objects(spark, data_dir).items()}
    views = [df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                         for c, t in LIMS_COLUMNS.items()]) for df in tables.values()]
    return views[0].unionByName(views[1])


def load_lims_files(spark: SparkSession, source: str, registered: DataFrame) -> DataFrame:
    """Load the LIMS files table from the JSON objects at ``source``.

    A record's path becomes the id of the registered file whose own path names
    the record, the smallest id if several do; others keep their URI. The linked
    records are written as JSON lines and loaded from there. Fields that the
    table does not declare are listed.
    """
    objects = write_and_read(lims.read_objects(spark, source), "lims_file_objects")
    lims.check_objects(objects)
    log.info("undeclared fields at %s", write_table(lims.undeclared_fields(objects, lims.FILES_SCHEMA), "undeclared_fields"))
    files = (registered.select(record_id_from_path(F.col("path"), "sequencing").alias("id"), "file_id")
             .groupBy("id").agg(F.min("file_id").alias("_file")))
    linked = (lims.typed_records(objects, lims.FILES_SCHEMA).join(files, "id", "left")
              .withColumn("path", F.coalesce("_file", "path")).select(*lims.FILES_SCHEMA.names))
    return write_and_read(jl.read_ndjson(spark, write_ndjson(linked, "lims_file_lines"), lims.FILES_SCHEMA), "lims_files")


def profile_lims_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field path of the staged LIMS objects with its JSON types and how often each occurs."""
    objects = lims.split_objects(staged(spark, data_dir, LIMS_LINES)).withColumn("kind", lims.lims_kind(F.col("path")))
    return profile_objects(objects, "kind")


def lims_unresolved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biosamples whose derived_from names no staged biosample."""
    bios = lims_objects(spark, data_dir)["biosamples"]
    ids = bios.select(F.col("id").alias("derived_from")).where(F.col("derived_from").isNotNull()).distinct()
    return (bios.where(F.col("derived_from").isNotNull()).join(ids, "derived_from", "left_anti")
            .select("path", "ordinal", "id", "derived_from"))


def lims_donation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor-to-biosample pairs stated by either side, and by which."""
    objs = lims_objects(spark, data_dir)
    from_donors = objs["donors"].select(F.col("id").alias("donor_id"), F.explode("donated").alias("biosample_id"),
                                        F.lit(True).alias("_d"), F.lit(False).alias("_b"))
    from_bios = objs["biosamples"].select(F.explode("donated_by").alias("donor_id"), F.col("id").alias("biosample_id"),
                                          F.lit(False).alias("_d"), F.lit(True).alias("_b"))
    return (from_donors.unionByName(from_bios).groupBy("donor_id", "biosample_id")
            .agg(F.max("_d").alias("in_donor"), F.max("_b").alias("in_biosample")))


def trace_donor_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors of every biosample and of the samples it was derived from, with
    the fewest steps back to a sample the donor gave."""
    objs = lims_objects(spark, data_dir)
    bios = write_and_read(objs["biosamples"].select("id", "derived_from", "donated_by"), "biosample_links")
    gave = (objs["donors"].select(F.explode("donated").alias("node"), F.col("id").alias("source"))
            .union(bios.select(F.col("id").alias("node"), F.explode("donated_by").alias("source"))))
    traced = trace_sources(bios.select(F.col("id").alias("node"), F.col("derived_from").alias("parent")), gave, "donor_lineage")
    return (traced.join(bios.select(F.col("id").alias("node")), "node", "left_semi")
            .select(F.col("node").alias("biosample_id"), F.col("source").alias("donor_id"), "steps"))


def flatten_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per biosample each donor object lists as donated."""
    donors = lims_objects(spark, data_dir)["donors"]
    return donors.select("path", "ordinal", F.col("id").alias("donor_id"),
                         F.posexplode("donated").alias("_pos", "biosample_id")).select(
        "path", "ordinal", (F.col("_pos") + 1).cast("int").alias("position"), "donor_id", "biosample_id")


# Reference SQL (DuckDB, tables as views) for the jobs above.

def _json_kinds(dtype: str) -> str:
    return {"string": "('VARCHAR')", "double": "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')",
            "boolean": "('BOOLEAN')"}[dtype]


def _good_lines_sql() -> str:
    """Per staged sample line: good flag, undeclared keys and typed values."""
    checks = " AND ".join(
        f"coalesce(try(json_type(line, '$.\"{f.name}\"')) IN ('NULL', {_json_kinds(f.dataType.simpleString())[1:-1]}),"
        f" true)" for f in SAMPLE_INFO_SCHEMA.fields)
    declared = ", ".join(f"'{f.name}'" for f in SAMPLE_INFO_SCHEMA.fields)
    return f"""
    l AS (SELECT path, line_no, line, coalesce(try(json_type(line)) = 'OBJECT', false) AS is_obj
          FROM source_lines WHERE starts_with(path, '{SAMPLE_LINES}')),
    j AS (SELECT path, line_no, line, is_obj AND {checks} AS good,
                 CASE WHEN is_obj THEN list_filter(try(json_keys(line)),
                                                   lambda k: NOT list_contains([{declared}], k)) END AS unknown
          FROM l)"""


LOAD_SAMPLE_ROWS_SQL = f"""
WITH {_good_lines_sql()},
u AS (SELECT path, list_sort(list_distinct(flatten(list(coalesce(unknown, []::VARCHAR[]))))) AS unknown_fields
      FROM j GROUP BY path)
SELECT j.path, count(*) FILTER (WHERE good)::BIGINT AS row_count, count(*) FILTER (WHERE NOT good)::BIGINT
       AS bad_row_count, any_value(u.unknown_fields) AS unknown_fields,
       count(*) FILTER (WHERE NOT good) <= 5 AS loaded
FROM j JOIN u USING (path) GROUP BY j.path
"""

STREAM_SAMPLE_LOAD_SQL = f"""
WITH {_good_lines_sql()}
SELECT DISTINCT path, line_no, try(json_extract_string(line, '$.Sample')) AS Sample,
       try(json_extract_string(line, '$.Population')) AS Population,
       try(json_extract(line, '$.EBV_Coverage')::DOUBLE) AS EBV_Coverage
FROM j WHERE good
"""

UPSERT_SAMPLE_ROWS_SQL = f"""
WITH {_good_lines_sql()},
inc AS (SELECT try(json_extract_string(line, '$.Sample')) AS Sample, try(json_extract_string(line, '$.Family_ID')) AS Family_ID,
               try(json_extract_string(line, '$.Population')) AS Population,
               try(json_extract(line, '$.EBV_Coverage')::DOUBLE) AS EBV_Coverage
        FROM j WHERE good AND try(json_extract_string(line, '$.Sample')) IS NOT NULL),
k AS (SELECT Sample FROM inc GROUP BY Sample HAVING count(*) = 1),
applied AS (SELECT * FROM inc WHERE Sample IN (SELECT Sample FROM k))
SELECT Sample, Family_ID, Population, EBV_Coverage, 'old' AS origin FROM sample_info s
WHERE s.Sample IS NULL OR s.Sample NOT IN (SELECT Sample FROM applied)
UNION ALL
SELECT Sample, Family_ID, Population, EBV_Coverage, 'incoming' FROM applied
"""


def _export_sql(prefix: str, schema: StructType) -> str:
    cols = []
    for f in schema.fields:
        raw = f"trim(cells[list_position(names, '{f.name}')])"
        clean = f"CASE WHEN {raw} IN ('', 'null', '''--') THEN NULL ELSE {raw} END"
        if f.dataType.simpleString() == "bigint":
            clean = f"CASE WHEN regexp_full_match({clean}, '[+-]?[0-9]+') THEN ({clean})::BIGINT END"
        cols.append(f"{clean} AS {f.name}")
    return f"""
    WITH l AS (SELECT * FROM source_lines WHERE starts_with(path, '{prefix}')),
    h AS (SELECT path, list_transform(string_split(line, chr(9)),
                                      lambda x: replace(regexp_replace(trim(x), '^# ', ''), ' ', '')) AS names
          FROM l WHERE line_no = 1),
    d AS (SELECT l.path, l.line_no, string_split(l.line, chr(9)) AS cells, h.names
          FROM l JOIN h USING (path) WHERE l.line_no > 1 AND l.line <> '')
    SELECT path, line_no, {", ".join(cols)} FROM d"""


CLEAN_CASE_EXPORT_SQL = _export_sql(CASE_LINES, delimited.CASE_EXPORT_SCHEMA)

CLEAN_FILE_EXPORT_SQL = _export_sql(FILE_LINES, delimited.FILE_EXPORT_SCHEMA)

CASE_SITE_FACET_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, PrimarySite))::INTEGER AS rank, PrimarySite,
       count(*)::BIGINT AS case_count
FROM ({CLEAN_CASE_EXPORT_SQL}) WHERE PrimarySite IS NOT NULL GROUP BY PrimarySite
"""


def _types_sql(table: str, prefix: str) -> str:
    whole, number = "-?(0|[1-9][0-9]*)", "-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?"
    return f"""
    SELECT '{table}' AS table_name, name AS column_name,
           CASE WHEN count(v) = 0 THEN 'STRING'
                WHEN bool_and(regexp_full_match(v, '{whole}') AND try_cast(v AS BIGINT) IS NOT NULL) FILTER (WHERE v IS NOT NULL) THEN 'INTEGER'
                WHEN bool_and(regexp_full_match(v, '{number}')) FILTER (WHERE v IS NOT NULL) THEN 'FLOAT' ELSE 'STRING' END AS datatype,
           count(v) AS filled
    FROM (SELECT name, CASE WHEN trim(cell) NOT IN ('', 'null', '''--') THEN trim(cell) END AS v FROM (
            SELECT unnest(h.names) AS name, unnest(list_resize(string_split(l.line, chr(9)), len(h.names))) AS cell
            FROM (SELECT path, list_transform(string_split(line, chr(9)),
                         lambda x: replace(regexp_replace(trim(x), '^# ', ''), ' ', '')) AS names
                  FROM source_lines WHERE starts_with(path, '{prefix}') AND line_no = 1) h
            LEFT JOIN (SELECT * FROM source_lines WHERE line_no > 1 AND line <> '') l USING (path)))
    GROUP BY name"""


TYPE_UNTYPED_EXPORTS_SQL = f"{_types_sql('case', CASE_LINES)} UNION ALL {_types_sql('file', FILE_LINES)}"
