"""Column typing, conforming, flattening and reference resolution.

All rows are made up for the tests.
"""

import pytest

from cohortspark.functions.cleaning import coerce_cells, infer_cell_types, normalize_columns
from cohortspark.functions.schema import conform_schema, table_schema
from cohortspark.operators import manifest as mf
from cohortspark.operators import records as rc


def test_column_names_are_rewritten_and_checked(spark):
    df = spark.createDataFrame([(1, 2)], "`Case ID` int, `# Genes` int")
    assert normalize_columns(df).columns == ["CaseID", "Genes"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Case ID` int, CaseID int"))


def test_one_type_per_column(spark):
    df = spark.createDataFrame([(" 7", "1.5", "00012", None), ("8", "2", "x", None)],
                               "a string, b string, c string, d string")
    types = infer_cell_types(df, ["a", "b", "c", "d"])
    assert types == {"a": "bigint", "b": "double", "c": "string", "d": "string"}
    row = coerce_cells(df, types).first()
    assert (row.a, row.b, row.c) == (7, 1.5, "00012")


def test_conform_adds_drops_and_casts(spark):
    df = spark.createDataFrame([("3", "2020-01-02 03:04:05 UTC", "extra")], "n string, t string, other string")
    out = conform_schema(df, table_schema("n bigint, t timestamp, missing string"))
    assert out.columns == ["n", "t", "missing"]
    row = out.first()
    assert row.n == 3 and row.t.year == 2020 and row.missing is None


def test_flatten_nested_keeps_listed_parent_keys(spark):
    df = spark.createDataFrame([("c1", [("s1", "p"), ("s2", "q")])],
                               "case_id string, samples array<struct<sample_id:string, portions:string>>")
    out = rc.flatten_nested(df, "samples", drop_fields=("portions",), keep=("case_id",))
    assert out.columns == ["case_id", "sample_id"]
    assert sorted(tuple(r) for r in out.collect()) == [("c1", "s1"), ("c1", "s2")]


def test_json_documents_round_trip(spark):
    df = spark.createDataFrame([("r1", "KLV", None)], "root_id string, Population string, note string")
    docs = rc.to_json_documents(df)
    back = rc.from_json_documents(docs, "Population string, note string")
    assert tuple(back.first()) == ("r1", "KLV", None)
    # Deliberately truncated JSON, made up for the test.
    broken = spark.createDataFrame([("r2", '{"Population": ')], "root_id string, document string")
    with pytest.raises(ValueError):
        rc.from_json_documents(broken, "Population string")


def test_fileref_table_and_load_result_deletes(spark):
    manifest = spark.createDataFrame([("f2", "/b/x.bam"), ("f1", "/b/x.bam"), ("f3", "/b/y.bam")],
                                     "file_id string, path string")
    paths = spark.createDataFrame([("S1", "/b/x.bam"), ("S2", "/b/z.bam")], "Sample string, path string")
    got = sorted(tuple(r) for r in mf.fileref_table(paths, manifest).collect())
    assert got == [("S1", "f1", "/b/x.bam"), ("S2", None, "/b/z.bam")]
    results = spark.createDataFrame([("t1", "j1"), ("t1", "j2"), (None, "j1")], "load_tag string, job_id string")
    assert mf.delete_load_results(results, "t1", "j1").count() == 2
    assert mf.delete_load_results(results, "t1").count() == 1


def test_range_buckets_and_later_mappings(spark):
    from cohortspark.operators.aggs import range_buckets
    from cohortspark.operators.indexing import add_mapped_fields, describe_fields
    docs = spark.createDataFrame([("a", "5"), ("b", "10"), ("c", "19.99"), ("d", None), ("e", "x")],
                                 "root_id string, v string")
    got = {(r.from_value, r.to_value): r.doc_count
           for r in range_buckets(docs, "v", [(None, 10.0), (10.0, 20.0), (20.0, None)]).collect()}
    assert got == {(None, 10.0): 1, (10.0, 20.0): 2, (20.0, None): 0}
    wider = add_mapped_fields(docs, {"notes": "text", "v": "text"})
    kinds = {r.field: r.kind for r in describe_fields(wider, {"v": "keyword"}).collect()}
    assert kinds["notes"] == "text" and kinds["v"] == "keyword"


def test_ndjson_files_and_struct_fields(spark):
    import uuid

    from cohortspark.session import work_dir
    from cohortspark.sources.json_lines import read_ndjson
    folder = f"{work_dir(spark)}/tests/ndjson-{uuid.uuid4().hex}"
    spark.createDataFrame([('{"Sample": "S1", "EBV_Coverage": 2, "Unknown": 1}',), ('{"Family_ID": "007"}',)],
                          "value string").write.text(folder)
    rows = sorted((tuple(r) for r in read_ndjson(spark, folder, table_schema(
        "Sample string, Family_ID string, EBV_Coverage double")).collect()), key=repr)
    assert rows == sorted([(None, "007", None), ("S1", None, 2.0)], key=repr)
    docs = spark.createDataFrame([("r1", ("a", 1))], "root_id string, body struct<x:string, n:int>")
    assert tuple(rc.set_field(docs, "body", "x", "b").first().body) == ("b", 1)


def test_directory_lookup_within_a_snapshot(spark):
    manifest = spark.createDataFrame([("f1", "/v/r2/a.vcf", 1), ("f2", "/v/r2/c/b.vcf", 2), ("f3", "/v/r2/c/d/e.vcf", 3),
                                      ("f4", "/v/r20/x.vcf", 4)], "file_id string, path string, size long")
    assert sorted(r.file_id for r in mf.lookup_directory(manifest, "/v/r2", 2).collect()) == ["f1", "f2"]
    assert sorted(r.file_id for r in mf.lookup_directory(manifest, "/v/r2/", -1).collect()) == ["f1", "f2", "f3"]
    assert mf.lookup_directory(manifest, "/v/r2", 0).count() == 0
    mine = spark.createDataFrame([("f2",), ("f3",)], "file_id string")
    assert sorted(r.file_id for r in mf.lookup_directory(manifest, "/v/r2", -1, mine).collect()) == ["f2", "f3"]


def test_date_buckets_do_not_depend_on_the_session_zone(spark):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from cohortspark.operators.aggs import date_histogram
    instants = [datetime(2021, 1, 31, 23, 30, tzinfo=timezone.utc), datetime(2021, 2, 1, 0, 30, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")

    def buckets():
        out = date_histogram(df, "t").select(F.unix_micros("bucket").alias("m"), "doc_count")
        return sorted((r.m, r.doc_count) for r in out.collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = buckets()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = buckets()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    starts = [int(datetime(2021, m, 1, tzinfo=timezone.utc).timestamp() * 1_000_000) for m in (1, 2)]
    assert utc == pacific == [(starts[0], 1), (starts[1], 1)]
