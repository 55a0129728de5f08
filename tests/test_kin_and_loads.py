"""Kin groups, undone loads, new index fields and typed JSON loads on small tables. All rows are made up."""

import random
from datetime import datetime

import pytest

from cohortspark.functions.schema import conform_schema, table_schema
from cohortspark.operators import indexing as ix
from cohortspark.operators import manifest as mf
from cohortspark.operators.kinship import RELATIVE_FIELDS, unrelated_cohort
from cohortspark.plans.ingest import load_lims_files
from cohortspark.sources.json_lines import read_ndjson


def test_kin_groups_equal_a_plain_search(spark):
    random.seed(4)
    people = [f"P{k}" for k in range(120)]
    rows = [(p, *[random.choice([None, "0", "0", "0", "0", "0", f"P{random.randrange(150)}"]) for _ in RELATIVE_FIELDS]) for p in people]
    rows += [(f"C{k}", f"C{k - 1}", None, None, None, None) for k in range(1, 40)] + [rows[0], ("alone", *["0"] * 5), (None, "P1", "P2", None, None, None)]
    samples = [(p,) for p in [*people[::3], *people[::3], "C9", "C17", None, "stranger"]]
    near = {}
    for person, *relatives in rows:
        for other in relatives:
            if person and other and other != "0":
                near.setdefault(person, set()).add(other)
                near.setdefault(other, set()).add(person)
    listed, sampled, want = {r[0] for r in rows if r[0]}, {s for s, in samples}, set()
    for person in listed:
        seen, open_ = {person}, [person]
        while open_:
            for other in near.get(open_.pop(), ()):
                if other not in seen:
                    seen.add(other)
                    open_.append(other)
        kin = seen & listed
        want.add((person, min(kin), len(kin), person == min(kin & sampled, default=None)))
    schema = ", ".join(f"{c} string" for c in ("Individual_ID", *RELATIVE_FIELDS))
    got = unrelated_cohort(spark.createDataFrame(rows, schema), spark.createDataFrame(samples, "Sample string")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert unrelated_cohort(spark.createDataFrame([], schema), spark.createDataFrame([], "Sample string")).count() == 0


def test_losses_count_files_once_and_only_samples_left_bare(spark):
    roots = spark.createDataFrame([("s1", "A"), ("s1", "B"), ("s1", "C"), ("s2", "B"), ("s3", "D")], "snapshot_id string, Sample string")
    links = spark.createDataFrame([("A", "f1"), ("A", "f1"), ("B", "f1"), ("B", "f2"), ("C", "f3"), ("C", "missing"), ("D", "f2"), ("D", None), (None, "f1")],
                                  "Sample string, BAM_File_Ref string")
    manifest = spark.createDataFrame([("f1", 10), ("f2", 5), ("f3", None)], "file_id string, size long")
    got = mf.snapshot_losses(roots, links, manifest, spark.createDataFrame([("f1",), ("f3",), ("never",)], "file_id string"))
    assert sorted(map(tuple, got.collect())) == [("s1", 2, 10, 2), ("s2", 1, 10, 0)]


def test_new_fields_are_filled_from_the_one_row_of_a_key(spark):
    index = ix.apply_mapping(spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("c", "x"), (None, "x")], "root_id string, sample string"), {"sample": "text"})
    source = spark.createDataFrame([("a", " M ", True, 1), ("a", " M ", True, 1), ("b", "F", True, 1), ("b", "F", True, 2), (None, "F", True, 1)],
                                   "Sample string, Gender string, Omni boolean, n int").withColumnRenamed("Sample", "key")
    out = ix.fill_new_fields(index, source, "key", {"Gender": "keyword", "Omni": "keyword", "sample": "keyword"})
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [("a", "x", " M ", "true"), ("a", "y", " M ", "true"), ("b", "x", None, None), ("c", "x", None, None), (None, "x", None, None)], key=repr)
    assert {f.name: f.metadata["kind"] for f in out.schema} == {"root_id": "reserved", "sample": "text", "Gender": "keyword", "Omni": "keyword"}
    assert ix.fill_new_fields(index, source, "key", {"sample": "keyword"}).columns == index.columns


def test_malformed_lines_are_never_loaded(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"path": "p", "n": 1, "other": 2}\n\n{"n": 2\n{"n": "text"}\n{}\n')
    schema = table_schema("path string, n bigint")
    with pytest.raises(ValueError, match="invalid JSON"):
        read_ndjson(spark, str(tmp_path), schema, max_bad_records=1)
    assert sorted(map(tuple, read_ndjson(spark, str(tmp_path), schema, max_bad_records=2).collect()), key=repr) == [("p", 1), (None, None)]


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def test_stamps_are_utc_in_every_session(spark, new_york):
    texts = ["2020-03-04 05:06:07 UTC", "2020-03-04T05:06:07", "2020-03-04T05:06:07Z", "2020-03-04 00:06:07-05:00", "2020-03-04", "soon", None]
    out = conform_schema(spark.createDataFrame([(t,) for t in texts], "t string"), table_schema("t timestamp"))
    seconds = [r[0] for r in out.selectExpr("unix_seconds(t)").collect()]
    assert seconds == [1583298367] * 4 + [1583280000, None, None]


def test_lims_records_point_at_their_registered_files(spark, new_york, tmp_path):
    (tmp_path / "one.json").write_text('{"id": "sequencing_a", "path": "gs://b/a.bam", "created_at": "2021-01-01 00:00:00 UTC",\n"size": 7, "x": 1}{"id":\n"sequencing_b", "path": "gs://b/b.bam"}')
    (tmp_path / "two.json").write_text('[{"id": "sequencing_a", "md5sum": "m"},\n {"path": "gs://b/none"}]')
    files = spark.createDataFrame([("f2", "/x/a.1.bam"), ("f1", "/y/a.bam"), ("f3", None)], "file_id string, path string")
    out = load_lims_files(spark, str(tmp_path), files).selectExpr("id", "path", "unix_seconds(created_at)", "size", "md5sum")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([
        ("sequencing_a", "f1", int(datetime.fromisoformat("2021-01-01T00:00:00+00:00").timestamp()), 7, None), ("sequencing_b", "gs://b/b.bam", None, None, None),
        ("sequencing_a", "f1", None, None, "m"), (None, "gs://b/none", None, None, None)], key=repr)
