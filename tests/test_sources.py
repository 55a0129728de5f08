"""Staged-file parsing, cleaning and dates, on lines built here.

Every staged line below is made up for the tests, including the deliberately
broken JSON and the dirty export cells.
"""

import csv
import hashlib
import json
import random
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortspark.functions.dates import normalize_created
from cohortspark.functions.schema import table_schema
from cohortspark.operators.aggs import as_number
from cohortspark.operators.manifest import directory_rollup
from cohortspark.operators.ranking import global_position
from cohortspark.sources import delimited, files, lims
from cohortspark.sources import json_lines as jl
from cohortspark.sources.listing import _entries_of

LINES = "path string, line_no bigint, line string"
SCHEMA = table_schema("Sample string, EBV_Coverage double, In_Pilot boolean")


def _lines(spark, path, texts):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_a_filter_does_not_parse_lines_again(spark, capsys):
    judged = jl.judge_lines(_lines(spark, "/s/a.json", ['{"Sample": "S1"}', "{"]), SCHEMA)

    def parses(df):
        df.explain()
        return capsys.readouterr().out.count("sha2(")
    assert judged.where("_good").count() == 1
    assert 0 < parses(judged.where("_good")) <= parses(judged)


def test_checks_go_through_an_object_as_often_for_many_fields_as_for_one(spark, capsys):
    def passes(fields):
        schema = table_schema(", ".join(f"f{k} double" for k in range(fields)))
        jl.judge_lines(_lines(spark, "/s/a.json", ['{"f0": 1}']), schema).explain()
        return capsys.readouterr().out.count("variant_get(")
    assert 0 < passes(12) == passes(1)


def test_json_lines_types_are_strict(spark):
    texts = [
        '{"Sample": "S1", "EBV_Coverage": 2, "In_Pilot": true}',
        '{"Sample": "S2", "EBV_Coverage": 2.5, "Extra": 1}',
        '{"Sample": 7}',
        '{"EBV_Coverage": "n/a"}',
        '{"In_Pilot": "yes"}',
        '{"Sample": null, "EBV_Coverage": null}',
        '',
        '{"Sample": "S3", "EBV_Cov',
        '[1, 2]',
        '{"sample": "lower-case names are undeclared"}',
    ]
    judged = jl.judge_lines(_lines(spark, "/s/a.json", texts), SCHEMA)
    good = {r.line_no: r for r in judged.collect()}
    assert [n for n in sorted(good) if good[n]._good] == [1, 2, 6, 10]
    assert good[1].EBV_Coverage == 2.0 and good[1].In_Pilot is True
    assert good[8]._reason == "invalid JSON" and good[7]._reason == "empty line"
    assert good[9]._reason == "not a JSON object"
    report = jl.file_report(judged, max_bad_records=5).first()
    assert (report.row_count, report.bad_row_count, report.loaded) == (4, 6, False)
    assert list(report.unknown_fields) == ["Extra", "sample"]


def test_upsert_rejects_repeated_incoming_keys(spark):
    old = spark.createDataFrame([("a", 1.0), ("a", 1.5), ("b", 2.0), (None, 3.0)], "Sample string, v double")
    new = spark.createDataFrame([("a", 9.0), ("c", 4.0), ("b", 5.0), ("b", 6.0)], "Sample string, v double")
    table, rejected = jl.upsert_rows(old, new, "Sample")
    got = sorted((r.Sample or "", r.v, r.origin) for r in table.collect())
    assert got == [("", 3.0, "old"), ("a", 9.0, "incoming"), ("b", 2.0, "old"), ("c", 4.0, "incoming")]
    assert sorted(r.v for r in rejected.collect()) == [5.0, 6.0]


def test_tab_exports_clean_cells_and_pad_rows(spark):
    texts = ["Case ID\t# Mutations\tPrimary Site", "C1\t 7 \tKidney, left", "C2\t'--", "", "C3\t1.5\tnull\textra"]
    schema = table_schema("CaseID string, Mutations bigint, PrimarySite string")
    got = {r.line_no: (r.CaseID, r.Mutations, r.PrimarySite)
           for r in delimited.clean_export(_lines(spark, "/c/x.tsv", texts), schema).collect()}
    assert got == {2: ("C1", 7, "Kidney, left"), 3: ("C2", None, None), 5: ("C3", None, None)}


def test_header_rewrites_must_not_collide(spark):
    with pytest.raises(ValueError):
        delimited.clean_export(_lines(spark, "/c/y.tsv", ["Case ID\tCaseID", "a\tb"]),
                               table_schema("CaseID string"))


def test_lims_objects_split_with_braces_inside_strings(spark):
    objects = [{"id": "D1", "note": "a } tricky { value", "donated": ["B1", "B2"], "age_lower_bound": 3},
               {"id": "D2", "donated": [], "sex": "Female"},
               {"id": "D3", "nested": {"deep": [{"x": "]"}]}}]
    text = "\n".join(json.dumps(o, indent=2) for o in objects)
    lines = _lines(spark, "/lims/donors_1.json", text.split("\n"))
    split = lims.split_objects(lines)
    assert [json.loads(r.text)["id"] for r in split.orderBy("ordinal").collect()] == ["D1", "D2", "D3"]
    typed = {r.ordinal: r for r in lims.conform(split, lims.DONORS_SCHEMA).collect()}
    assert list(typed[1].donated) == ["B1", "B2"] and typed[1].age_lower_bound == 3.0
    assert list(typed[2].donated) == [] and typed[3].donated is None


def test_lims_split_across_small_blocks(spark):
    objects = [{"id": f"D{i}", "donated": [f"B{i}", f"C{i}"]} for i in range(40)]
    text = "\n".join(json.dumps(o, indent=2) for o in objects)
    lines = _lines(spark, "/lims/donors_3.json", text.split("\n"))
    got = [json.loads(r.text)["id"] for r in lims.split_objects(lines, block_lines=7).orderBy("ordinal").collect()]
    assert got == [o["id"] for o in objects]


def test_lims_file_that_does_not_parse_is_an_error(spark):
    lines = _lines(spark, "/lims/donors_2.json", ["{", '  "id": "D1"', "}", "not json"])
    with pytest.raises(ValueError):
        lims.check_objects(lims.split_objects(lines))


def test_created_stamps_in_both_encodings(spark):
    df = spark.createDataFrame([("2021-02-03 04:05:06",), ("1672531200000",), ("2021-02-30 00:00:00",),
                                ("soon",), (None,)], "d string")
    got = [r.c for r in df.select(normalize_created(F.col("d")).alias("c")).collect()]
    assert got[:2] == [datetime(2021, 2, 3, 4, 5, 6), datetime(2023, 1, 1)]
    assert got[2:] == [None, None, None]


def test_global_positions_match_a_sort(spark):
    keys = [f"k{(i * 7919) % 1000:04d}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = [(r.position, r.k) for r in global_position(df, [F.col("k").asc()]).orderBy("position").collect()]
    assert [p for p, _ in got] == list(range(1, 3001))
    assert [k for _, k in got] == sorted(keys)


def test_directory_rollup_by_hand(spark):
    files = [("f1", "/a/b/x.bam", 10, "0000000a"), ("f2", "/a/b/y.bam", 5, "0000000b"),
             ("f3", "/a/z.vcf", 1, "0000000c"), ("f4", "/top.txt", 2, "0000000d")]
    manifest = spark.createDataFrame(files, "file_id string, path string, size long, crc32c string")
    got = {r.directory: (r.total_size, r.file_count, r.checksum) for r in directory_rollup(manifest).collect()}
    md5 = lambda parts: hashlib.md5("".join(sorted(parts)).encode()).hexdigest()
    ab = md5(["0000000a", "0000000b"])
    a = md5(["0000000c", ab])
    assert got == {"/a/b": (15, 2, ab), "/a": (16, 3, a), "/": (18, 4, md5(["0000000d", a]))}


def test_read_csv_with_load_options(spark):
    import os
    import uuid

    from cohortspark.session import work_dir
    folder = f"{work_dir(spark)}/tests/csv-{uuid.uuid4().hex}"
    os.makedirs(folder)
    # A made-up export: a title line, a header, a quoted newline, an escaped
    # quote and the null marker.
    text = ('exported table\nid,note,n\n'
            '1,"two\nlines",5\n'
            '2,"says ""hi""",NA\n'
            '3,NA,7\n')
    for name in ("a.csv", "b.csv"):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    df = delimited.read_csv(spark, folder, table_schema("id bigint, note string, n bigint"),
                            skip_leading_rows=1, header=True, null_marker="NA")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == sorted([(1, "two\nlines", 5), (2, 'says "hi"', None), (3, None, 7)] * 2)


def test_csv_files_with_line_breaks_are_read_by_several_tasks(spark, tmp_path):
    random.seed(2)
    cell = lambda: "".join(random.choice(["a", "b c", ",", "\n", '"', "é", "\n\n"]) for _ in range(random.randrange(1, 7)))
    want = [[str(k), "x" + cell() + "x", random.choice([None, "y" + cell()  + "y"])] for k in range(3000)]
    with open(tmp_path / "big.csv", "w", newline="") as file:
        out = csv.writer(file, lineterminator="\r\n")
        out.writerows([["title", "line\nbreak", ""], ["k", "one", "two"], *want[:1500]])
        file.write("\n\n")
        out.writerows(want[1500:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        schema = table_schema("k string, one string, two string")
        read = delimited.read_csv(spark, str(tmp_path), schema, skip_leading_rows=1, header=True)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        assert sorted(map(list, read.collect()), key=lambda r: int(r[0])) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_listing_holds_hidden_files(spark, tmp_path):
    for name in ("a.txt", "_hid", ".dot", "_h/in side.txt", "d/e/%41.bin", "d/empty"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"" if "empty" in name else name.encode())
    listed = {r.path: r.length for r in files.list_files(spark, str(tmp_path)).collect()}
    assert listed == {"/a.txt": 5, "/_hid": 4, "/.dot": 4, "/_h/in side.txt": 14, "/d/e/%41.bin": 11, "/d/empty": 0}
    hashes = {r.path: r.md5 for r in files.register_files(spark, str(tmp_path), "t").collect()}
    assert hashes["/_h/in side.txt"] == hashlib.md5(b"_h/in side.txt").hexdigest() and len(hashes) == 6


def test_large_folders_are_listed_in_slices(tmp_path):
    for k in range(25):
        (tmp_path / f"f{k}").write_text("x" * k)
    (tmp_path / "folder").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "nowhere")
    slices = list(_entries_of(str(tmp_path), rows=10)(iter([pd.DataFrame({"path": [""]})])))
    assert [len(s) for s in slices] == [10, 10, 7]
    got = {(r.path, r.is_folder, r.length) for s in slices for r in s.itertuples()}
    assert got == {(f"/f{k}", False, k) for k in range(25)} | {("/folder", True, 0), ("/link", False, 0)}


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 6.50 ", "-.5", "1e3", "3.", "12d", "3f", "0x1p3", "NaN", "Infinity", "", None, "1 2", "1e999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(as_number(F.col("t")).alias("x")).collect()
    assert [r.x for r in rows] == [12, 6.5, -0.5, 1000, 3] + [None] * 9
