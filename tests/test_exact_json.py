"""Exactly one JSON value per line or piece, whatever follows or surrounds it."""

import hashlib
import json

import pytest

from cohortspark.functions.cleaning import infer_cell_types
from cohortspark.functions.json import whole_json
from cohortspark.operators.aggs import histogram, numeric_stats
from cohortspark.operators.indexing import run_builder
from cohortspark.plans.ingest import append_rows
from cohortspark.sources import lims


def test_only_one_whole_value_is_accepted(spark):
    cases = {'{"a":1}': True, ' {"a":[1,{"b":"]"}]} ': True, '{"a":1} junk': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False,
             '{"a":1}] x': False, '{"a":': False, '': False, '7': True, json.dumps({"s": "x" * 100_000}): True}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", whole_json(df.t).isNotNull().alias("ok")).collect()}
    assert got == cases


def _objects(spark, text):
    lines = [("/lims/donors_1.json", k, line) for k, line in enumerate(text.split("\n"), 1)]
    pieces = lims.split_objects(spark.createDataFrame(lines, "path string, line_no bigint, line string"))
    lims.check_objects(pieces)
    return [json.loads(r.text) for r in lims.unnest_arrays(pieces).orderBy("ordinal").collect()]


def test_objects_that_share_lines_are_all_found(spark):
    rows = [{"id": "a", "note": 'brace } { "quoted" \\'}, {"id": "b", "more": [{"x": 1}, {"x": 2}]}, {"id": "c", "long": "y" * 50_000}, {}]
    assert _objects(spark, " ".join(map(json.dumps, rows))) == rows
    assert _objects(spark, "".join(json.dumps(r, indent=1) for r in rows)) == rows
    assert _objects(spark, json.dumps(rows, indent=1)) == rows
    with pytest.raises(ValueError):
        _objects(spark, '{"id": 1} junk')


def test_numbers_keep_their_value(spark):
    docs = spark.createDataFrame([("9.999999999999998",), ("6",), ("6.00",), ("6.00000000001",), ("1234567890123456789012",), ("NaN",), ("x",), (None,)], "n string")
    stats = numeric_stats(docs, "n").first()
    assert (stats.min_value, stats.max_value, stats.cardinality) == (6.0, 1234567890123456789012.0, 4)
    small = {r.bucket: r.doc_count for r in histogram(docs.where("length(n) < 20"), "n", 10).collect()}
    assert small == {0.0: 4}


def test_zero_padded_columns_stay_text(spark):
    df = spark.createDataFrame([("007", "7", "0.5"), ("012", "0", "3")], "a string, b string, c string")
    assert infer_cell_types(df, ["a", "b", "c"]) == {"a": "string", "b": "bigint", "c": "double"}


def test_a_builder_runs_once_per_key(spark):
    calls = spark.sparkContext.accumulator(0)

    def build(root, *_):
        calls.add(1)
        return json.dumps({"name": root})

    keys = spark.createDataFrame([(f"k{i}", "s", "n", "p") for i in range(10)], "root_id string, snapshot_id string, snapshot_name string, project string")
    assert {r.name for r in run_builder(keys, build).collect()} == {f"k{i}" for i in range(10)}
    assert calls.value == 10


def test_loaded_rows_join_the_old_ones(spark):
    old = spark.createDataFrame([("A", 1)], "Sample string, n int")
    new = spark.createDataFrame([("B", 2, "tag", "r1")], "Sample string, n int, _load_tag string, _row_id string")
    rows = {r.Sample: r._load_tag for r in spark.read.parquet(append_rows(old, new)).collect()}
    assert rows == {"A": None, "B": "tag"}


def test_files_are_hashed_in_chunks(spark, tmp_path, monkeypatch):
    from cohortspark.sources import files
    monkeypatch.setattr(files, "CHUNK_BYTES", 3)
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x#1%.txt.gz").write_bytes(b"made up")
    row = files.register_files(spark, str(tmp_path), "t").first()
    assert (row.size, row.md5, row.sha256) == (7, hashlib.md5(b"made up").hexdigest(), hashlib.sha256(b"made up").hexdigest())


def test_numbers_compare_with_keywords_as_text(spark):
    from cohortspark.operators.search import Range, Term, Terms, search
    docs = spark.createDataFrame([("a", "6.00"), ("b", "6"), ("c", "x"), ("d", None)], "root_id string, v string")
    found = lambda clause: sorted(r.root_id for r in search(docs, clause).collect())
    assert found(Term("v", 6)) == ["b"]
    assert found(Terms("v", [6.0, 7])) == ["b"]
    assert found(Range("v", gte=6, lt=7)) == ["a", "b"]
