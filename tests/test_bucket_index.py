"""Bucketed indexes and incremental refreshes. All rows are made up."""

import uuid

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import bucket_index
from cohortspark.operators.refresh import index_changed, row_states
from cohortspark.plans import indexing
from cohortspark.session import work_dir
from cohortspark.sources.tables import read_table

INDEX = "root_id string, snapshot_ids array<string>, Population string"


def _root(spark):
    return f"{work_dir(spark)}/tests/{uuid.uuid4().hex}"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_an_update_rewrites_only_the_buckets_of_its_keys(spark):
    docs, root = spark.createDataFrame([(f"k{k}", ["s"], None) for k in range(200)] + [("k1", None, "twice")], INDEX), _root(spark)
    bucket_index.create(docs, root, buckets=16)
    bucket_index.create(docs.limit(1), root)  # exists already
    assert _rows(bucket_index.read(spark, root)) == _rows(docs)
    keys = spark.createDataFrame([("k7",), ("new",)], "root_id string")
    seen = []

    def change(inside):
        seen.append(inside.count())
        return inside.where("root_id <> 'k7'").union(spark.createDataFrame([("new", ["t"], "P")], INDEX))

    touched = bucket_index.update(spark, root, 1, keys, change)
    assert len(touched) <= 2 and seen[0] < 60
    before = {r.bucket: r.path for r in bucket_index._current_list(spark, root, 1).collect()}
    after = {r.bucket: r.path for r in bucket_index._current_list(spark, root).collect()}
    assert {b for b in after if after[b] != before.get(b)} == set(touched)
    want = docs.where("root_id <> 'k7'").union(spark.createDataFrame([("new", ["t"], "P")], INDEX))
    assert _rows(bucket_index.read(spark, root)) == _rows(want)
    assert bucket_index.update(spark, root, 1, keys, change) == [] and len(seen) == 1  # a repeated batch
    assert _rows(bucket_index.read(spark, root, before=1)) == _rows(docs)


def test_empty_indexes_and_buckets(spark):
    docs, root = spark.createDataFrame([], INDEX), _root(spark)
    with pytest.raises(ValueError):
        bucket_index.read(spark, root)
    bucket_index.create(docs, root, buckets=4)
    assert bucket_index.read(spark, root).count() == 0
    one = spark.createDataFrame([("a", ["s"], "P")], INDEX)
    bucket_index.update(spark, root, 1, one, lambda inside: inside.union(one))
    assert _rows(bucket_index.read(spark, root)) == _rows(one)
    bucket_index.update(spark, root, 2, one, lambda inside: inside.limit(0))
    assert bucket_index.read(spark, root).columns == one.columns and bucket_index.read(spark, root).count() == 0
    assert bucket_index.update(spark, root, 3, docs, lambda inside: inside) == []


def test_only_new_and_changed_samples_are_indexed(spark):
    schema = "Sample string, Population string, Coverage double"
    old = spark.createDataFrame([("a", "P", 1.0), ("b", "P", None), ("c", "P", 3.0), ("c", "Q", 3.0), ("d", "P", 4.0), ("f", None, None)], schema)
    new = spark.createDataFrame([("a", "P", 1.0), ("a", "P", 1.0), ("b", None, None), ("c", "P", 3.0), ("c", "Q", 3.0), ("d", "P", 5.0),
                                 ("e", "P", 6.0), ("0", "P", 7.0), ("x", "P", 8.0), (None, "P", 9.0), ("f", None, None)], schema)
    index = spark.createDataFrame([("a", ["s", "t"], "P"), ("b", ["s"], "P"), ("d", ["s"], "P"), ("d", None, "P"), ("f", ["t"], "P"), ("x", ["s"], "old")], INDEX)
    roots = spark.createDataFrame([(k,) for k in "abcdef0"] + [("a",), (None,), ("gone",)], "root_value string")
    build = lambda rows: rows.select(F.col("Sample").alias("root_id"), "Population")
    first = index_changed(index, new, "Sample", roots, "s", build, row_states(old, "Sample"))
    assert {(r.root_id, r.is_new, tuple(r.snapshot_ids)) for r in first.indexed.collect()} == {
        ("b", False, ("s",)), ("e", True, ("s",)), ("0", True, ("s",)), ("f", False, ("t", "s"))}
    assert {r.root_id for r in first.rejected.collect()} == {"c", "d"}
    assert _rows(first.index.where("root_id in ('a', 'd', 'x')")) == _rows(index.where("root_id in ('a', 'd', 'x')"))
    assert index_changed(first.index, new, "Sample", roots, "s", build, first.states).indexed.count() == 0
    later = new.where("Sample <> '0'").union(spark.createDataFrame([("0", "changed", 7.0)], schema))
    assert [r.root_id for r in index_changed(first.index, later, "Sample", roots, "s", build, first.states).indexed.collect()] == ["0"]


def test_changed_documents_are_built_once(spark):
    rows = spark.createDataFrame([("a", "P"), ("b", "Q"), ("b", "Q")], "Sample string, Population string")
    index, roots = spark.createDataFrame([], INDEX), spark.createDataFrame([("a",), ("b",)], "root_value string")
    built = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            built.add(len(batch))
            yield batch

    build = lambda found: found.select(F.col("Sample").alias("root_id"), "Population").mapInPandas(count, "root_id string, Population string")
    done = index_changed(index, rows, "Sample", roots, "s", build, row_states(rows.limit(0), "Sample"))
    assert _rows(done.index) == [("a", ["s"], "P"), ("b", ["s"], "Q")] and done.indexed.count() == 2
    assert built.value == 2


def test_refresh_job_touches_what_the_load_changed(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sid = indexing.snapshot_id(read_table(spark, data_dir, "snapshots"), "all_samples_release")
    listed = read_table(spark, data_dir, "index_docs").where(F.array_contains("snapshot_ids", sid)).select("root_id")
    loaded = indexing.upserted_samples(spark, data_dir).where("origin = 'incoming'").select(F.col("Sample").alias("root_id"))
    done = indexing.index_changed_samples(spark, data_dir)
    assert done.count() > 0 and done.join(listed, "root_id", "left_semi").join(loaded, "root_id", "left_anti").count() == 0
