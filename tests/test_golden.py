"""Scenarios with known answers, on rows built here.

Sample ids, snapshot names and user addresses below are made up for the
tests.
"""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortspark.operators import access as ac
from cohortspark.operators import indexing as ix
from cohortspark.operators import search as q
from cohortspark.operators import snapshots as sn
from cohortspark.functions.schema import conform_schema, table_schema

AS_OF = "2023-01-01T00:00:00+00:00"

SNAPSHOT_ROOTS = {
    "A": ["HG00096", "HG00097", "HG00099", "HG00100"],
    "B": ["HG00101", "HG00102", "HG00103", "HG00105"],
    "F": ["NA20514", "HG03909", "HG04181", "HG00345"],
    "G": ["HG03167", "NA20514", "NA20792", "HG00183"],
}
SAMPLE_SCHEMA = table_schema(
    "Sample string, Family_ID string, Population string, Population_Description string, "
    "Super_Population string, Super_Population_Description string, Phase1_E_Platform string, "
    "Phase1_LC_Centers string, EBV_Coverage double")
INDEX_SCHEMA = table_schema(
    "root_id string, snapshot_ids array<string>, date_created string, sample string, family_id string, "
    "Population string, Super_Population string, Phase1_E_Platform string, Phase1_LC_Centers string, "
    "EBV_Coverage string, population_description string, super_population_description string")


@pytest.fixture(scope="module")
def samples(spark):
    names = sorted({s for v in SNAPSHOT_ROOTS.values() for s in v})
    rows = [(s, f"F{i:03d}", "KLV", "Kelvar valley", "NRD", "Northern", "SOLD", "BRX", 6.0 + i)
            for i, s in enumerate(names)]
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def _empty_index(spark):
    return spark.createDataFrame([], INDEX_SCHEMA)


def _roots(spark, *names):
    return spark.createDataFrame([(n, v) for n in names for v in SNAPSHOT_ROOTS[n]], "snapshot_id string, root_value string")


def _index(spark, samples, index, name, keep):
    rows = sn.select_roots(samples, "Sample", sn.requested_roots(_roots(spark, name))).drop("snapshot_id")
    return ix.index_snapshot(index, rows, "Sample", name, lambda r: ix.sample_documents(r, AS_OF), keep).index


def _policies(spark, grants):
    return spark.createDataFrame([("snapshot", sid, pol, m) for m, sid, pol in grants],
                                 "resource_type string, resource_id string, policy string, member string")


def _visible_count(spark, docs, grants, user):
    readable = ac.readable_snapshot_ids(_policies(spark, grants), user)
    return ac.access_filter(docs, readable).count()


def test_two_users_see_eight_and_four(spark, samples):
    index = _index(spark, samples, _index(spark, samples, _empty_index(spark), "A", True), "B", True)
    grants = [("user1@example.org", "A", "reader"), ("user1@example.org", "B", "reader"),
              ("user2@example.org", "B", "reader")]
    assert _visible_count(spark, index, grants, "user1@example.org") == 8
    assert _visible_count(spark, index, grants, "user2@example.org") == 4


def test_keep_accumulates_overlapping_membership(spark, samples):
    index = _index(spark, samples, _index(spark, samples, _empty_index(spark), "F", True), "G", True)
    assert index.count() == 7
    shared = index.where(F.col("root_id") == "NA20514").first()
    assert list(shared.snapshot_ids) == ["F", "G"]
    grants = [("u1", "F", "reader"), ("u1", "G", "reader"), ("u2", "G", "reader"), ("f_only", "F", "reader")]
    assert _visible_count(spark, index, grants, "u1") == 7
    assert _visible_count(spark, index, grants, "u2") == 4
    assert _visible_count(spark, index, grants, "f_only") == 4


def test_overwrite_resets_membership(spark, samples):
    index = _index(spark, samples, _index(spark, samples, _empty_index(spark), "F", False), "G", False)
    assert index.count() == 7
    assert list(index.where(F.col("root_id") == "NA20514").first().snapshot_ids) == ["G"]
    assert _visible_count(spark, index, [("f_only", "F", "reader")], "f_only") == 3


def test_indexing_twice_changes_nothing(spark, samples):
    once = _index(spark, samples, _empty_index(spark), "F", True)
    twice = _index(spark, samples, once, "F", True)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_many_snapshots_equal_one_after_another(spark, samples):
    sequential = _empty_index(spark)
    for name in ("F", "A", "G"):
        sequential = _index(spark, samples, sequential, name, True)
    order = spark.createDataFrame([("F", 1), ("A", 2), ("G", 3)], "snapshot_id string, _order int")
    rows = sn.select_roots(samples, "Sample", sn.requested_roots(_roots(spark, "F", "A", "G"))).join(order, "snapshot_id")
    many = ix.index_many_snapshots(_empty_index(spark), rows, "Sample", lambda r: ix.sample_documents(r, AS_OF)).index
    norm = lambda df: sorted((r.root_id, tuple(r.snapshot_ids), r.sample) for r in df.collect())
    assert norm(many) == norm(sequential)


def test_union_keeps_shared_rows_per_snapshot(spark, samples):
    rows = sn.select_roots(samples, "Sample", sn.requested_roots(_roots(spark, "F", "G")))
    catalog = spark.createDataFrame([("F", "F"), ("G", "G")], "snapshot_id string, name string")
    stacked = sn.stack_snapshots(rows, catalog)
    assert stacked.count() == 8
    assert stacked.where(F.col("Sample") == "NA20514").count() == 2


def test_custodian_only_sees_nothing(spark, samples):
    index = _index(spark, samples, _empty_index(spark), "A", True)
    assert _visible_count(spark, index, [("keeper", "A", "custodian"), ("keeper", "A", "Reader")], "keeper") == 0


def test_high_water_marks(spark):
    docs = [(f"sample{i}", ["s1"]) for i in range(10, 15)] + [(f"abc{i}", ["s2"]) for i in range(15, 18)]
    index = spark.createDataFrame(docs, "root_id string, snapshot_ids array<string>")
    snaps = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "snapshot_id string")
    got = {r.snapshot_id: (r.doc_count, r.high_water_mark) for r in ix.high_water_marks(index, snaps).collect()}
    assert got == {"s1": (5, "sample14"), "s2": (3, "abc17"), "s3": (0, "")}


def test_conflicting_rows_and_duplicate_documents_are_rejected(spark, samples):
    conflicting = samples.unionByName(samples.where(F.col("Sample") == "HG00096").withColumn("Population", F.lit("MRT")))
    index = spark.createDataFrame([("HG00097", ["X"]), ("HG00097", ["Y"])], "root_id string, snapshot_ids array<string>")
    index = conform_schema(index, INDEX_SCHEMA)
    rows = sn.select_roots(conflicting, "Sample", sn.requested_roots(_roots(spark, "A"))).drop("snapshot_id")
    result = ix.index_snapshot(index, rows, "Sample", "A", lambda r: ix.sample_documents(r, AS_OF), True)
    reasons = {r.root_id: r.reason for r in result.rejected.collect()}
    assert reasons == {"HG00096": ix.REJECT_CONFLICT, "HG00097": ix.REJECT_DUPLICATE}
    out = {(r.root_id, tuple(r.snapshot_ids)) for r in result.index.collect()}
    assert ("HG00097", ("X",)) in out and ("HG00097", ("Y",)) in out
    assert not any(rid == "HG00096" for rid, _ in out)
    assert ("HG00099", ("A",)) in out


def test_builder_output_must_be_a_json_object(spark):
    ctx = spark.createDataFrame([("r1", "s", "n", "p")], "root_id string, snapshot_id string, snapshot_name string, project string")
    with pytest.raises(Exception):
        ix.run_builder(ctx, lambda *a: "", "x string").collect()
    with pytest.raises(Exception):
        # Deliberately broken JSON, made up for the test.
        ix.run_builder(ctx, lambda *a: '{"x": ', "x string").collect()
    ok = ix.run_builder(ctx, lambda rid, sid, name, proj: '{"x": "%s-%s"}' % (rid, name), "x string")
    assert ok.first().x == "r1-n"


def test_bm25_by_hand(spark):
    texts = ["river delta river", "delta town", "quiet hills", None]
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "root_id string, body string")
    got = {r.root_id: r._score for r in q.search(docs, q.MatchText("body", "River DELTA")).collect()}
    n, avgdl = 3, (3 + 2 + 2) / 3

    def part(tf, df, dl):
        return math.log(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))
    assert set(got) == {"d0", "d1"}
    assert got["d0"] == pytest.approx(part(2, 1, 3) + part(1, 2, 3))
    assert got["d1"] == pytest.approx(part(1, 2, 2))
    assert q.search(docs, q.MatchText("body", "!!")).count() == 0


def test_negation_treats_null_as_false(spark):
    docs = spark.createDataFrame([("a", "x"), ("b", None), ("c", "y")], "root_id string, f string")
    hits = q.search(docs, q.Bool(must_not=[q.Term("f", "x")]))
    assert sorted(r.root_id for r in hits.collect()) == ["b", "c"]
    assert q.search(docs, q.Term("missing_field", "x")).count() == 0


def test_wildcard_treats_sql_wildcards_literally(spark):
    docs = spark.createDataFrame([("a", "NA_1%"), ("b", "NAX1Y"), ("c", "NA_1")], "root_id string, f string")
    got = sorted(r.root_id for r in q.search(docs, q.Wildcard("f", "NA_?%")).collect())
    assert got == ["a"]


def test_list_fields_match_any_element(spark):
    docs = spark.createDataFrame([("a", ["x", None]), ("b", []), ("c", None)], "root_id string, f array<string>")
    assert [r.root_id for r in q.search(docs, q.Term("f", "x")).collect()] == ["a"]
    assert [r.root_id for r in q.search(docs, q.Exists("f")).collect()] == ["a"]


def test_more_grants_never_hide_documents(spark, samples):
    index = _index(spark, samples, _index(spark, samples, _empty_index(spark), "A", True), "B", True)
    few = [("u", "A", "reader")]
    more = few + [("u", "B", "reader"), ("u", "Z", "reader")]
    small = {r.root_id for r in ac.access_filter(index, ac.readable_snapshot_ids(_policies(spark, few), "u")).collect()}
    large = {r.root_id for r in ac.access_filter(index, ac.readable_snapshot_ids(_policies(spark, more), "u")).collect()}
    assert small <= large


def test_large_grant_sets_use_the_join_path(spark, samples, monkeypatch):
    index = _index(spark, samples, _index(spark, samples, _empty_index(spark), "A", True), "B", True)
    grants = [("u", "A", "reader")]
    inline = ac.access_filter(index, ac.readable_snapshot_ids(_policies(spark, grants), "u"))
    monkeypatch.setattr(ac, "MAX_INLINE_GRANTS", 0)
    joined = ac.access_filter(index, ac.readable_snapshot_ids(_policies(spark, grants), "u"))
    assert sorted(r.root_id for r in inline.collect()) == sorted(r.root_id for r in joined.collect())


def test_apply_changes_uses_time_order_not_arrival(spark):
    start = _policies(spark, [("m1", "s1", "reader")])
    changes = spark.createDataFrame([
        (3, "2020-01-01 00:02:00", "remove", "m1"),
        (1, "2020-01-01 00:05:00", "add", "m1"),
        (2, "2020-01-01 00:05:00", "remove", "m2"),
        (4, "2020-01-01 00:01:00", "add", "m2"),
    ], "change_id long, changed_at string, action string, member string").select(
        "change_id", F.to_timestamp("changed_at").alias("changed_at"), "action",
        F.lit("snapshot").alias("resource_type"), F.lit("s1").alias("resource_id"),
        F.lit("reader").alias("policy"), "member")
    got = {r.member for r in ac.apply_policy_changes(start, changes).collect()}
    assert got == {"m1"}


def test_membership_trim_by_join_equals_literal_trim(spark, samples, monkeypatch):
    index = _index(spark, samples, _index(spark, samples, _empty_index(spark), "F", True), "G", True)
    ranked = index.withColumn("rank", F.row_number().over(Window.orderBy("root_id")))
    readable = ac.readable_snapshot_ids(_policies(spark, [("u", "G", "reader")]), "u")
    literal = {r.root_id: list(r.snapshot_ids) for r in ac.trim_membership(ranked, readable, key="rank").collect()}
    monkeypatch.setattr(ac, "MAX_INLINE_GRANTS", 0)
    joined = {r.root_id: list(r.snapshot_ids) for r in ac.trim_membership(ranked, readable, key="rank").collect()}
    assert literal == joined
    assert literal["NA20514"] == ["G"] and literal["HG03909"] == []


def test_access_checks_cover_every_pair_in_blocks(spark):
    members = spark.createDataFrame([("m1",), ("m2",)], "member string")
    snaps = spark.createDataFrame([(f"s{i}",) for i in range(7)], "snapshot_id string")
    whole = ac.all_pairs_requests(members, snaps)
    blocks = ac.all_pairs_requests(members, snaps, block=3)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, blocks.collect()))
    assert whole.count() == 14
