"""Properties on random small inputs built here (all values made up)."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortspark.functions.schema import table_schema
from cohortspark.operators import access as ac
from cohortspark.operators import aggs
from cohortspark.operators import indexing as ix
from cohortspark.operators import search as q
from cohortspark.operators import snapshots as sn

WORDS = ["river", "delta", "lake", "town", "harbour", "steppe"]
DOCS = table_schema("root_id string, snapshot_ids array<string>, Population string, body string")


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_unreadable_documents_change_no_hit_score_or_facet(spark):
    rnd = random.Random(7)
    readable = [(f"r{i}", ["S1"], rnd.choice(["A", "B"]), " ".join(rnd.choices(WORDS, k=rnd.randint(1, 6))))
                for i in range(30)]
    hidden = [(f"h{i}", ["S2"], rnd.choice(["A", "C"]), " ".join(rnd.choices(WORDS, k=rnd.randint(1, 6))))
              for i in range(40)]
    grants = spark.createDataFrame([("u", "S1")], "member string, snapshot_id string").select("snapshot_id")
    query = q.MatchText("body", "river lake")

    def run(rows):
        visible = ac.access_filter(_docs(spark, rows), grants)
        hits = q.search(visible, query)
        scores = {r.root_id: round(r._score, 9) for r in hits.collect()}
        facet = {r.Population: r.doc_count for r in aggs.terms_facet(hits, "Population").collect()}
        return scores, facet
    assert run(readable) == run(readable + hidden)


SAMPLE = table_schema("Sample string, Family_ID string, Population string, Population_Description string, "
                      "Super_Population string, Super_Population_Description string, Phase1_E_Platform string, "
                      "Phase1_LC_Centers string, EBV_Coverage double")
INDEX = table_schema("root_id string, snapshot_ids array<string>, date_created string, sample string, "
                     "family_id string, Population string, Super_Population string, Phase1_E_Platform string, "
                     "Phase1_LC_Centers string, EBV_Coverage string, population_description string, "
                     "super_population_description string")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), st.integers(0, 9)), min_size=1, max_size=25),
       st.lists(st.integers(0, 9), max_size=4), st.permutations(["S1", "S2", "S3"]))
def test_one_pass_equals_one_snapshot_after_another(spark, roots, existing, order):
    samples = spark.createDataFrame(
        [(f"K{k}", "F", "P", "d", "SP", "sd", None, None, 1.0) for k in range(10)]
        + [("K3", "G", "P", "d", "SP", "sd", None, None, 1.0)], SAMPLE)
    index = spark.createDataFrame([(f"K{k}", ["OLD"], "x", f"K{k}", "F", "P", "SP", None, None, "1", "d", "sd")
                                   for k in existing], INDEX)
    root_df = spark.createDataFrame([(s, f"K{k}") for s, k in roots], "snapshot_id string, root_value string")
    builder = lambda rows: ix.sample_documents(rows, "2023-01-01T00:00:00+00:00")
    sequential = index
    for sid in order:
        rows = sn.select_roots(samples, "Sample", sn.requested_roots(root_df.where(F.col("snapshot_id") == sid)))
        sequential = ix.index_snapshot(sequential, rows.drop("snapshot_id"), "Sample", sid, builder, pin=False).index
    rank = spark.createDataFrame([(sid, i) for i, sid in enumerate(order)], "snapshot_id string, _order int")
    rows = sn.select_roots(samples, "Sample", sn.requested_roots(root_df)).join(rank, "snapshot_id")
    one_pass = ix.index_many_snapshots(index, rows, "Sample", builder, pin=False).index
    norm = lambda df: sorted((r.root_id, tuple(r.snapshot_ids or ()), r.family_id) for r in df.collect())
    assert norm(one_pass) == norm(sequential)


def _bm25_brute(docs, terms, operator="or"):
    import math as m
    import re
    tok = {rid: [t.lower() for t in re.findall(r"[^\W_]+", body or "")] for rid, body in docs}
    corpus = {rid: t for rid, t in tok.items() if t}
    n = len(corpus)
    avgdl = sum(len(t) for t in corpus.values()) / n if n else 1.0
    df = {q: sum(1 for t in corpus.values() if q in t) for q in terms}
    out = {}
    for rid, t in tok.items():
        present = [q for q in terms if q in t]
        if not present or (operator == "and" and len(present) < len(terms)):
            continue
        s = 0.0
        for q in present:
            tf = t.count(q)
            s += m.log(1 + (n - df[q] + 0.5) / (df[q] + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
        out[rid] = s
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(WORDS + ["Lake", "RIVER"]), max_size=8), min_size=1, max_size=20),
       st.sampled_from(["or", "and"]))
def test_bm25_matches_brute_force(spark, bodies, operator):
    docs = [(f"d{i}", " ".join(b) if b else None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(docs, "root_id string, body string")
    got = {r.root_id: r._score for r in q.search(df, q.MatchText("body", "river, LAKE!", operator=operator)).collect()}
    want = _bm25_brute(docs, ["river", "lake"], operator)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3", "s4"]), st.integers(0, 12)), min_size=1, max_size=40))
def test_snapshot_overlap_matches_pairwise_brute_force(spark, rows):
    roots = spark.createDataFrame([(s, f"r{v}") for s, v in rows], "snapshot_id string, root_value string")
    got = {(r.snapshot_a, r.snapshot_b): (r.shared_roots, r.roots_a, r.roots_b)
           for r in sn.snapshot_overlap(roots).collect()}
    sets = {}
    for s, v in rows:
        sets.setdefault(s, set()).add(f"r{v}")
    want = {}
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b]:
                want[(a, b)] = (len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["s1", "s2", "s3"]), max_size=3), min_size=1, max_size=15),
       st.lists(st.tuples(st.sampled_from(["m1", "m2", "m3"]), st.sampled_from(["s1", "s2", "s3", "s9"])),
                min_size=1, max_size=6))
def test_visible_counts_match_brute_force(spark, memberships, grants):
    docs = spark.createDataFrame([(f"d{i}", m) for i, m in enumerate(memberships)],
                                 "root_id string, snapshot_ids array<string>")
    policies = spark.createDataFrame([("snapshot", s, "reader", m) for m, s in grants],
                                     "resource_type string, resource_id string, policy string, member string")
    got = {r.member: r.visible_docs for r in ac.visible_counts(docs, policies).collect()}
    want = {m: sum(1 for ms in memberships if set(ms) & {s for mm, s in grants if mm == m})
            for m in {m for m, _ in grants}}
    assert got == want
