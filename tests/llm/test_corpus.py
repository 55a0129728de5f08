"""Corpus operators against brute force, known answers and odd rows. All rows are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import decontamination, fixity, line_overlap, near_duplicates, quality, secrets, vector_duplicates

SCHEMA = "doc_id long, text string, row string, id string"


def _docs(spark, texts):
    """Documents with extra columns whose names operators also use."""
    return spark.createDataFrame([(k, t, "r", "i") for k, t in enumerate(texts)], SCHEMA)


def _words(n, seed):
    random.seed(seed)
    return ["".join(random.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def _components(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", " \n ", "one", "ONE", "two words", "é É"]
    for group in range(6):
        base = _words(60, group)
        for copy in range(12):
            random.seed(100 * group + copy)
            words = list(base)
            for _ in range(copy % 6):
                words[random.randrange(60)] = f"new{random.randrange(99)}"
            texts.append("  ".join(words))
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(ascii_lower))
        sets.append({tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set())
    n = len(texts)
    linked = [(a, b) for a in range(n) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(range(n), linked)
    got = {r.id: r for r in near_duplicates.near_duplicate_groups(_docs(spark, texts), shingle_words=2).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())


def test_vectors_equal_brute_force(spark):
    random_state = np.random.default_rng(4)
    base = random_state.standard_normal((8, 16))
    rows = [(k, (base[k % 8] + random_state.standard_normal(16) * 0.15 * (k % 3)).tolist(), k % 2) for k in range(160)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [1.0, None], 0), (204, rows[0][1], None), (205, rows[0][1], 0), (206, [], 1)]
    got = {r.id: r for r in vector_duplicates.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    fine = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if i < 200 or i == 205]
    linked = [(a, b) for a, u, x in fine for b, v, y in fine if a > b and x == y and u @ v >= 0.93]
    want = _components([r[0] for r in rows], linked)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in linked) for i in want}


def test_pairs_near_the_threshold_and_extreme_values_are_linked(spark):
    state, rows = np.random.default_rng(11), []
    for k in range(3000):  # pairs with a cosine of 0.9305
        u, v = np.linalg.qr(state.standard_normal((32, 2)))[0].T
        rows += [(2 * k, u.tolist(), 0), (2 * k + 1, (0.9305 * u + np.sqrt(1 - 0.9305**2) * v).tolist(), 0)]
    rows += [(9000, [1e308] * 4, 0), (9001, [1.0] * 4, 0), (9002, [1e-310] * 4, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.id: r.n_links for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    assert all(got[k] >= 1 for k in range(6000)) and [got[k] for k in (9000, 9001, 9002)] == [2, 2, 2]


def test_repeated_passages_leave_later_documents(spark):
    shared = "this passage of eight words occurs in both"
    texts = [f"first own line here\n{shared}\nThe.", f"The.\nsecond own line\n{shared}\n\nlast words of it", None, "", shared, "The.", f"{shared} indeed"]
    docs = _docs(spark, texts).union(_docs(spark, texts))
    got = line_overlap.remove_repeated_lines(docs, removed_col="gone")
    assert got.columns == [*docs.columns, "gone"] and got.count() == 14
    out = {r.doc_id: r.text for r in got.collect()}
    assert out == {0: texts[0], 1: "The.\nsecond own line\n\nlast words of it", 2: None, 3: "", 4: "", 5: "The.", 6: texts[6]}
    assert line_overlap.align([1, 2, 3, 4, 5], [9, 2, 4, 3, 5]) in ([(1, 1), (2, 3), (4, 4)], [(1, 1), (3, 2), (4, 4)])


def test_alignment_fills_gaps_and_follows_moved_blocks():
    random.seed(9)
    for _ in range(200):
        a, b = ([random.randrange(6) for _ in range(random.randrange(12))] for _ in range(2))
        pairs = line_overlap.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and all(x < u and y < v for (x, y), (u, v) in zip(pairs, pairs[1:]))
        assert bool(pairs) == bool(set(a) & set(b))
    assert line_overlap.aligned_lines([(0, 2, 9), (2, 3, 4), (5, 6, 9), (7, 8, 1)]) == [0, 1, 2, 5, 7]


def _without_shared_runs(texts, min_words):
    """Delete every line that is in a run of enough words of any earlier text."""
    rows, out = [t.split("\n") for t in texts], []
    for k, mine in enumerate(rows):
        runs = [(a, b) for a in range(len(mine)) for b in range(a + 1, len(mine) + 1) if len(" ".join(mine[a:b]).split()) >= min_words]
        gone = {i for a, b in runs for other in rows[:k] for c in range(len(other)) if other[c:c + b - a] == mine[a:b] for i in range(a, b)}
        out.append("\n".join(line for i, line in enumerate(mine) if i not in gone))
    return out


def test_every_copy_of_a_passage_leaves_later_documents(spark):
    passage = "one line of six words here"
    texts = [f"{passage}\nown", f"{passage}\nx\n{passage}\ny\n{passage}"]
    out = {r.doc_id: r.text for r in line_overlap.remove_repeated_lines(_docs(spark, texts)).collect()}
    assert out == {0: texts[0], 1: "x\ny"}
    random.seed(3)
    lines = ["a", "b c", "d e f", "g h i j", "k l m n o p"]
    texts = ["\n".join(random.choice(lines) for _ in range(random.randrange(1, 9))) for _ in range(40)]
    out = {r.doc_id: r.text for r in line_overlap.remove_repeated_lines(_docs(spark, texts)).collect()}
    assert [out[k] for k in range(40)] == _without_shared_runs(texts, 5)


def test_frequent_passages_of_short_lines_leave_later_documents(spark):
    for holders in (10, 40):
        texts = ["a b c", "d e f"] + [f"own{k}\na b c\nd e f" for k in range(holders)]
        out = {r.doc_id: r.text for r in line_overlap.remove_repeated_lines(_docs(spark, texts)).collect()}
        assert out == dict(enumerate(texts[:3] + [f"own{k}" for k in range(1, holders)]))


def test_reordered_benchmark_passages_are_found(spark):
    item = _words(40, 50)
    moved = item[20:] + _words(5, 51) + item[:20]
    texts = [" ".join(_words(30, 52) + moved), " ".join(item[:15]), None, "", ", ".join(item).upper(), " ".join(_words(300, 53))]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))], "item_id long, text string")
    for at_once in (1, 5000):
        found = decontamination.benchmark_passages(_docs(spark, texts), bench, items_at_once=at_once).collect()
        assert {(r.id, r.item, r.coverage) for r in found} == {(0, 7, 1.0), (4, 7, 1.0)}
    assert decontamination.benchmark_passages(_docs(spark, texts), bench.limit(0)).count() == 0


def test_secrets_have_exact_places_and_are_scanned_once(spark):
    hexes, key = "0123456789abcdef" * 2, "AKIA" + "Z9" * 8  # made up, as all credentials here
    texts = [f"é token = \"{hexes}\" x", "token=token:abcdefg", f"{key} and {key}", None, "", "password: short", "Api_Key:'abc123' secret=12"]
    docs = _docs(spark, texts)
    ledger = secrets.scan_new_blobs(docs)
    rows = {r.row.doc_id: [(s.rule, s.start, s.end) for s in r.secrets] for r in secrets.findings(docs, ledger).collect()}
    base = re.compile(secrets.RULES[0].pattern)
    assert rows[0] == [("assign", 2, 43), ("hex", 11, 43)]
    assert rows[2] == [("access", 0, 20), ("access", 25, 45)]
    for k in (1, 3, 4, 5, 6):
        assert rows[k] == [("assign", *m.span()) for m in base.finditer(texts[k] or "") if len(m[2]) >= 6]
    again = secrets.scan_new_blobs(docs.union(_docs(spark, ["new text"])), ledger=ledger)
    assert again.count() == ledger.count() + len(secrets.RULES)


def test_quality_separates_held_out_texts(spark):
    texts = [" ".join(_words(20 + k, k)) + "." for k in range(60)] + [" ".join([w] * 9 + ["###"]) for k in range(60) for w in _words(1, k)]
    stats = quality.add_statistics(_docs(spark, texts + [None, ""]))
    label = (F.col("row.doc_id") < 60).cast("int")
    known = stats.where("row.doc_id < 120").withColumn("label", label)
    model = quality.fit(known.where("row.doc_id % 5 <> 0"))
    scores = {r.row.doc_id: r.score for r in quality.score(stats, model).collect()}
    assert all((scores[k] >= 0.3) == (k < 60) for k in range(120)) and all(0 <= scores[k] <= 1 for k in (120, 121))
    with pytest.raises(ValueError):
        quality.fit(known.where("label = 1"))


def test_audit_finds_each_damaged_record(spark):
    rows = [("a", 700 * k, 700, f"h{k}") for k in range(3000)] + [("b", 0, 5, "x"), (None, 1, 1, "n"), ("b", None, 1, "n")]
    damaged = [("a", o, n, "bad" if o == 1400 else h) for _, o, n, h in rows[:3000] if o != 700_000] + [("c", 0, 1, "new"), ("b", 0, 5, "x")]
    schema = "archive string, offset long, length long, hash string"
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    found = {(r.archive, r.offset, r.status) for r in fixity.audit_replica(first, second).collect()}
    assert found == {("a", 1400, "altered"), ("a", 700_000, "missing"), ("c", 0, "extra")}
    assert fixity.audit_replica(first, first).count() == 0
