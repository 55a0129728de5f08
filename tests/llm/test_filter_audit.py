"""Filter effects against a plain count over made-up documents."""

import itertools
import random
import re

import pyarrow as pa

from cohortspark.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    random.seed(5)
    prose = [" ".join(random.choice("abcdefghijklmnop") + str(random.randrange(400)) for _ in range(n)) for n in (10, 199, 200, 260, 900)]
    return [*prose, *prose[:3], None, "", " \n ", "É é x Ab", "a" * 300 + " " + "a" * 300 + " " + "a" * 299 + "b", "same " * 250, "UPPER CASE " * 120,
            "price: $5 " * 130, "x" * 8 + " " + "x" * 16 + " " + "x" * 8, "日本 語 日本", "\x00 \x00"]


def _plain(text):
    words = WORD.findall(text or "")
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or ""))]


def test_one_pass_counts_equal_plain_counts():
    texts = _texts()
    assert filter_audit.transduce(pa.array(texts)).tolist() == [_plain(t) for t in texts]
    assert filter_audit.transduce(pa.array(texts)[3:9]).tolist() == [_plain(t) for t in texts[3:9]]
    assert filter_audit.transduce(pa.array([], pa.string())).shape == (0, 5)


def test_effects_in_every_order_equal_a_plain_replay(spark):
    texts = _texts()
    rows = [(k, t, None if k % 5 == 0 else "ab"[k % 2], "x") for k, t in enumerate(texts * 2)] + [(None, texts[0], "a", "x"), (3, texts[3], "b", "x")]
    labels = [(k, k % 2, None if k % 3 else 1) for k in range(0, 30, 2)] + [(None, 1, 1), (2, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words string")
    counted = filter_audit.count_texts(docs)
    failures = filter_audit.failure_counts(counted, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_interactions(failures).collect()}

    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    least = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    parts = {}
    for i, text, part, _ in rows:
        words, distinct, capitals, size, symbols = _plain(text)
        fails = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * size, "D": symbols > 0,
                 "E": i is not None and least[text or ""] < i}
        parts.setdefault(part or "", []).append((i, {f for f, x in fails.items() if x}))
    want, totals = {}, {}
    for part, docs in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                totals[part, f] = totals.get((part, f), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == {f} for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
    assert got == {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failure_counts(filter_audit.count_texts(none), labels)).count() == 0
