"""Lineage tracing against a plain breadth-first search on small graphs."""

import random

from cohortspark.operators.lineage import trace_sources


def _search(parents, sources):
    out = {}
    for start in {n for edge in parents for n in edge} | {n for n, _ in sources}:
        layer, seen, steps = {start}, {start}, 0
        while layer:
            for node, source in sources:
                if node in layer:
                    out.setdefault((start, source), steps)
            layer = {p for n, p in parents if n in layer} - seen
            seen |= layer
            steps += 1
    return out


def _check(spark, parents, sources):
    got = trace_sources(spark.createDataFrame(parents, "node string, parent string"),
                        spark.createDataFrame(sources, "node string, source string"))
    rows = got.collect()
    clean = lambda pairs: [p for p in pairs if None not in p]
    assert {(r.node, r.source): r.steps for r in rows} == _search(clean(parents), clean(sources))
    assert len(rows) == len({(r.node, r.source) for r in rows})


def test_long_chain_ending_in_one_source(spark):
    _check(spark, [(f"n{i}", f"n{i + 1}") for i in range(21)], [("n21", "d")])


def test_loops_branches_repeats_and_nulls(spark):
    rng = random.Random(3)
    parents = [(f"n{rng.randrange(12)}", f"n{rng.randrange(12)}") for _ in range(16)]
    _check(spark, parents + parents[:3] + [("n1", None), (None, "n2")],
           [("n3", "d1"), ("n7", "d2"), ("n7", "d1"), ("n7", "d1"), ("n5", None)])


def test_nothing_to_trace(spark):
    _check(spark, [], [])
