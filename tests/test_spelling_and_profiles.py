"""Corrections and JSON profiles against comparing and walking everything. All values are made up."""

import random

import pytest

from cohortspark.operators.json_profile import profile_objects
from cohortspark.operators.spelling import _closest_within, closest_terms


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_corrections_equal_comparing_every_pair(spark):
    random.seed(4)

    def damaged(text):
        text = list(text)
        for _ in range(random.randrange(4)):
            at = random.randrange(len(text) + 1)
            text[at:at + random.randrange(2)] = random.choice(["", "x", "é", " "])
        return "".join(text)

    terms = [f"HG{random.randrange(400):05d}" for _ in range(60)] + ["", "é", "ab", "long " * 20 + "end", "HG00001 "]
    values = [damaged(random.choice(terms)) for _ in range(250)] + ["", "b", "x" * 90]
    got = {r.value: tuple(r)[1:] for r in closest_terms(
        spark.createDataFrame([(v,) for v in values] + [(None,)], "value string"),
        spark.createDataFrame([(t,) for t in terms] + [(None,)], "term string")).collect()}
    want = {}
    for value in set(values):
        least, near = min((d, [t for t in set(terms) if _distance(value, t) == d]) for d in {_distance(value, t) for t in terms})
        if least <= 2:
            want[value] = (least, len(near), min(near))
    assert got == want


def test_shortened_texts_are_never_broadcast(spark, capsys):
    few, many = spark.createDataFrame([("HG1",)], "value string"), spark.createDataFrame([("HG2",), ("XY31",)], "term string")
    near = _closest_within(few, many, 2)
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in near.collect()] == [("HG1", 1, 1, "HG2")]


def test_profile_lists_every_path_with_its_types(spark):
    texts = ['{"a": 1, "b": [1.0, 2, null, {"c": true}], "a": "last"}', '[{"a": {}}, {"b": []}]', '{"a": 1e3, "n": 12345678901234567890123}', None, "{}"]
    objects = spark.createDataFrame([("k", t, 1) for t in texts] + [(None, '{"a": null}', 1)], "kind string, text string, path int")
    got = {tuple(r) for r in profile_objects(objects, "kind").collect()}
    assert got == {("k", "a", "string", 1, 1), ("k", "b", "array", 2, 2), ("k", "b[]", "float", 1, 1), ("k", "b[]", "integer", 1, 1),
                   ("k", "b[]", "null", 1, 1), ("k", "b[]", "object", 1, 1), ("k", "b[].c", "boolean", 1, 1), ("k", "a", "object", 1, 1),
                   ("k", "a", "float", 1, 1), ("k", "n", "integer", 1, 1), (None, "a", "null", 1, 1)}
    with pytest.raises(Exception, match="not a JSON object"):
        profile_objects(spark.createDataFrame([("k", "3")], "kind string, text string"), "kind").collect()
