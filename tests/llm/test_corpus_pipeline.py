"""Stages of the corpus pipeline on small tables. All rows are made up."""

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark):
    words = [[f"{name}{k}" for k in range(80)] for name in "abcde"]
    texts = [" ".join(w) for w in words]
    near = [" ".join(w[:-1] + ["other"]) for w in words]
    rows = [(1, texts[0], "x"), (1, texts[0], "y"), (2, near[0], "x"),   # a repeated row and a near copy
            (3, texts[1], "x"), (3, near[1], "x"),                        # one id, two versions
            (None, texts[2], "x"), (None, texts[2], "x"), (None, near[2], "x"),
            (None, texts[3], "x"), (4, near[3], "x"), (5, texts[4], "x"), (6, None, "x"), (7, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    left = [tuple(r) for r in left.collect()]
    assert all(row in rows for row in left)
    groups = [next((k for k, w in enumerate(words) if (text or "").startswith(w[0])), None) for _, text, _ in left]
    assert sorted(g for g in groups if g is not None) == [0, 1, 2, 3, 4] and groups.count(None) == 2
    assert {r[0] for r in left} == {1, 3, None, 4, 5, 6, 7}
