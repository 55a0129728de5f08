"""Main text of hand-written pages whose layouts training never makes, and of odd input."""

import time

import numpy as np
import pytest

from cohortspark.llm import page_text

# Made up for the test.
LINES = ["Why rivers bend",
         "Rivers rarely run straight for long. Small differences in the bed push the water to one side, and the outer bank wears away.",
         "Over many years the bend grows until the river cuts through its neck and leaves a lake behind."]
ARTICLE = f"<h1>{LINES[0]}</h1><p>{LINES[1]}</p>\n<p>{LINES[2]}</p>"
MENU = "<a href=/>Home</a> <a href=/n>News</a> <a href=/c>Contact</a>"
LEGAL = "Copyright 2024 Example. All rights reserved."

PAGES = {
    "plain elements": f"<html><body><div>{MENU}</div><div>{ARTICLE}</div><div>{LEGAL}</div></body></html>",
    "random names": f"<div class='x1'><ul><li>{MENU}</li></ul></div><div class='x2'>{ARTICLE}</div><div class='x3'>We use cookies. Accept</div>",
    "no surroundings": f"<body>{ARTICLE}</body>",
    "table layout": f"<table><tr><td>{MENU}</td><td>{ARTICLE}</td></tr></table>",
    "telling elements": f"<header>Site</header><nav>{MENU}</nav><main>{ARTICLE}<aside>Related: lakes</aside></main><footer>Terms</footer>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_article_is_found_in_any_layout(layout):
    assert page_text.main_texts(page_text.train(), [PAGES[layout]]) == ["\n".join(LINES)]


def test_labeller_on_unseen_pages():
    weights, random = page_text.train(), np.random.default_rng(77)
    right = total = 0
    for blocks in filter(None, (page_text.made_up_blocks(random) for _ in range(300))):
        scores = page_text.keep_scores(weights, [blocks])[0]
        right, total = right + sum((s > 0) == b.keep for s, b in zip(scores, blocks)), total + len(blocks)
    assert right / total > 0.985


def test_cost_grows_with_the_page_not_with_its_nesting():
    weights, start = page_text.train(), time.process_time()
    page_text.main_texts(weights, ["<div>" * 50_000 + "</p>" * 50_000 + "word", "<div class=a>one two" * 20_000])
    assert time.process_time() - start < 60


def test_rows_columns_and_odd_pages(spark):
    html = ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<p>three &eacute;<script>no()</script>"
            "</article><footer>&copy; rights reserved</footer>")
    rows = [(1, html, "a"), (2, None, None), (3, "", "b"), (4, "<p", "c"), (1, html, "a"), (None, LINES[1], "d")]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")  # a column named like the result is replaced
    found = page_text.extract_text(pages)
    assert found.columns == ["page_id", "main_text"]
    main = "A & B\nOne two\nthree é"
    assert sorted((r.page_id or 0, r.main_text) for r in found.collect()) == [(0, LINES[1]), (1, main), (1, main), (2, ""), (3, ""), (4, "")]
    assert page_text.extract_text(pages.limit(0)).count() == 0
