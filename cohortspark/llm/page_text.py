"""Main text of web pages, by a recurrent labeller of text blocks.

A small bidirectional LSTM reads a page's blocks in order, each as hashed tag
path and words, and decides for every block whether it belongs to the article.
It is trained here, on made-up pages of many layouts whose main text is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.page_blocks import VECTOR_SIZE, Block, block_vectors, page_blocks
from cohortspark.llm.text_bytes import text_slices

HIDDEN = 20
CELLS = 16_384  # blocks labelled at once
SLICE = 2_048  # blocks whose vectors are held at once

# Names that some training pages give to any part, whatever it holds.
MISLEADING = ["content", "sidebar", "header", "footer", "widget", "menu", "post", "ad", "comments", "main", "text", "notice"]
# What surrounds the parts of the made-up training pages.
ARTICLES = ["article", "main", "div class=content", "div class=article-body", "div id=main", "div class=post",
            "div class=entry-content", "section class=story", "div id=content class=text", "div role=main", "article class=post"]
OTHERS = {
    "menu": ["nav", "ul class=menu", "div class=navbar", "div id=navigation", "div class=breadcrumbs", "nav class=main-nav", "div role=navigation"],
    "header": ["header", "div class=header", "div id=masthead", "div class=top-bar", "div role=banner"],
    "footer": ["footer", "div class=footer", "div id=footer", "div class=copyright", "div role=contentinfo"],
    "sidebar": ["aside", "aside", "aside class=related", "div class=sidebar", "div id=sidebar", "div class=related", "section class=widget", "div class=trending"],
    "notice": ["div class=cookie-notice", "div class=alert", "div id=consent", "div class=newsletter", "div class=popup", "section class=notice"],
    "advert": ["div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div class=promo", "aside class=advertisement"],
    "form": ["form", "form class=search", "div class=login", "form id=subscribe", "div class=signup"],
    "comments": ["section class=comments", "div id=comments", "div class=comment-list", "div class=discussion", "ol class=comments", "div class=replies"],
}
PHRASES = {
    "menu": "home about contact news login more", "header": "welcome site search menu", "footer": "© copyright privacy terms rights reserved",
    "sidebar": "related popular latest read more", "notice": "cookies accept we use settings subscribe", "advert": "buy now offer sponsored sale",
    "form": "name email send submit search password", "comments": "reply says wrote posted comment agree thanks",
}


LETTERS = np.array(list("aeiounrstlhdcmpéüñ"))


def _text(random: np.random.Generator, low: int, high: int, stop: float = 0.7, hints: str = "", share: float = 0.0) -> str:
    """Nonsense words, a ``share`` of them replaced by hints, with a full stop in a share ``stop`` of the cases."""
    sizes = random.integers(2, 10, random.integers(low, high))
    drawn = "".join(random.choice(LETTERS, sizes.sum()))
    words = [drawn[end - size:end] for end, size in zip(sizes.cumsum(), sizes)]
    for k, draw in enumerate(random.random(len(words))):
        if hints and draw < share:
            words[k] = str(random.choice(hints.split()))
        elif draw > 0.92:
            words[k] += str(random.choice([",", "."]))
    return " ".join(words).capitalize() + ("." if random.random() < stop else "")


def made_up_page(random: np.random.Generator) -> str:
    """A page of nonsense words in a random layout; ``data-keep`` marks its article.

    In half of the pages the names of elements tell what they hold. In the
    others they are missing, random or misleading, so that mostly shape, words
    and order tell the article from its surroundings.
    """
    naming = str(random.choice(["telling", "none", "random", "misleading"], p=[0.5, 0.2, 0.2, 0.1]))
    telling = naming == "telling"

    def element(opening: str, inner: str, keep: int) -> str:
        tag, *attributes = opening.split(" ")
        if not telling:
            if random.random() < 0.7 or tag in ("div", "ul", "ol"):
                tag = str(random.choice(["div", "div", "div", "section", "td"]))
            name = f"{random.choice(LETTERS[:12])}{random.integers(100)}"
            if naming == "misleading" and random.random() < 0.5:
                name = str(random.choice(MISLEADING))
            attributes = [] if naming == "none" else [f"class={name}"]
        written = "".join(f' {a.split("=")[0]}="{a.split("=")[1]}"' for a in attributes)
        return f'<{tag}{written} data-keep="{keep}">{inner}</{tag}>'

    def other(kind: str) -> str:
        rows = random.integers(1, 8 if kind in ("menu", "sidebar", "comments") else 3)
        long = {"comments": 40, "advert": 25, "footer": 25, "notice": 25, "sidebar": 20}.get(kind, 4)
        share = 0.5 if not telling else 0.3 if random.random() < 0.6 else 0
        parts = [_text(random, 1, 1 + long, hints=PHRASES[kind], share=share) for _ in range(rows)]
        if kind in ("menu", "sidebar") and (not telling or random.random() < 0.8):
            joined = "".join(f"<li><a href=x>{p}</a></li>" for p in parts)
            inner = f"<ul>{joined}</ul>" if random.random() < 0.8 else joined.replace("li>", "span> ")
        else:
            inner = "".join(random.choice(["<p>{}</p>", "<div>{}</div>", "{}<br>"]).format(p) for p in parts)
        return element(str(random.choice(OTHERS[kind])), inner, 0)

    parts = _article(random)
    for kind in ("advert", "notice", "form", "comments", "sidebar"):
        if random.random() < 0.2:
            parts.insert(len(parts) if kind == "comments" else random.integers(1, len(parts) + 1), other(kind))
    page = [other(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if random.random() < 0.4]
    bare = not telling and random.random() < 0.2  # the article's blocks lie between the others, without an element of their own
    page.append("".join(parts) if bare else element(str(random.choice(ARTICLES)), "".join(parts), 1))
    page += [other(k) for k in ("comments", "sidebar", "advert", "form", "menu", "footer") if random.random() < 0.4]
    body = "".join(page)
    if not bare and random.random() < 0.3:
        body = element("div class=wrapper", body, 0)
    return f'<html><head><title>x</title></head><body data-keep="{int(bare)}">{body}</body></html>'


def _article(random: np.random.Generator) -> list[str]:
    """Headings, paragraphs, lists and quotations of a made-up article."""

    def paragraph() -> str:
        draw = random.random()
        if draw < 0.06:
            return f"<h2>{_text(random, 1, 7, stop=0.1)}</h2>"
        if draw < 0.12:
            return "<ul>" + "".join(f"<li>{_text(random, 1, 15)}</li>" for _ in range(random.integers(1, 5))) + "</ul>"
        if draw < 0.16:
            return f"<blockquote><p>{_text(random, 5, 30)}</p></blockquote>"
        if draw < 0.2:  # one word over and over
            return "<p>" + " ".join([_text(random, 1, 2, stop=0)] * int(random.integers(5, 300)))
        forms = ["<p>{}</p>", "<p><b>{}<br>", "<p>{}", "<div>{}</div>", "<p>{} <a href=x>more</a> words.</p>"]
        return str(random.choice(forms, p=[0.6, 0.1, 0.1, 0.1, 0.1])).format(_text(random, 1, 3 if draw > 0.92 else 60, stop=0.85))

    title = [f"<h1>{_text(random, 1, 12, stop=0.1)}</h1>"] if random.random() < 0.8 else []
    parts = [*title, f"<p>{_text(random, 12, 70, stop=0.95)}</p>", *(paragraph() for _ in range(random.integers(0, 13)))]
    if random.random() < 0.12:  # a short paragraph many times in a row, as in verse or logs
        at = random.integers(1, len(parts) + 1)
        parts[at:at] = [f"<p>{_text(random, 1, 5)}</p>"] * int(random.integers(3, 60))
    return parts


def made_up_blocks(random: np.random.Generator) -> list[Block]:
    """Labelled blocks of a made-up page; one page in 20 is plain text or nothing but an article."""
    if random.random() >= 0.05:
        return page_blocks(made_up_page(random))
    bare = "".join(_article(random))
    return page_blocks(re.sub("<[^>]*>", " ", bare) if random.random() < 0.6 else bare, keep=True)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pass(inputs: np.ndarray, mask: np.ndarray, u: np.ndarray, tape: list | None = None) -> np.ndarray:
    """One direction of the LSTM over (time, page, gate inputs); padding keeps the state."""
    h = c = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    out = np.zeros((*inputs.shape[:2], HIDDEN), np.float32)
    for t in range(len(inputs)):
        gates = inputs[t] + h @ u
        opened = _squash(gates[:, :3 * HIDDEN])
        i, f, o = opened[:, :HIDDEN], opened[:, HIDDEN:2 * HIDDEN], opened[:, 2 * HIDDEN:]
        g, m = np.tanh(gates[:, 3 * HIDDEN:]), mask[t][:, None]
        cell = f * c + i * g
        shown = np.tanh(cell)
        if tape is not None:
            tape.append((h, c, i, f, o, g, shown, m))
        c, h = np.where(m, cell, c), np.where(m, o * shown, h)
        out[t] = h
    return out


def _back(x: np.ndarray, tape: list, d_out: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights."""
    dh = dc = np.zeros(d_out.shape[1:], np.float32)
    d_gates, d_u = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, tc, m = tape[t]
        dh = dh + d_out[t]
        now, cell = np.where(m, dh, 0), np.where(m, dc, 0)
        cell = cell + now * o * (1 - tc**2)
        d_gates[t] = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), now * tc * o * (1 - o), cell * i * (1 - g**2)], 1)
        d_u += h.T @ d_gates[t]
        dh, dc = np.where(m, 0, dh) + d_gates[t] @ u.T, np.where(m, 0, dc) + cell * f
    return np.tensordot(x, d_gates, ((0, 1), (0, 1))), d_u


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, True
    return x, mask


def page_vectors(blocks: list[Block]) -> np.ndarray:
    return block_vectors(blocks, max(len(b.text) for b in blocks))


def keep_scores(weights: tuple, pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, the log odds of each block to be main text.

    Vectors are turned into gate inputs a slice of blocks at a time, so a page
    of very many blocks needs little memory.
    """
    w1, u1, w2, u2, v = weights
    to_gates = np.concatenate([w1, w2, v[2 * HIDDEN:, None]], axis=1)
    gates = []
    for blocks in pages:
        longest = max(len(b.text) for b in blocks)
        gates.append(np.concatenate([block_vectors(blocks[at:at + SLICE], longest) @ to_gates for at in range(0, len(blocks), SLICE)]))
    x, mask = _padded(gates)
    ahead = _pass(x[..., :4 * HIDDEN], mask, u1)
    behind = _pass(x[::-1, :, 4 * HIDDEN:8 * HIDDEN], mask[::-1], u2)[::-1]
    scores = ahead @ v[:HIDDEN] + behind @ v[HIDDEN:2 * HIDDEN] + x[..., -1]
    return [scores[:len(page), k] for k, page in enumerate(pages)]


@lru_cache(maxsize=1)
def train(pages: int = 3000, epochs: int = 4, seed: int = 5) -> tuple:
    """Fit the labeller with Adam on made-up pages; the result depends on the arguments only."""
    random = np.random.default_rng(seed)
    made = [made_up_blocks(random) for _ in range(pages)]
    data = sorted(((page_vectors(b), np.array([x.keep for x in b], np.float32)) for b in made if b), key=lambda p: len(p[0]))
    shape = [(VECTOR_SIZE, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + VECTOR_SIZE,)]
    weights = [(random.standard_normal(s) * 0.1).astype(np.float32) for s in shape]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for at in random.permutation(range(0, len(data), 24)):
            x, mask = _padded([p for p, _ in data[at:at + 24]])
            y = np.zeros(mask.shape, np.float32)
            for k, (_, labels) in enumerate(data[at:at + 24]):
                y[:len(labels), k] = labels
            w1, u1, w2, u2, v = weights
            tape1, tape2 = [], []
            ahead = _pass(x @ w1, mask, u1, tape1)
            behind = _pass(x[::-1] @ w2, mask[::-1], u2, tape2)
            all_in = np.concatenate([ahead, behind[::-1], x], axis=2)
            error = np.where(mask, _squash(all_in @ v) - y, 0).astype(np.float32) / mask.sum() * 10
            d_in = error[..., None] * v
            grads = [*_back(x, tape1, d_in[..., :HIDDEN], w1, u1),
                     *_back(x[::-1], tape2, d_in[::-1, :, HIDDEN:2 * HIDDEN], w2, u2), np.tensordot(all_in, error, ((0, 1), (0, 1)))]
            step += 1
            for k, grad in enumerate(grads):
                first[k] = 0.9 * first[k] + 0.1 * grad
                second[k] = 0.99 * second[k] + 0.01 * grad**2
                rate = 0.01 * (1 - epoch / epochs)
                weights[k] = (weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return tuple(weights)


def main_texts(weights: tuple, pages: list[str | None]) -> list[str]:
    """The main text of each page: kept blocks in page order, one per line."""
    blocks = [page_blocks(html or "") for html in pages]
    out = [""] * len(pages)
    order, group = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k])), []
    for k in [*order, None]:
        if group and (k is None or (len(group) + 1) * len(blocks[k]) > CELLS):
            for page, scores in zip(group, keep_scores(weights, [blocks[g] for g in group])):
                out[page] = "\n".join(b.text for b, s in zip(blocks[page], scores) if s > 0)
            group = []
        group.append(k)
    return out


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "main_text") -> DataFrame:
    """Add the main text of every page as ``into``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out; scripts, styles and markup never count as text. Character
    references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line feed. Null or empty pages, and pages without
    main text, give an empty string. All other columns but the html pass through.
    """
    weights = train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "_html"):
                texts = main_texts(weights, batch.column("_html").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(texts, pa.string())], ["_row", "_text"])

    rest = [c for c in pages.columns if c not in (html_col, into)]
    packed = pages.select(F.struct(*rest).alias("_row"), F.col(html_col).cast("string").alias("_html"))
    return (packed.mapInArrow(run, f"_row {packed.schema['_row'].dataType.simpleString()}, _text string")
            .select("_row.*", F.col("_text").alias(into)))
