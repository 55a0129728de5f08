"""Text blocks of a web page, with the tags around them and their input vectors."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np

# Elements that start a block of their own; all others run on within a block.
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol
option p pre section select summary table tbody td textarea tfoot th thead title tr ul""".split())
# Elements whose content is never shown as text.
HIDDEN_TAGS = frozenset("script style noscript template svg iframe object head title textarea select".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
                "tr": {"tr", "td", "th"}, "option": {"option"}}
CLOSES = SELF_CLOSING | {tag: SELF_CLOSING.get(tag, set()) | {"p"} for tag in BLOCK_TAGS - {"label", "button", "option", "select", "textarea"}}

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 384, 128, 11
VECTOR_SIZE = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
SENTENCE_ENDS = ".!?…\"”:"
_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"[a-z0-9]+")


@dataclass(slots=True)
class Block:
    """A block's text and what surrounds it.

    ``path`` holds one bit per hashed name of the elements around the block, so
    its size doesn't grow with their number. ``left`` and ``entered`` count the
    elements that end and start between the block before and this one.
    """

    text: str
    path: int
    link_share: float
    left: int
    entered: int
    keep: bool


@lru_cache(maxsize=1024)
def _bits(tag: str, given: str) -> tuple[int, int, int]:
    """An element's names as path bits: for all text in it, for text directly in it, and for its children."""
    names = [tag, *(f".{n}" for n in _NAMES.findall(given))]
    return tuple(sum(1 << k for k in {crc32((n + mark).encode()) % PATH_SIZE for n in names}) for mark in ("", "<", "<<"))


class BlockParser(HTMLParser):
    """Collect the blocks of a page in page order, however badly it is nested.

    ``data-keep`` attributes mark main text in training pages, and ``keep`` the
    text outside all elements; neither becomes part of a path.
    """

    def __init__(self, keep: bool = False):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, path bits of its text, path bits that children inherit, their bits for the parent, keep
        self._open: list[tuple[str, int, int, int, bool]] = [("", 0, 0, 0, keep)]
        self._counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = self._links = self._hidden = 0
        self._last = self._lowest = 1

    def _end_block(self) -> None:
        if not self._text:
            return
        text = " ".join("".join(self._text).split())
        if text:
            _, path, _, _, keep = self._open[-1]
            depth = len(self._open)
            self.blocks.append(Block(text, path, min(1.0, self._linked / len(text)), self._last - self._lowest, depth - self._lowest, keep))
            self._last = self._lowest = depth
        self._text, self._linked = [], 0

    def _leave(self, at: int) -> None:
        self._end_block()
        for tag, *_ in self._open[at:]:
            self._counts[tag] -= 1
            self._hidden -= tag in HIDDEN_TAGS
        del self._open[at:]
        self._lowest = min(self._lowest, at)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._links += 1
        if tag == "br":
            self._text.append(" ")
        if tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS:
            return
        if self._open[-1][0] in CLOSES.get(tag, ()):
            self._leave(len(self._open) - 1)
        self._end_block()
        if tag in VOID_TAGS:
            return
        _, _, inherited, parent, keep = self._open[-1]
        names = ""
        if attrs:
            given = dict(attrs)
            names = " ".join([given.get("class") or "", given.get("id") or "", given.get("role") or ""]).lower()
            keep = given["data-keep"] == "1" if "data-keep" in given else keep
        everywhere, near, below = _bits(tag, names)
        inherited |= everywhere
        self._open.append((tag, inherited | near | parent, inherited, below, keep))
        self._counts[tag] += 1
        self._hidden += tag in HIDDEN_TAGS

    def handle_endtag(self, tag):
        if tag == "a":
            self._links = max(0, self._links - 1)
        if self._counts[tag] > 0:
            at = len(self._open) - 1
            while self._open[at][0] != tag:
                at -= 1
            self._leave(at)

    def handle_data(self, data):
        if not self._hidden:
            self._text.append(data)
            self._linked += len(data) if self._links else 0


def page_blocks(html: str, keep: bool = False) -> list[Block]:
    parser = BlockParser(keep)
    parser.feed(html)
    if _MARKUP.match(parser.rawdata):  # a tag that the page's end cuts off is no text
        parser.rawdata = ""
    parser.close()
    parser._end_block()
    return parser.blocks


def block_vectors(blocks: list[Block], longest: int) -> np.ndarray:
    """Hashed tag path, hashed words and shape of each block, one row each.

    ``longest`` is the length of the page's longest block. All words of a block
    count; their vector is scaled to length 1.
    """
    packed = np.frombuffer(b"".join(b.path.to_bytes(PATH_SIZE // 8, "little") for b in blocks), np.uint8)
    paths = np.unpackbits(packed.reshape(len(blocks), -1), axis=1, bitorder="little")
    hashes, counts = [], np.zeros(len(blocks), np.int64)
    for k, block in enumerate(blocks):
        words = block.text.lower().encode("utf-8", "replace").split()
        hashes.append(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SIZE + k * WORD_SIZE)
        counts[k] = len(words)
    words = np.bincount(np.concatenate(hashes), minlength=len(blocks) * WORD_SIZE).reshape(len(blocks), -1)
    shapes = np.array([(b.link_share, b.text[-1] in SENTENCE_ENDS, len(b.text) / longest, b.left > 1, b.entered > 1,
                        np.log1p(b.left) / 2, np.log1p(b.entered) / 2, b.text[-1] in SENTENCE_ENDS and b.link_share < 0.5, 1) for b in blocks])
    return np.concatenate([paths, words / np.maximum(np.linalg.norm(words, axis=1), 1)[:, None], np.log1p(counts)[:, None] / 4,
                           counts[:, None] < 4, shapes], axis=1, dtype=np.float32)
