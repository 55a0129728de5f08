"""Byte-level BPE encoding by speculation and checks, and decoding.

A greedy longest match proposes tokens for each distinct word. The proposal is
the exact encoding if every pair of neighbours is *compatible*: while the two
tokens are built up by merges, no merge ever joins a piece at the end of the
first with a piece at the start of the second. All pairs of a batch are checked
together; only words with a failing pair go through exact merging.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.text_bytes import text_slices

# How byte-level BPE splits a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII, Latin letters and common punctuation, which the standard library splits in half the time.
LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\t-\r {LATIN}0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
NOT_LATIN = re.compile(r"[^\u0000-\u007f\u00c0-\u024f\u2010-\u2027]")
NEVER = np.iinfo(np.int64).max
NOTHING = (NEVER, -1)
LONG_WORD = 64
MOST_WORDS = 250_000
SLICE_BYTES = 1 << 20


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def split_words(text: str) -> list[str]:
    return (LATIN_WORD if text.isascii() or not NOT_LATIN.search(text) else WORD).findall(text)


class _Numbers(dict):
    """Words and their numbers. A word gets the next number when it is first looked up, and is listed as new."""

    def __init__(self, words):
        super().__init__(zip(words, range(len(words))))
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Vocabulary:
    """Token bytes, merge ranks and special strings of a byte-level BPE file."""

    def __init__(self, content: str):
        self.content = content
        spec = json.loads(content)
        names = byte_names()
        ids = spec["model"]["vocab"]
        self.tokens = {bytes(names[c] for c in text): i for text, i in ids.items()}
        self.longest = max(map(len, self.tokens))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: b for b, i in self.tokens.items()} | {i: s.encode() for s, i in self.special.items()}
        self.split = self.splitter(self.special)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        size = max(self.bytes_of) + 1
        made_at = np.full(size, -1, np.int64)
        left, right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            new = ids[a + b]
            self.merges[ids[a], ids[b]] = (rank, new)
            if made_at[new] < 0:
                made_at[new], left[new], right[new] = rank, ids[a], ids[b]
        self.ends = self._spine(right, made_at)
        self.starts = self._spine(left, made_at)
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self._size, self._keys = size, keys[order]
        self._ranks = np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.forget()
        self.blob = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), np.uint8)
        self.blob_ends = np.concatenate([[0], np.cumsum([len(self.bytes_of.get(i, b"")) for i in range(size)])])
        made = np.flatnonzero(made_at >= 0)
        self.reachable = np.ones(size, bool)
        self.reachable[made] = self._undisturbed(left[made], right[made], made_at[made])

    @staticmethod
    def splitter(special: dict[str, int]) -> regex.Pattern | None:
        """A pattern that cuts a text at its special strings and keeps them."""
        return regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def forget(self) -> None:
        """Start a store of encoded words with the special strings: word to number, and each number's ids."""
        self.known = _Numbers(list(self.special))
        self.known_ids = np.array(list(self.special.values()), np.int32)
        self.known_ends = np.arange(len(self.special) + 1, dtype=np.int64)

    def number(self, words: list[str]) -> np.ndarray:
        """The number of each word in the store; new words are encoded, each once."""
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if self.known.new:
            rows = self.encode_words([w.encode() for w in self.known.new])
            self.known.new = []
            ends = self.known_ends[-1] + np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)))
            ids = np.fromiter(chain.from_iterable(rows), np.int32, int(ends[-1] - self.known_ends[-1]))
            self.known_ids = np.concatenate([self.known_ids, ids])
            self.known_ends = np.concatenate([self.known_ends, ends])
        return numbers

    @staticmethod
    def _spine(child: np.ndarray, made_at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per depth, the piece at one edge of every token and when it is merged away."""
        piece, gone = np.arange(len(child)), np.full(len(child), NEVER)
        out = []
        while (piece >= 0).any():
            out.append((piece, gone))
            piece, gone = np.where(piece >= 0, child[piece], -1), np.where(piece >= 0, made_at[piece], NEVER)
        return out

    def _undisturbed(self, first: np.ndarray, second: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge crosses the border of two tokens before rank ``until``.

        Equal ranks merge from the left: a piece leaves the first token before
        an equal merge across the border, which comes before one to its right.
        """
        fine = np.ones(len(first), bool)
        for end, end_gone in self.ends:
            a = end[first]
            if not (a >= 0).any():
                break
            for start, start_gone in self.starts:
                b = start[second]
                if not (b >= 0).any():
                    break
                key = np.where((a >= 0) & (b >= 0), a * self._size + b, -1)
                at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                rank = np.where(self._keys[at] == key, self._ranks[at], NEVER)
                fine &= ~((rank < end_gone[first]) & (rank <= start_gone[second]) & (rank < until) & (rank < NEVER))
        return fine

    def longest_match(self, word: bytes) -> list[int]:
        """Greedy longest tokens from the left; every single byte is a token."""
        out, at = [], 0
        while at < len(word):
            size = min(self.longest, len(word) - at)
            while (token := self.tokens.get(word[at:at + size])) is None:
                size -= 1
            out.append(token)
            at += size
        return out

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding: lowest-ranked pair first, leftmost among equals."""
        piece, merges = [self.tokens[word[k:k + 1]] for k in range(len(word))], self.merges
        if len(piece) > LONG_WORD:
            return self._merge_long(piece)
        found = [merges.get(pair, NOTHING) for pair in zip(piece, piece[1:])]
        while found:
            rank, new = best = min(found)
            if rank == NEVER:
                break
            k = found.index(best)
            piece[k:k + 2] = [new]
            del found[k]
            if k:
                found[k - 1] = merges.get((piece[k - 1], new), NOTHING)
            if k < len(found):
                found[k] = merges.get((new, piece[k + 1]), NOTHING)
        return piece

    def _merge_long(self, piece: list[int]) -> list[int]:
        """The same with a heap of pairs and linked pieces, for very long words."""
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        heap = [(self.merges[pair][0], k, *pair) for k, pair in enumerate(zip(piece, piece[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            _, k, left, right = heapq.heappop(heap)
            n = after[k]
            if piece[k] != left or n >= len(piece) or piece[n] != right:
                continue
            piece[k], piece[n] = self.merges[left, right][1], -1
            after[k] = after[n]
            if after[n] < len(piece):
                before[after[n]] = k
            for i in (before[k], k):
                if i >= 0 and after[i] < len(piece) and (pair := (piece[i], piece[after[i]])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair][0], i, *pair))
        return [t for t in piece if t >= 0]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Encode distinct words: propose, check all neighbours at once, repair."""
        proposed = [self.longest_match(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        good = np.ones(len(words), bool)
        good[owner[~self.reachable[flat]]] = False
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inner] * self._size + flat[inner + 1], return_inverse=True)
        good[owner[inner[~self._undisturbed(pairs // self._size, pairs % self._size)[back]]]] = False
        return [p if ok else self.merge(w) for w, p, ok in zip(words, proposed, good)]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All token ids in text order, and where each text's ids end (first a zero)."""
    words, text_ends = [], [0]
    for text in texts:
        if vocabulary.split and any(s in text for s in vocabulary.special):
            for k, part in enumerate(vocabulary.split.split(text)):
                words += [part] if k % 2 else split_words(part)
        else:
            words += split_words(text)
        text_ends.append(len(words))
    if len(vocabulary.known) > MOST_WORDS:  # bounded memory; words are cheap to encode again
        vocabulary.forget()
    at = vocabulary.number(words)
    starts = vocabulary.known_ends[at]
    sizes = vocabulary.known_ends[at + 1] - starts
    take, ends = _gather(starts, sizes)
    return vocabulary.known_ids[take], ends[text_ends]


def _gather(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all elements of the given runs, in order, and where each run ends."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes), ends


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, ends: np.ndarray) -> list[str]:
    """The text of each run of ids; invalid UTF-8 becomes U+FFFD."""
    starts = vocabulary.blob_ends[ids]
    take, at = _gather(starts, vocabulary.blob_ends[ids + 1] - starts)
    data, cuts = vocabulary.blob[take].tobytes(), at[ends].tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, local or on any Spark file system, to all tasks."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return spark.sparkContext.broadcast({"content": file.read()})
    return spark.sparkContext.broadcast({"content": spark.read.text(path, wholetext=True).first()[0]})


def shared_vocabulary(shared: Broadcast) -> Vocabulary:
    """The parsed vocabulary; a worker keeps it, and its encoded words, for later tasks."""
    if "vocabulary" not in shared.value:
        shared.value["vocabulary"] = Vocabulary(shared.value.pop("content"))
    return shared.value["vocabulary"]


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text", into: str = "ids",
           decoded_into: str | None = None, keep_text: bool = True, keep_words: bool = True) -> DataFrame:
    """Add the token ids of every whole text as ``into`` (array of int).

    Special strings in a text become their own tokens. A null or empty text has
    no tokens. With ``decoded_into`` the ids are also decoded in the same pass,
    to check the round trip. All other columns pass through, the text unless
    ``keep_text`` is false; columns that already have a new name are replaced.
    Python workers keep the vocabulary and the words they have encoded for later
    tasks, about 100 MB each; without ``keep_words`` they drop both when a task ends.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(shared)
        for whole in batches:
            for batch in text_slices(whole, "_text", SLICE_BYTES):
                flat, ends = encode_texts(vocabulary, pc.fill_null(batch.column("_text"), "").to_pylist())
                ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
                texts = decode_ids(vocabulary, flat, ends) if decoded_into else [None] * len(batch)
                kept = batch.column("_text") if keep_text else pa.nulls(len(batch), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("_row"), kept, ids, pa.array(texts, pa.string())],
                                                 ["_row", "_text", "_ids", "_decoded"])
        if not keep_words:
            shared.value["content"] = shared.value.pop("vocabulary").content
            del vocabulary
            pa.default_memory_pool().release_unused()

    rest = [c for c in docs.columns if c not in (into, decoded_into, text_col)]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("_row"), F.col(text_col).cast("string").alias("_text"))
    schema = f"_row {packed.schema['_row'].dataType.simpleString()}, _text string, _ids array<int>, _decoded string"
    new = {into: F.col("_ids")} | ({decoded_into: F.col("_decoded")} if decoded_into else {})
    old = {c: F.col("_text") if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns
           if c not in new and (keep_text or c != text_col)}
    return packed.mapInArrow(run, schema).select(*[column.alias(name) for name, column in (old | new).items()])


def decode(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of every id list as ``into``; invalid UTF-8 becomes U+FFFD.

    A null list gives a null text. A column already named ``into`` is replaced.
    """
    shared = share_vocabulary(encoded.sparkSession, vocabulary_path)

    @F.pandas_udf("string")
    def text_of(column: pd.Series) -> pd.Series:
        vocabulary = shared_vocabulary(shared)
        return column.map(lambda ids: None if ids is None else decode_ids(vocabulary, ids, np.array([0, len(ids)]))[0])

    return encoded.withColumn(into, text_of(F.col(ids_col)))
