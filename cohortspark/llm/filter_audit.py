"""What quality filters remove, alone and in every order.

A table-driven transducer reads the bytes of each text once. Its state says
whether a word is open; state and byte class together select what it emits:
the start or end of a word, a capital, a symbol, or a byte that continues a
code point. The word spans go into an open-addressing hash table that compares
their bytes, so distinct words are exact whatever the hashes do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.text_bytes import WHITE_SPACE, buffer_of, mix, text_slices

SYMBOLS = b"#$%&*|"
# Filters by letter: the condition under which a document fails.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
    "E": "an identical text has a smaller id",
}
COUNTS = ("words", "distinct_words", "capitals", "code_points", "symbols")
LONG_WORD = 128

OTHER, WHITE, CAPITAL, SYMBOL, CONTINUED = range(5)
OUTSIDE, INSIDE = range(2)
BEGINS, ENDS, IS_CAPITAL, IS_SYMBOL, CONTINUES = 1, 2, 4, 8, 16


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte classes, the state after each class, and the output per state and class."""
    kind = np.full(256, OTHER, np.uint8)
    kind[list(WHITE_SPACE)] = WHITE
    kind[65:91] = CAPITAL
    kind[list(SYMBOLS)] = SYMBOL
    kind[128:192] = CONTINUED
    after = np.array([INSIDE, OUTSIDE, INSIDE, INSIDE, INSIDE], np.uint8)
    emits = np.zeros((2, 5), np.uint8)
    emits[OUTSIDE, after == INSIDE] |= BEGINS
    emits[INSIDE, after == OUTSIDE] |= ENDS
    for k, output in ((CAPITAL, IS_CAPITAL), (SYMBOL, IS_SYMBOL), (CONTINUED, CONTINUES)):
        emits[:, k] |= output
    return kind, after, emits


KIND, AFTER, EMITS = _tables()
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Distinct words per row, by inserting every span into one hash table."""
    padded, length = np.concatenate([data, np.zeros(8, np.uint8)]), ends - starts
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from every place on

    def piece(spans: np.ndarray, at: int) -> np.ndarray:
        return eights[starts[spans] + at] & _FIRST_BYTES[np.minimum(length[spans] - at, 8)]

    def text(span: int) -> bytes:
        return data[starts[span]:ends[span]].tobytes()

    key = mix((rows.astype(np.uint64) << np.uint64(32)) + length.astype(np.uint64))
    for span in np.flatnonzero(length > LONG_WORD):
        key[span] ^= np.uint64(int.from_bytes(hashlib.blake2b(text(span), digest_size=8).digest(), "little"))
    open_spans, at = np.flatnonzero(length <= LONG_WORD), 0
    while len(open_spans):
        key[open_spans] = mix(key[open_spans] ^ piece(open_spans, at))
        at += 8
        open_spans = open_spans[length[open_spans] > at]

    def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        equal = (rows[a] == rows[b]) & (length[a] == length[b])
        for k in np.flatnonzero(equal & (length[a] > LONG_WORD)):
            equal[k] = text(a[k]) == text(b[k])
        left, at = np.flatnonzero(equal & (length[a] <= LONG_WORD)), 0
        while len(left):
            fits = piece(a[left], at) == piece(b[left], at)
            equal[left[~fits]] = False
            at += 8
            left = left[fits & (length[a[left]] > at)]
        return equal

    size = 1 << (2 * len(starts) + 1).bit_length()
    table, slot, left = np.full(size, -1), (key & np.uint64(size - 1)).astype(np.int64), np.arange(len(starts))
    while len(left):
        at = slot[left]
        free = table[at] < 0
        table[at[free]] = left[free]  # of several spans that meet in a free slot, one stays
        holder = table[at]
        known = holder == left
        likely = np.flatnonzero(~known & (key[holder] == key[left]))
        known[likely] = same(left[likely], holder[likely])
        left = left[~known]
        slot[left] = (slot[left] + 1) & (size - 1)
    return np.bincount(rows[table[table >= 0]], minlength=n_rows)


def transduce(column: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` per text; nulls count as empty."""
    data, offsets = buffer_of(column)
    kind = KIND[data]
    state = AFTER[kind]
    before = np.empty_like(state)
    before[1:] = state[:-1]
    filled = np.diff(offsets) > 0
    before[offsets[:-1][filled]] = OUTSIDE
    emitted = EMITS[before, kind]

    def places(output: int) -> np.ndarray:
        return np.flatnonzero(emitted & output)

    def in_rows(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(found, offsets))

    starts = places(BEGINS)
    row_ends = offsets[1:][filled]
    ends = np.sort(np.concatenate([places(ENDS), row_ends[state[row_ends - 1] == INSIDE]]))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return np.column_stack([in_rows(starts), _distinct(data, starts, ends, rows, len(column)), in_rows(places(IS_CAPITAL)),
                            np.diff(offsets) - in_rows(places(CONTINUES)), in_rows(places(IS_SYMBOL))])


def count_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``id, part, text_key`` (a 128-bit digest) and the ``COUNTS`` of every text.

    Words are runs of anything but ASCII white space and differ by case. A null
    text counts as empty, a null part as an empty string.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.unhex(F.md5(text.cast("binary"))).alias("text_key"), text.alias("text"))
    passed = ["id", "part", "text_key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                counts = transduce(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, passed), *[pa.array(c.astype(np.int64)) for c in counts.T]], [*passed, *COUNTS])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, part string, text_key binary, " + ", ".join(f"{c} long" for c in COUNTS))


def failure_counts(counted: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents per part and set of failed filters: ``part, failed, n, good, toxic``.

    ``failed`` has one bit per filter, the first filter lowest. The last filter
    compares ids of equal texts: copies are counted per text, part and label
    before their smallest id is looked up, so no group of copies is gathered.
    Rows without an id never fail it and have no label; a repeated row fails it
    only if a smaller id holds the text.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    failed = sum(F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(list(FILTERS.values())[:-1]))
    traits = ["text_key", "part", "failed", "good", "toxic"]
    rows = (counted.withColumn("failed", failed).join(known, "id", "left")
            .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
            .groupBy("id", *traits).agg(F.count("*").alias("copies")))
    alike = rows.groupBy(*traits, F.col("id").isNull().alias("no_id")).agg(
        F.min(F.struct("id", "copies")).alias("first"), F.sum("copies").alias("n"))
    lowest = F.min("first.id").over(Window.partitionBy("text_key"))
    first = F.when(F.col("no_id"), F.col("n")).when(F.col("first.id") == F.col("lowest"), F.col("first.copies")).otherwise(0)
    copied = 1 << (len(FILTERS) - 1)
    split = alike.withColumn("lowest", lowest).withColumn("first_n", first).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("failed", F.col("first_n").alias("n")),
            F.struct((F.col("failed") + copied).alias("failed"), (F.col("n") - F.col("first_n")).alias("n")))).alias("x"))
    marked = lambda c: F.sum(F.when(F.col(c), F.col("x.n")).otherwise(0)).alias(c)
    return (split.where("x.n > 0").groupBy("part", F.col("x.failed").alias("failed"))
            .agg(F.sum("x.n").alias("n"), marked("good"), marked("toxic")))


def filter_interactions(failures: DataFrame) -> DataFrame:
    """The effect of each filter at each step of every order of the filters.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (it would fail them, but they are
    gone), ``unique_fails`` (no other filter fails them), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, what the step's filter
    removes over all orders together.
    """
    letters, sets = list(FILTERS), np.arange(1 << len(FILTERS))
    orders = list(permutations(range(len(letters))))
    steps = [(sum(1 << f for f in order[:k]), order[k]) for order in orders for k in range(len(letters))]
    earlier, own = np.array([s[0] for s in steps])[:, None], 1 << np.array([s[1] for s in steps])[:, None]
    fails, gone = (sets & own) > 0, (sets & earlier) > 0
    names = np.repeat(["".join(letters[f] for f in order) for order in orders], len(letters))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["found"]):
                n, good, toxic = np.zeros((3, len(sets)), np.int64)
                for x in found:
                    n[x["failed"]], good[x["failed"]], toxic[x["failed"]] = x["n"], x["good"], x["toxic"]
                removed = (fails & ~gone) @ n
                by_filter = np.bincount([s[1] for s in steps], removed, len(letters)).astype(np.int64)
                yield pd.DataFrame({
                    "part": part, "filter_order": names, "step": np.tile(np.arange(1, len(letters) + 1), len(orders)),
                    "kept": (~fails & ~gone) @ n, "removed": removed, "redundant": (fails & gone) @ n,
                    "unique_fails": (sets == own) @ n, "good_lost": (fails & ~gone) @ good,
                    "toxic_lost": (fails & ~gone) @ toxic, "shapley": by_filter[[s[1] for s in steps]]})

    # At most one entry per set of filters is gathered for a part.
    parts = failures.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("found"))
    measures = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return parts.mapInPandas(run, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in measures))
