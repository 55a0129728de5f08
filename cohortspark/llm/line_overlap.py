"""Repeated passages across documents, deleted by aligning pairs of documents.

A passage counts when its neighbouring lines hold enough words together. Each
document lists the shortest such runs that start or end at each of its lines;
any longer shared passage is covered by shared runs of this kind. The first
document to hold a run is the partner of all later ones that share it, so pairs
number at most as many as runs, however many documents share a passage. Each
pair is aligned by patience diff over the runs they share, again and again for
blocks that moved or recur, and the later document loses the aligned lines.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortspark.llm.text_bytes import text_slices
from cohortspark.sources.sinks import write_and_read


def _longest_chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest choice of pairs that increases on both sides.

    Pairs come in order of their first place; those of one place with the larger
    partner first, so at most one of them is taken.
    """
    tails, chain, before = [], [], {}
    for pair in pairs:
        at = bisect_left(tails, pair[1])
        before[pair] = chain[at - 1] if at else None
        tails[at:at + 1], chain[at:at + 1] = [pair[1]], [pair]
    out, pair = [], chain[-1] if chain else None
    while pair is not None:
        out.append(pair)
        pair = before[pair]
    return out[::-1]


def align(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Patience diff: matching positions, increasing in both sequences.

    Equal ends match first; then values that occur once on either side anchor
    the longest increasing chain, and the gaps between anchors go the same way.
    A gap without such values is filled by its longest common subsequence.
    """
    out, open_parts = [], [(0, len(later), 0, len(earlier))]
    while open_parts:
        a, a_end, b, b_end = open_parts.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        times, places = Counter(later[a:a_end]), defaultdict(list)
        for k in range(b_end - 1, b - 1, -1):
            places[earlier[k]].append(k)
        anchors = _longest_chain([(k, places[later[k]][0]) for k in range(a, a_end)
                                  if times[later[k]] == 1 and len(places.get(later[k], ())) == 1])
        if not anchors:
            out += _longest_chain([(k, to) for k in range(a, a_end) for to in places.get(later[k], ())])
            continue
        out += anchors
        for (low, low_to), (high, high_to) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)]):
            open_parts.append((low + 1, high, low_to + 1, high_to))
    return sorted(out)


def aligned_lines(shared: list[tuple[int, int, int]]) -> list[int]:
    """Lines of the later document in blocks that align with the earlier one.

    ``shared`` lists the runs both hold: first line and end in the later
    document, and where the run first stands in the earlier one. Runs that an
    alignment leaves over have moved or recur; they are aligned anew.
    """
    left, gone = sorted(shared), set()
    while left:
        matched = {a for a, _ in align([at for *_, at in left], sorted({at for *_, at in left}))}
        known = {left[k][2] for k in matched}
        for first, end, at in left:
            if at in known:  # further copies of an aligned block go with it
                gone.update(range(first, end))
        left = [run for run in left if run[2] not in known]
    return sorted(gone)


def shortest_runs(text: bytes, min_words: int) -> list[tuple[int, int, bytes]]:
    """First line, end and digest of the shortest runs of lines with enough words.

    Lines are numbered without the blank ones. Every line of a longer run is in
    a shortest run inside it, which starts or ends at one of the run's lines.
    """
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    if not lines:
        return []
    digests = [hashlib.blake2b(line, digest_size=16).digest() for line in lines]
    total = np.cumsum([0] + [len(line.split()) for line in lines])
    ends = np.searchsorted(total, total[:-1] + min_words).tolist()
    starts = (np.searchsorted(total, total[1:] - min_words, side="right") - 1).tolist()
    runs = {(a, b) for a, b in enumerate(ends) if b <= len(lines)} | {(a, b) for b, a in enumerate(starts, 1) if a >= 0}
    return [(a, b, digests[a] if b == a + 1 else hashlib.blake2b(b"".join(digests[a:b]), digest_size=16).digest())
            for a, b in runs]


def _run_batches(min_words: int):
    """Turn ``id, text_key, text`` batches into one row per shortest run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                texts = batch.column("text").cast(pa.binary())
                found = [(row, *r) for row, text in enumerate(texts) if text.is_valid for r in shortest_runs(text.as_py(), min_words)]
                if found:
                    rows, first, end, digests = zip(*found)
                    rows = pa.array(rows, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(rows), batch.column("text_key").take(rows), pa.array(first, pa.int32()),
                         pa.array(end, pa.int32()), pa.array(digests, pa.binary())], ["id", "text_key", "first", "end", "run"])
    return run


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5,
                          removed_col: str | None = None) -> DataFrame:
    """Delete from each document the passages that an earlier document holds.

    Lines end at a line feed and are compared without outer white space; blank
    lines match nothing and stay. Documents are ordered by id (nulls last), then
    by a hash of the text. A passage counts from ``min_words`` words on, so
    single short lines that recur by chance stay. Rows equal in id and text are
    one document and lose the same lines. All rows and columns come back, with
    the text shortened (a null text stays null); ``removed_col`` names an
    optional column for the number of deleted lines, replacing one of that name.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    runs = write_and_read(source.mapInArrow(
        _run_batches(max(1, min_words)), f"id {id_type}, text_key long, first int, end int, run binary"), "line_runs")
    runs = runs.select(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key").alias("doc"), "first", "end", "run")
    holders = (runs.groupBy("run").agg(F.min(F.struct("doc", "first")).alias("holder"), F.max("doc").alias("last"))
               .where("holder.doc <> last").drop("last"))

    @pandas_udf("array<int>")
    def aligned(shared: pd.Series) -> pd.Series:
        return pd.Series([aligned_lines([(x["first"], x["end"], x["at"]) for x in runs]) for runs in shared], dtype=object)

    # A pair of documents gathers at most the runs of the later one.
    pairs = (runs.join(holders, "run").where("doc <> holder.doc")
             .groupBy("doc", F.col("holder.doc").alias("partner"))
             .agg(F.collect_list(F.struct("first", "end", F.col("holder.first").alias("at"))).alias("shared")))
    cuts = (pairs.select("doc", aligned("shared").alias("lines"))
            .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("cut"))
            .select(F.col("doc.id").alias("cut_id"), F.col("doc.text_key").alias("cut_key"), "cut"))
    cuts = write_and_read(cuts, "line_cuts")

    @pandas_udf("string")
    def without(text: pd.Series, cut: pd.Series) -> pd.Series:
        def shorten(text, cut):
            if text is None or cut is None:
                return text
            gone, seen, kept = set(np.asarray(cut).tolist()), -1, []
            for row in text.split("\n"):
                seen += bool(row.strip(" \t\n\x0b\f\r"))
                if seen not in gone or not row.strip(" \t\n\x0b\f\r"):
                    kept.append(row)
            return "\n".join(kept)
        return pd.Series([shorten(t, c) for t, c in zip(text, cut)], dtype=object)
    # Else a later filter on the text would run the function twice.
    without = without.asNondeterministic()

    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    joined = packed.join(cuts, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("text_key") == F.col("cut_key")), "left")
    text = without(F.col(f"row.`{text_col}`").cast("string"), F.col("cut"))
    columns = [(text if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != removed_col]
    if removed_col:
        columns.append(F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).alias(removed_col))
    return joined.select(*columns)
