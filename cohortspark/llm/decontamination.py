"""Benchmark passages inside documents, by greedy string tiling.

Documents that share a run of ``min_tile`` words with a test item are tiled
against it: the longest common run of unmarked words is marked again and again
until none of at least ``min_tile`` words is left. The share of the item's words
under tiles is its coverage, which does not depend on the order of the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.text_bytes import (PUNCTUATION, WHITE_SPACE, buffer_of, mix, piece_hashes, text_slices, windows)

BETWEEN_WORDS = WHITE_SPACE + PUNCTUATION
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the runs of ``length`` unmarked words."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(len(words) - length + 1, np.uint64)
    power, covered, chunk = np.uint64(1), 0, words
    # Doubling: the hash of 2k words is that of k words, moved on, plus the next k.
    size, rest = 1, length
    while rest:
        if rest & 1:
            value = value * power + chunk[covered:covered + len(value)]
            covered += size
        rest >>= 1
        if rest:
            step = np.uint64(pow(int(_BASE), size, 2**64))
            chunk = chunk[:len(chunk) - size] * step + chunk[size:]
            size *= 2
        power = np.uint64(pow(int(_BASE), size, 2**64))
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[length:] == taken[:-length])
    return starts, mix(value[starts])


def tile_coverage(doc: np.ndarray, item: np.ndarray, min_tile: int) -> float:
    """Share of the item's words covered by tiles of at least ``min_tile`` words."""
    doc_free, item_free = np.ones(len(doc), bool), np.ones(len(item), bool)
    longest = min(len(doc), len(item))
    while longest >= min_tile:
        low, high, best = min_tile, longest, None
        while low <= high:  # a common run of n words implies one of n - 1
            middle = (low + high) // 2
            at_doc, in_doc = _runs(doc, doc_free, middle)
            at_item, in_item = _runs(item, item_free, middle)
            _, i, k = np.intersect1d(in_doc, in_item, return_indices=True)
            if len(i):
                best, low = (middle, at_doc[i[0]], at_item[k[0]]), middle + 1
            else:
                high = middle - 1
        if not best:
            break
        longest, at, to = best
        doc_free[at:at + longest] = item_free[to:to + longest] = False
    return float(1 - item_free.mean()) if len(item) else 0.0


def _matcher(items: list[tuple], min_tile: int, threshold: float):
    """Tile each text against the items whose seeds it holds."""
    seeds = [(windows(words, min_tile), k) for k, (_, words) in enumerate(items)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *[h for h, _ in seeds]])
    owners = np.concatenate([np.zeros(0, np.int64), *[np.full(len(h), k) for h, k in seeds]])
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                words, bounds = piece_hashes(*buffer_of(batch.column("text"), fold_case=True), BETWEEN_WORDS)
                if len(words) < min_tile or not len(hashes):
                    continue
                runs = windows(words, min_tile)
                hits = np.flatnonzero(hashes[np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)] == runs)
                rows = np.searchsorted(bounds, hits, side="right") - 1
                hits, rows = hits[hits + min_tile <= bounds[rows + 1]], rows[hits + min_tile <= bounds[rows + 1]]
                found = []
                for row in np.unique(rows):
                    mine = np.unique(runs[hits[rows == row]])
                    first, last = np.searchsorted(hashes, mine), np.searchsorted(hashes, mine, side="right")
                    for k in sorted({int(o) for a, b in zip(first, last) for o in owners[a:b]}):
                        coverage = tile_coverage(words[bounds[row]:bounds[row + 1]], items[k][1], min_tile)
                        if coverage >= threshold:
                            found.append((row, items[k][0], coverage))
                if found:
                    at, names, shares = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(at, pa.int64())), batch.column("text_key").take(pa.array(at, pa.int64())),
                         pa.array(names, pa.int64()), pa.array(shares, pa.float64())], ["id", "text_key", "item", "coverage"])
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", min_tile: int = 5,
                       threshold: float = 0.6, items_at_once: int = 5000) -> DataFrame:
    """Every (document, test item) whose coverage reaches the threshold.

    Words are runs without ASCII white space or punctuation, A-Z lower-cased.
    Returns ``id, text_key`` (xxhash64 of the text), ``item`` and ``coverage``.
    Null and empty texts match nothing. Items of fewer than ``min_tile`` words
    are too short to be evidence and match nothing either. Items are sent to
    the tasks in groups of ``items_at_once``; each group is one more pass over
    the documents, so a task's memory does not grow with the benchmark. Item
    ids are integers; repeated items count once.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, text_key long, item long, coverage double"
    items = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col).cast("string")).where(F.col(item_text_col).isNotNull()).distinct()
    found, group = None, []

    def scan(group):
        words, bounds = piece_hashes(*buffer_of(pa.array([t for _, t in group], pa.string()), fold_case=True), BETWEEN_WORDS)
        parts = [(i, words[a:b]) for (i, _), a, b in zip(group, bounds, bounds[1:])]
        return source.mapInArrow(_matcher(parts, min_tile, threshold), schema)

    for row in items.toLocalIterator():
        group.append(tuple(row))
        if len(group) == items_at_once:
            found, group = (scan(group) if found is None else found.union(scan(group))), []
    if group or found is None:
        last = scan(group) if group else spark.createDataFrame([], schema)
        found = last if found is None else found.union(last)
    return found
