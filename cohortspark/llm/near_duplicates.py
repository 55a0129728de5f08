"""Near-duplicate documents by MinHash bands and sequential Bayesian checks.

1. Each text becomes its set of word shingles and a MinHash signature.
   Documents with equal sets form one node, so copies are never paired.
2. Signature bands group likely similar nodes. Every member of a band group is
   compared with the group's smallest node, which is linear in its size.
3. Where that leaves several components in one group, the members still apart
   are compared block by block inside tasks: first each with its most similar
   partner, then all pairs that remain, so no link between them is missed.
4. A comparison reads the signatures batch by batch and stops as soon as the
   posterior probability of reaching the threshold falls below ``miss``.
   Survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cohortspark.operators.components import connected_components
from cohortspark.llm.text_bytes import WHITE_SPACE, buffer_of, piece_hashes, row_shingles, text_slices
from cohortspark.sources.sinks import write_and_read

BAND_ROWS = 5
BANDS = 32
HASHES = BAND_ROWS * BANDS
BATCH = 16
BLOCK_ROWS = 1024
ROWS_A_CALL = 4096
_FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """Sixteen bits of each MinHash; two sets agree on one with their similarity."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[at:at + 2048, None] * _FACTORS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.uint16)[::2].tobytes()


def _shingle_batches(width: int, sets: bool):
    """Turn ``id, text_key, text`` batches into node keys with signatures or full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                words, bounds = piece_hashes(*buffer_of(batch.column("text"), fold_case=True), WHITE_SPACE)
                rows = [row_shingles(words[a:b], width) for a, b in zip(bounds[:-1], bounds[1:])]
                nodes = pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None
                                  for x in rows], pa.binary())
                if sets:
                    yield pa.RecordBatch.from_arrays(
                        [nodes, pa.array([x.tobytes() for x in rows], pa.binary())], ["node", "shingles"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), batch.column("text_key"), pa.array([len(x) for x in rows], pa.int64()),
                         nodes, pa.array([signature(x) if len(x) else None for x in rows], pa.binary())],
                        ["id", "text_key", "n_shingles", "node", "signature"])
    return run


def least_matches(threshold: float, miss: float) -> dict[int, int]:
    """After n compared hashes, the fewest matches that keep a pair alive.

    With a flat prior, the chance that the similarity reaches the threshold
    after m matches in n is the chance of at most m successes in n + 1 trials
    of that threshold.
    """
    out = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        out[n] = m
    return out


def survivors(left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Positions of the signature pairs that no batch ruled out."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int32)
    for n, fewest in least.items():
        matches = matches + (left[alive, n - BATCH:n] == right[alive, n - BATCH:n]).sum(axis=1)
        keep = matches >= fewest
        alive, matches = alive[keep], matches[keep]
    return alive


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(len(column), HASHES)


def alike(left: bytes, right: bytes, percent: int) -> bool:
    """Whether two full shingle sets share ``percent`` of their union."""
    a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _block_pairs(least: dict[int, int], percent: int | None = None):
    """Compare members of different components inside each block pair of a band group.

    Returns each member's most similar partner. With ``percent`` every plausible
    pair is confirmed on the full sets here, and one link per other component
    comes back, so the output stays small where large groups lie close together.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        signatures, found = _signatures(rows.signature), []
        nodes, component, band = rows.node.to_numpy(), rows.component.to_numpy(), rows.band.to_numpy()
        part, low, high = rows.part.to_numpy(), rows.low.to_numpy(), rows.high.to_numpy()
        sets = rows.shingles.to_numpy() if percent else None
        bands = np.ascontiguousarray(signatures).view(np.dtype((np.void, 2 * BAND_ROWS)))
        for at in rows.groupby(["bucket", "low", "high"], sort=False).indices.values():
            first, second = at[part[at] == low[at]], at[part[at] == high[at]]
            for i in first:
                others = second[component[second] != component[i]]
                if low[i] == high[i] and percent:
                    others = others[nodes[others] > nodes[i]]
                if not len(others):
                    continue
                # A pair that shares several bands is compared in the first of them only.
                if band[i]:
                    others = others[~(bands[others, :band[i]] == bands[i, :band[i]]).any(axis=1)]
                left = np.broadcast_to(signatures[i], (len(others), HASHES))
                others = others[survivors(left, signatures[others], least)]
                if percent:
                    links = {}
                    for k in others:
                        if component[k] not in links and alike(sets[i], sets[k], percent):
                            links[component[k]] = nodes[k]
                    found += [(nodes[i], node) for node in links.values()]
                elif len(others):
                    found.append((nodes[i], nodes[others[(signatures[others] == signatures[i]).sum(axis=1).argmax()]]))
        return pd.DataFrame(found, columns=["a", "b"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose full sets reach the similarity."""
    @pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([alike(a, b, percent) for a, b in zip(left, right)], dtype=bool)

    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").where(similar("set_a", "set_b")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle; a null or empty text,
    or one of white space only, has none and links with nothing.

    Returns one row per input row: ``id``, ``text_key`` (xxhash64 of the text),
    ``n_shingles``, ``component_id`` (smallest id reachable through links),
    ``kept`` (this row has that id) and ``component`` (a key of the group, null
    for rows without shingles). Rows without an id take part; a group without
    any id has a null ``component_id`` and its rows are all kept.
    A pair at the threshold shares no band, and so is missed, with a chance of
    3 in a million; ``miss`` is the further chance allowed to each check.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    rows = write_and_read(source.mapInArrow(
        _shingle_batches(shingle_words, sets=False),
        f"id {id_type}, text_key long, n_shingles long, node binary, signature binary"), "shingled")
    nodes = write_and_read(
        rows.where("node is not null").groupBy("node")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("head"),
             F.first("signature").alias("signature")), "shingle_sets")

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    width = 2 * BAND_ROWS
    banded = (nodes.select("node", "signature", band.alias("band"))
              .select("node", "band", F.xxhash64("band", F.expr(f"substring(signature, band * {width} + 1, {width})")).alias("bucket")))
    groups = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("pivot")).where("size > 1")
    members = write_and_read(banded.join(groups, "bucket"), "band_groups")
    likely = members.select("node").distinct()

    heads = nodes.join(likely, "node").select(F.col("head.id").alias("head_id"), F.col("head.text_key").alias("head_key"))
    texts = source.join(heads.distinct().hint("shuffle_hash"),
                        F.col("id").eqNullSafe(F.col("head_id")) & (F.col("text_key") == F.col("head_key")), "left_semi")
    sets = write_and_read(texts.mapInArrow(_shingle_batches(shingle_words, sets=True), "node binary, shingles binary")
                          .where("node is not null").dropDuplicates(["node"]), "full_sets")

    least = least_matches(percent / 100, miss)

    @pandas_udf("boolean")
    def plausible(left: pd.Series, right: pd.Series) -> pd.Series:
        keep = np.zeros(len(left), bool)
        if len(left):
            keep[survivors(_signatures(left), _signatures(right), least)] = True
        return pd.Series(keep)

    signatures = nodes.select("node", "signature")
    stars = (members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
             .join(signatures.toDF("a", "sig_a"), "a").join(signatures.toDF("b", "sig_b"), "b")
             .where(plausible("sig_a", "sig_b")).select("a", "b"))
    stars = write_and_read(stars, "likely_pairs")  # two Python steps in one stage would need twice the workers
    links = write_and_read(_confirmed(stars, sets, percent), "links")
    linked = connected_components(links)

    # Groups of two are settled; larger ones may hold links that avoid the pivot.
    # Nearest partners first: what they join need not be compared pair by pair.
    calls = max(1, members.count() // ROWS_A_CALL)
    for nearest_only in (True, False):
        labelled = (members.where("size > 2").join(linked, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")))
        apart = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low <> high").select("bucket"))
        open_rows = (labelled.join(apart, "bucket").join(signatures, "node")
                     .withColumn("parts", F.ceil(F.col("size") / BLOCK_ROWS).cast("int"))
                     .withColumn("part", F.expr("pmod(xxhash64(node), parts)").cast("int"))
                     .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
                     .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))
        # Small groups share a task call; each block pair of a large one gets its own.
        call = F.when(F.col("parts") == 1, F.pmod("bucket", F.lit(calls))).otherwise(F.xxhash64("bucket", "low", "high"))
        more = (open_rows.withColumn("call", call)
                .select("call", "bucket", "band", "node", "component", "signature", "part", "low", "high"))
        compare = _block_pairs(least, None if nearest_only else percent)
        more = (more if nearest_only else more.join(sets, "node")).groupBy("call").applyInPandas(compare, "a binary, b binary").distinct()
        more = write_and_read(_confirmed(more, sets, percent) if nearest_only else more, "late_links")
        if more.take(1):
            links = links.union(more)
            linked = connected_components(links)

    named = nodes.select("node", "head.id").join(linked, "node", "left").select(
        "node", "id", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = named.join(smallest, "component").select("node", "component", "component_id")
    return (rows.select("id", "text_key", "n_shingles", "node").join(labels, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")))
            .select("id", "text_key", "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"), "component"))
