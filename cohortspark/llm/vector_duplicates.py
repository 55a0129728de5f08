"""Near-duplicate vectors by rotated binary codes with correction factors.

A vector is turned by fixed random rotations and stored as the signs of its
coordinates, with the factor that makes inner products estimated from the signs
unbiased. Groups of those bits gather likely neighbours. Inside a group, the
estimate and its confidence bound decide which pairs are computed exactly; only
an exact cosine makes a link. Tasks return counts and one edge per vector, never
lists of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.components import connected_components
from cohortspark.sources.sinks import write_and_read

BLOCK_ROWS = 1024
ROWS_A_CALL = 4096
NEIGHBOURS = 256  # unrelated vectors that a group of bits may hold on average
LEAST_BITS = 256
DEVIATIONS = 5.0


def rotations(size: int, bits: int) -> np.ndarray:
    """Stacked random rotations of ``size`` dimensions, at least ``bits`` rows."""
    random = np.random.default_rng(size)
    turns = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(ceil(bits / size))]
    return np.vstack(turns)


def _codes(bits: int):
    """Validate vectors and add their code and correction factor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = {}
        for batch in batches:
            nodes, codes, factors, values = [], [], [], []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
                raw = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.zeros(0)
                if label is None or not np.isfinite(raw).all() or not raw.any():
                    nodes.append(None), codes.append(None), factors.append(None), values.append(None)
                    continue
                unit = raw / np.abs(raw).max()  # squares of very large or small values would not fit
                unit /= np.linalg.norm(unit)
                if len(raw) not in turns:
                    turns[len(raw)] = rotations(len(raw), bits)
                turned = turns[len(raw)] @ unit
                nodes.append(hashlib.blake2b(repr(label).encode() + b":" + raw.tobytes(), digest_size=16).digest())
                codes.append(np.packbits(turned > 0).tobytes())
                factors.append(float(np.abs(turned).sum() / len(turned)))
                values.append(unit.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label_text"), pa.array(nodes, pa.binary()), pa.array(codes, pa.binary()),
                 pa.array(factors, pa.float64()), pa.array(values, pa.binary())],
                ["id", "label", "node", "code", "factor", "unit"])
    return run


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches over edges a-b."""
    root = np.arange(size)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(threshold: float, group_bits: int):
    """Count links and join neighbours in each block pair of the groups of a call."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for at in rows.groupby(["bucket", "low", "high"], sort=False).indices.values():
            part = rows.iloc[at]
            units = np.frombuffer(b"".join(part.unit), np.float64).reshape(len(at), -1)
            signs = np.unpackbits(np.frombuffer(b"".join(part.code), np.uint8).reshape(len(at), -1), axis=1)
            turn = rotations(units.shape[1], max(LEAST_BITS, part.bits.iloc[0]))
            signs = signs[:, :len(turn)].astype(np.float32) * 2 - 1
            factor, table = part.factor.to_numpy(), part.table.iloc[0]
            low, high = np.flatnonzero(part.part == part.low), np.flatnonzero(part.part == part.high)
            turned = (units[high] @ turn.T).astype(np.float32)
            # Signs times turned coordinates, over what the signs keep of their own vector.
            estimate = signs[low] @ turned.T / (len(turn) * factor[low, None])
            f = np.minimum(factor[low] * np.sqrt(units.shape[1]), 1)
            bound = DEVIATIONS * np.sqrt((1 - f**2) / f**2 / (len(turn) - 1))
            a, b = np.nonzero(estimate + bound[:, None] >= threshold)
            a, b = low[a], high[b]
            if part.low.iloc[0] == part.high.iloc[0]:
                a, b = a[a < b], b[a < b]
            close = np.concatenate([np.einsum("ij,ij->i", units[a[k:k + 65536]], units[b[k:k + 65536]]) >= threshold
                                    for k in range(0, len(a), 65536)] or [np.zeros(0, bool)])
            a, b = a[close], b[close]
            # A pair that meets in several groups of bits counts in the first only.
            for earlier in range(table):
                bits = signs[:, earlier * group_bits:(earlier + 1) * group_bits]
                apart = (bits[a] != bits[b]).any(axis=1)
                a, b = a[apart], b[apart]
            if not len(a):
                continue
            copies = part.copies.to_numpy()
            links = np.bincount(a, copies[b], len(at)) + np.bincount(b, copies[a], len(at))
            root, nodes, found = local_roots(len(at), a, b), part.node.to_numpy(), np.flatnonzero(links)
            out.append(pd.DataFrame({"a": nodes[found], "b": nodes[root[found]], "links": links[found].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           threshold: float = 0.93, miss: float = 1e-6) -> DataFrame:
    """Link vectors of one label whose cosine reaches the threshold.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, as do rows without a label and vectors of different
    length. Returns per row ``id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (this row has it).
    Copies count as links but are compared once.

    The number of bits in a group grows with the logarithm of the largest
    label, and the number of groups follows from ``miss``, the chance that a
    pair at the threshold shares none, so work grows slightly faster than the
    rows, not with their square.
    """
    label = F.col(label_col)
    source = vectors.select(F.col(id_col).alias("id"), label.alias("label"), label.cast("string").alias("label_text"),
                            F.col(vector_col).cast("array<double>").alias("vector"))
    largest = vectors.where(label.isNotNull()).groupBy(label).count().agg(F.max("count")).first()[0] or 0
    agree = 1 - acos(threshold) / pi
    group_bits = max(1, ceil(log2(max(largest, 1) / NEIGHBOURS)) if largest > NEIGHBOURS else 1)
    tables = ceil(log(miss) / log(1 - agree**group_bits))
    bits = max(LEAST_BITS, tables * group_bits)
    rows = write_and_read(source.mapInArrow(
        _codes(bits), f"id {source.schema['id'].dataType.simpleString()}, label string, node binary, code binary, factor double, unit binary"),
        "vector_codes")
    nodes = write_and_read(rows.where("node is not null").groupBy("node", "label").agg(
        F.count("*").alias("copies"), F.min("id").alias("head"), F.first("code").alias("code"),
        F.first("factor").alias("factor"), F.first("unit").alias("unit")), "distinct_vectors")

    signs = F.concat(*[F.lpad(F.conv(F.hex(F.substring("code", k + 1, 1)), 16, 2), 8, "0") for k in range(ceil(tables * group_bits / 8))])
    keyed = (nodes.withColumn("signs", signs).withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))))
             .withColumn("bucket", F.xxhash64("label", F.length("unit"), "table", F.expr(f"substring(signs, table * {group_bits} + 1, {group_bits})")))
             .drop("signs"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    calls = max(1, nodes.count() * tables // ROWS_A_CALL)
    blocks = (keyed.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("size") / BLOCK_ROWS).cast("int"))
              .withColumn("part", F.expr("pmod(xxhash64(node), parts)").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
              .withColumn("bits", F.lit(bits))
              .withColumn("call", F.when(F.col("parts") == 1, F.pmod("bucket", F.lit(calls))).otherwise(F.xxhash64("bucket", "low", "high"))))
    found = write_and_read(
        blocks.select("call", "bucket", "table", "node", "copies", "code", "factor", "unit", "part", "low", "high", "bits")
        .groupBy("call").applyInPandas(_linked(threshold, group_bits), "a binary, b binary, links long"), "vector_links")

    named = nodes.select("node", "copies", "head").join(connected_components(found.select("a", "b")), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("head").alias("component_id"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = (named.join(smallest, "component").join(counts, "node", "left")
              .select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (rows.select("id", "node").join(labels, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")))
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))
