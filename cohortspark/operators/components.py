"""Connected components of an edge table, in logarithmically many joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.sinks import write_and_read


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Label every node of ``edges(a, b)`` with its component's smallest node.

    Returns ``node, component`` for all nodes other than the smallest of each
    component. Every round links each node's larger neighbours to its smallest
    one, then its smaller neighbours likewise, until only stars remain. Groups
    are reduced with ``min`` before the shuffle and joined back, so a node with
    very many neighbours is never gathered in one task. Each round is written
    to the shared folder, so a lost executor costs one round at most. Null
    nodes and self-links are ignored; an empty table gives an empty result.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = write_and_read(edges, job)
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(least, "a")
        edges = write_and_read(
            least.select("a", F.col("low").alias("b"))
            .union(inward.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), job)
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
