"""Tracing links through chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.sinks import write_and_read


def trace_sources(parents: DataFrame, sources: DataFrame, job: str = "lineage") -> DataFrame:
    """Every source reachable from a node, with the fewest steps to it.

    ``parents(node, parent)`` holds single steps and ``sources(node, source)``
    what a node has itself. Each round doubles the length of the jumps, so a
    chain of n steps takes about log2(n) joins. Loops end by themselves: a
    round that finds no new source proves that none lies further away. Nulls
    link nothing and repeats change nothing.
    """
    jumps = write_and_read(parents.select("node", "parent").dropna().distinct(), job)
    found = write_and_read(sources.select("node", "source").dropna().distinct().withColumn("steps", F.lit(0).cast("bigint")), job)
    known, length = found.count(), 1
    while True:
        there = found.select(F.col("node").alias("parent"), "source", (F.col("steps") + length).alias("steps"))
        further = jumps.join(there, "parent").select("node", "source", "steps")
        found = write_and_read(found.union(further).groupBy("node", "source").agg(F.min("steps").alias("steps")), job)
        before, known = known, found.count()
        if known == before:
            return found
        onward = jumps.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        jumps = write_and_read(jumps.join(onward, "parent").select("node", F.col("next").alias("parent")).distinct(), job)
        length *= 2
