"""Match misspelt values with the terms they were meant to be.

Two texts within ``k`` edits become equal when at most ``k`` characters are
deleted from each. So both sides list what such deletions leave, equal leavings
are joined, and the edit distance confirms the pairs. The end of a text is
enough for this, which bounds the list for long values: where its last
characters align, no side loses more than ``k`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.sinks import write_and_read

ENDING = 24


def _one_less(text: Column) -> Column:
    """The text and everything one deletion makes of it."""
    at = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.concat(F.array(text), F.transform(at, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))


def leavings(text: Column, distance: int = 2) -> Column:
    """Hashes of what up to ``distance`` deletions leave of the end of a text."""
    found = F.array(F.when(F.length(text) > ENDING, F.substr(text, F.length(text) - ENDING + 1)).otherwise(text))
    for _ in range(distance):
        found = F.array_distinct(F.flatten(F.transform(found, _one_less)))
    return F.transform(found, lambda x: F.xxhash64(x))


def _closest_within(values: DataFrame, terms: DataFrame, distance: int) -> DataFrame:
    """The closest terms of the values that have one within ``distance`` edits.

    A text leaves far more rows than its size suggests, so neither side may be
    broadcast: both are sorted.
    """
    listed = lambda df, c: df.where(F.col(c).isNotNull()).distinct().withColumn("left", F.explode(leavings(F.col(c), distance)))
    pairs = listed(values, "value").hint("merge").join(listed(terms, "term"), "left").select("value", "term")
    near = pairs.withColumn("distance", F.levenshtein("value", "term", distance)).where("distance >= 0").distinct()
    return (near.groupBy("value", "distance").agg(F.count("*").alias("candidates"), F.min("term").alias("candidate"))
            .groupBy("value").agg(F.min(F.struct("distance", "candidates", "candidate")).alias("best")).select("value", "best.*"))


def closest_terms(values: DataFrame, terms: DataFrame, distance: int = 2) -> DataFrame:
    """The terms nearest to each value, if any lies within ``distance`` edits.

    Takes one text column each (``value`` and ``term``), repeats and nulls
    ignored. Edits insert, delete or replace one character. Returns ``value,
    distance, candidates`` (terms at that distance) and ``candidate`` (the
    smallest of them), for values that have one; the result equals comparing
    every value with every term. Only values without a term at one edit are
    compared at two, which pairs texts with many more terms.
    """
    left, found = values.where("value is not null").select("value").distinct(), None
    for edits in range(1, distance + 1):
        near = write_and_read(_closest_within(left, terms, edits), "closest_terms")
        found = near if found is None else found.unionByName(near)
        left = left.join(near.select("value"), "value", "left_anti")
    return found
