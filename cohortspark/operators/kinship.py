"""Kin groups: individuals related to any degree, and a cohort without relatives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.components import connected_components

RELATIVE_FIELDS = ("Paternal_ID", "Maternal_ID", "Siblings", "Second_Order", "Third_Order")
NOBODY = "0"


def unrelated_cohort(pedigree: DataFrame, samples: DataFrame) -> DataFrame:
    """Each individual's kin group, its size, and whether the individual is its chosen sample.

    A stated relation holds in both directions and along chains, also through
    relatives without a pedigree row of their own. ``kin_group`` is the smallest
    individual of the group. The smallest one that has a row in ``samples`` is
    selected, so no two selected individuals are related. Null and ``"0"`` name
    no relative; rows without an individual are ignored.
    """
    stated = pedigree.where("Individual_ID is not null")
    relatives = stated.select(F.col("Individual_ID").alias("a"), F.explode(F.array(*RELATIVE_FIELDS)).alias("b"))
    labels = connected_components(relatives.where(F.col("b") != NOBODY), "kin_groups")
    sampled = samples.select(F.col("Sample").alias("Individual_ID"), F.lit(True).alias("_sampled")).where("Individual_ID is not null").distinct()
    people = (stated.select("Individual_ID").distinct()
              .join(labels.withColumnRenamed("node", "Individual_ID"), "Individual_ID", "left")
              .join(sampled, "Individual_ID", "left")
              .select("Individual_ID", F.coalesce("component", "Individual_ID").alias("_group"), "_sampled"))
    groups = people.groupBy("_group").agg(F.min("Individual_ID").alias("kin_group"), F.count("*").alias("group_size"),
                                          F.min(F.when(F.col("_sampled"), F.col("Individual_ID"))).alias("_chosen"))
    return people.join(groups, "_group").select("Individual_ID", "kin_group", "group_size",
                                                F.col("Individual_ID").eqNullSafe(F.col("_chosen")).alias("selected"))
