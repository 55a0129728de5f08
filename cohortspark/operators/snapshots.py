"""Snapshots: chosen root rows plus the rows reachable from them.

A snapshot is one asset restricted to a list of root values. Its member tables
carry a ``snapshot_id`` column, so many snapshots are cut in one pass and a
later scan of one snapshot prunes to its partition. Links are followed
outward once from the roots: root rows are never added along a link, rows are
never multiplied, and null keys never match.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


@dataclass(frozen=True)
class Link:
    """A relationship followed from a parent member table to a child table."""

    parent: str
    parent_column: str
    child: str
    child_column: str


@dataclass(frozen=True)
class Asset:
    """Root table and column, member tables with kept columns, and links.

    An empty column list keeps every column of that table.
    """

    name: str
    root_table: str
    root_column: str
    links: tuple[Link, ...] = ()
    columns: dict[str, tuple[str, ...]] = field(default_factory=dict)


SAMPLE_PEDIGREE = Asset(
    "sample_pedigree", "sample_info", "Sample",
    (Link("sample_info", "Family_ID", "pedigree", "Family_ID"),))
SAMPLE_BAM = Asset(
    "sample_bam", "sample_info", "Sample",
    (Link("sample_info", "Sample", "bam_file", "Sample"),))
SAMPLE_BAM_FILES = Asset(
    "sample_bam", "sample_info", "Sample",
    (Link("sample_info", "Sample", "bam_file", "Sample"),
     Link("bam_file", "BAM_File_Ref", "file_manifest", "file_id")))
ASSETS = {a.name: a for a in (SAMPLE_PEDIGREE, SAMPLE_BAM)}


def requested_roots(snapshot_roots: DataFrame, snapshots: DataFrame | None = None) -> DataFrame:
    """Distinct non-null (snapshot_id, root_value) pairs, optionally restricted."""
    roots = snapshot_roots.where(F.col("root_value").isNotNull())
    if snapshots is not None:
        roots = roots.join(snapshots.select("snapshot_id"), "snapshot_id", "left_semi")
    return roots.select("snapshot_id", "root_value").distinct()


def select_roots(root_table: DataFrame, root_column: str, roots: DataFrame) -> DataFrame:
    """Root rows of each snapshot: exact match of the root column to a value.

    Each source row appears once per snapshot because the pairs are distinct;
    repeated source rows keep their multiplicity.
    """
    return (root_table.where(F.col(root_column).isNotNull())
            .join(roots.withColumnRenamed("root_value", root_column), root_column))


def follow_link(parents: DataFrame, parent_column: str, child: DataFrame,
                child_column: str) -> DataFrame:
    """Child rows whose key equals a parent key of the same snapshot.

    Parent keys are made distinct per snapshot first, so a child row reached
    by many parents still appears once. Array-valued keys on either side
    match on any element.
    """
    pkey = F.col(parent_column)
    if isinstance(parents.schema[parent_column].dataType, ArrayType):
        pkey = F.explode(pkey)
    keys = (parents.select("snapshot_id", pkey.alias("_key"))
            .where(F.col("_key").isNotNull()).distinct())
    if isinstance(child.schema[child_column].dataType, ArrayType):
        # Identical rows are counted first, matched once per snapshot, then
        # expanded again, so a row naming two keys is kept once and exact
        # repeats keep their multiplicity.
        cols = [F.col(f"`{c}`") for c in child.columns]
        grouped = child.groupBy(*cols).agg(F.count(F.lit(1)).alias("_mult"))
        matched = (grouped.select("*", F.explode(F.array_distinct(F.col(child_column))).alias("_key"))
                   .join(keys, "_key").drop("_key").distinct())
        return (matched.select("*", F.explode(F.array_repeat(F.lit(1), F.col("_mult").cast("int"))).alias("_one"))
                .drop("_mult", "_one"))
    return child.join(keys.withColumnRenamed("_key", child_column), child_column)


def cut_snapshots(tables: dict[str, DataFrame], asset: Asset, roots: DataFrame) -> dict[str, DataFrame]:
    """Member tables of every snapshot of an asset, each with ``snapshot_id``.

    ``roots`` holds (snapshot_id, root_value) for the snapshots to cut; all of
    them are cut in the same joins. Links are applied in order, each from an
    already cut table, so an asset forms a tree walked outward once. Two links
    to one table, or a link to the root table, are an error.
    """
    members = [asset.root_table, *(link.child for link in asset.links)]
    if len(set(members)) < len(members):
        raise ValueError(f"asset {asset.name!r} reaches a table twice: {', '.join(members)}")
    cut = {asset.root_table: select_roots(tables[asset.root_table], asset.root_column, roots)}
    for link in asset.links:
        cut[link.child] = follow_link(cut[link.parent], link.parent_column,
                                      tables[link.child], link.child_column)
    return {name: project_columns(df, asset.columns.get(name, ())) for name, df in cut.items()}


def project_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep the listed columns in that order; an empty list keeps all."""
    if not columns:
        return df
    return df.select(*[F.col(f"`{c}`") for c in columns])


def stack_snapshots(cut: DataFrame, snapshots: DataFrame, label_column: str = "label") -> DataFrame:
    """Label each snapshot's rows by its name; shared rows appear per snapshot."""
    names = snapshots.select("snapshot_id", F.col("name").alias(label_column))
    return cut.join(names, "snapshot_id")


def root_match_counts(root_table: DataFrame, root_column: str, roots: DataFrame) -> DataFrame:
    """For every requested (snapshot_id, root_value), how many root rows match."""
    counts = (root_table.where(F.col(root_column).isNotNull())
              .groupBy(F.col(root_column).alias("root_value"))
              .agg(F.count(F.lit(1)).alias("matching_rows")))
    return (roots.join(counts, "root_value", "left")
            .select("snapshot_id", "root_value",
                    F.coalesce("matching_rows", F.lit(0)).cast("bigint").alias("matching_rows")))


def snapshot_sizes(snapshots: DataFrame, root_counts: DataFrame) -> DataFrame:
    """Requested, resolved (one row), missing (none) and repeated (several) roots."""
    n = F.col("matching_rows")
    per = root_counts.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(n == 1).alias("resolved"),
        F.count_if(n == 0).alias("missing"),
        F.count_if(n >= 2).alias("repeated"))
    zero = F.lit(0).cast("bigint")
    return (snapshots.select("snapshot_id", "name").join(per, "snapshot_id", "left")
            .select("snapshot_id", "name",
                    *[F.coalesce(c, zero).cast("bigint").alias(c)
                      for c in ("requested", "resolved", "missing", "repeated")]))


def orphan_roots(snapshot_roots: DataFrame, root_table: DataFrame, root_column: str) -> DataFrame:
    """Requested values naming no root row, with how often each was requested."""
    occurrences = (snapshot_roots.where(F.col("root_value").isNotNull())
                   .groupBy("snapshot_id", "root_value")
                   .agg(F.count(F.lit(1)).alias("occurrences")))
    known = root_table.select(F.col(root_column).alias("root_value")).where(F.col("root_value").isNotNull())
    return occurrences.join(known, "root_value", "left_anti").select("snapshot_id", "root_value", "occurrences")


def snapshot_overlap(snapshot_roots: DataFrame) -> DataFrame:
    """Pairs of snapshots sharing roots: shared count and each one's size.

    Roots are grouped by the sorted set of snapshots requesting them, and
    only those distinct sets are expanded into snapshot pairs, weighted by
    how many roots share the set. Pairs are never produced per root.
    """
    roots = requested_roots(snapshot_roots)
    per_root = roots.groupBy("root_value").agg(F.array_sort(F.collect_list("snapshot_id")).alias("_set"))
    per_set = (per_root.where(F.size("_set") >= 2)
               .groupBy("_set").agg(F.count(F.lit(1)).alias("_roots")))
    firsts = per_set.select("_roots", "_set", F.posexplode("_set").alias("_at", "snapshot_a"))
    shared = (firsts.select("_roots", "snapshot_a", F.explode(F.expr("slice(_set, _at + 2, size(_set))")).alias("snapshot_b"))
              .groupBy("snapshot_a", "snapshot_b")
              .agg(F.sum("_roots").cast("bigint").alias("shared_roots")))
    sizes = roots.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_n"))
    return (shared
            .join(sizes.select(F.col("snapshot_id").alias("snapshot_a"), F.col("_n").alias("roots_a")), "snapshot_a")
            .join(sizes.select(F.col("snapshot_id").alias("snapshot_b"), F.col("_n").alias("roots_b")), "snapshot_b")
            .select("snapshot_a", "snapshot_b", "shared_roots",
                    F.col("roots_a").cast("bigint"), F.col("roots_b").cast("bigint")))


def catalog_search(snapshots: DataFrame, policies: DataFrame, user: str, text: str) -> DataFrame:
    """Snapshots the user holds any policy on, whose name or description
    contains ``text`` ignoring case."""
    visible = (policies.where((F.col("resource_type") == "snapshot") & (F.col("member") == user))
               .select(F.col("resource_id").alias("snapshot_id")).distinct())
    needle = F.lit(text.lower())
    hit = (F.contains(F.lower("name"), needle)
           | F.coalesce(F.contains(F.lower("description"), needle), F.lit(False)))
    return snapshots.join(visible, "snapshot_id", "left_semi").where(hit)


def membership_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct root values of two snapshots, each tagged 'first_only',
    'second_only' or 'both'. Inputs hold one snapshot's (root_value) rows."""
    a = first.select("root_value").where(F.col("root_value").isNotNull()).distinct().withColumn("_a", F.lit(True))
    b = second.select("root_value").where(F.col("root_value").isNotNull()).distinct().withColumn("_b", F.lit(True))
    side = (F.when(F.col("_a") & F.col("_b"), F.lit("both"))
            .when(F.col("_a"), F.lit("first_only")).otherwise(F.lit("second_only")))
    return a.join(b, "root_value", "full").select("root_value", side.alias("side"))


def pedigree_linkage(pedigree: DataFrame, samples: DataFrame) -> DataFrame:
    """Per family: individuals, how many have a sample row, parents named
    ('0' means unknown), and named parents with no pedigree row of their own.

    Parent lookups are joins on distinct ids, so a large family is still a
    grouped aggregate, never a per-family loop.
    """
    people = pedigree.where(F.col("Family_ID").isNotNull())
    known_samples = samples.select(F.col("Sample").alias("Individual_ID")).where(
        F.col("Individual_ID").isNotNull()).distinct().withColumn("_has_sample", F.lit(True))
    listed = pedigree.select(F.col("Individual_ID").alias("parent_id")).distinct().withColumn("_listed", F.lit(True))
    parents = (people.select("Family_ID", F.explode(F.array("Paternal_ID", "Maternal_ID")).alias("parent_id"))
               .where(F.col("parent_id") != "0")
               .join(listed, "parent_id", "left"))
    parent_counts = parents.groupBy("Family_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("parents_named"),
        F.count_if(F.col("_listed").isNull()).cast("bigint").alias("parents_missing"))
    members = (people.join(known_samples, "Individual_ID", "left").groupBy("Family_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("individuals"),
        F.count_if(F.col("_has_sample").isNotNull()).cast("bigint").alias("with_sample")))
    zero = F.lit(0).cast("bigint")
    return (members.join(parent_counts, "Family_ID", "left")
            .select("Family_ID", "individuals", "with_sample",
                    F.coalesce("parents_named", zero).alias("parents_named"),
                    F.coalesce("parents_missing", zero).alias("parents_missing")))
