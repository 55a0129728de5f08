"""Bring an index up to date after its source rows changed.

Each run leaves a digest of the source row that every key was indexed from. The
next run compares digests, so it finds new and changed keys wherever they sort,
and reads no old source table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.indexing import REJECT_CONFLICT, REJECT_DUPLICATE, Builder, IndexResult, _conform, append_missing
from cohortspark.sources.sinks import write_and_read


@dataclass
class RefreshResult(IndexResult):
    """The new index and rejected keys, the keys indexed now, and the states for the next run."""

    indexed: DataFrame
    states: DataFrame


def row_states(rows: DataFrame, key: str) -> DataFrame:
    """Per non-null key its number of distinct rows and a digest of one: ``root_id, variants, digest``.

    Repeated rows collapse before the shuffle. The digest matters only for keys
    with a single distinct row; column order doesn't.
    """
    whole = F.to_json(F.struct(*sorted(rows.columns)), {"ignoreNullFields": "false"})
    return (rows.where(F.col(key).isNotNull()).select(F.col(key).alias("root_id"), F.md5(whole.cast("binary")).alias("digest")).distinct()
            .groupBy("root_id").agg(F.count("*").alias("variants"), F.min("digest").alias("digest")))


def index_changed(index: DataFrame, rows: DataFrame, key: str, roots: DataFrame, snapshot_id: str, builder: Builder,
                  states: DataFrame) -> RefreshResult:
    """Index the keys of one snapshot that are new to it or whose row has changed.

    ``roots.root_value`` lists the snapshot's keys and ``states`` comes from the
    last run, or from ``row_states`` of the rows that the index was built from. A
    key is rejected if its rows differ from each other or several documents hold
    it. Other documents stay as they are; an indexed one is rebuilt and gains the
    snapshot if it lacks it. A second run on the result indexes nothing.
    """
    now = row_states(rows, key)
    asked = roots.where(F.col("root_value").isNotNull()).select(F.col("root_value").alias("root_id")).distinct()
    listed = F.coalesce(F.array_contains("snapshot_ids", F.lit(snapshot_id)), F.lit(False))
    documents = (index.join(asked, "root_id", "left_semi").groupBy("root_id")
                 .agg(F.count("*").alias("documents"), F.max(listed).alias("listed"), F.first("snapshot_ids").alias("old_ids")))
    before = states.select("root_id", F.col("variants").alias("old_variants"), F.col("digest").alias("old_digest"))
    same = (F.col("old_variants") == F.col("variants")) & (F.col("old_digest") == F.col("digest"))
    reason = F.when(F.col("variants") > 1, REJECT_CONFLICT).when(F.col("documents") > 1, REJECT_DUPLICATE)
    keys = write_and_read(
        now.join(asked, "root_id", "left_semi").join(documents, "root_id", "left").join(before, "root_id", "left")
        .select("root_id", "variants", "digest", reason.alias("reason"), F.col("documents").isNull().alias("is_new"),
                append_missing(F.col("old_ids"), F.array(F.lit(snapshot_id))).alias("snapshot_ids"),
                (F.coalesce("listed", F.lit(False)) & F.coalesce(same, F.lit(False))).alias("current")), "changed_keys")

    due = keys.where("reason is null and not current")
    # All rows of such a key are equal, so any one stands for them and only the builder's columns are read.
    source = rows.join(due.select(F.col("root_id").alias(key)), key, "left_semi").dropDuplicates([key])
    built = write_and_read(builder(source).drop("snapshot_ids").join(due.select("root_id", "is_new", "snapshot_ids"), "root_id"), "changed_documents")
    kept = index.join(due.select("root_id"), "root_id", "left_anti")
    next_states = (states.join(due.select("root_id"), "root_id", "left_anti").select("root_id", "variants", "digest")
                   .unionByName(due.select("root_id", "variants", "digest")))
    return RefreshResult(_conform(kept, index).unionByName(_conform(built, index)),
                         keys.where("reason is not null").select("root_id", "reason"), built, next_states)
