"""Ready-made jobs on a snapshot's life: profiles, saved cohorts, retirement, reconciliation.

Every job that changes a table writes the changed copy to a new location.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import snapshots as sn
from cohortspark.operators.access import READER, access_filter, readable_snapshot_ids
from cohortspark.plans.common import EXAMPLE_USER
from cohortspark.plans.snapshots import cut_and_write
from cohortspark.sources.sinks import write_and_read, write_table
from cohortspark.sources.tables import read_table

log = logging.getLogger(__name__)


def build_sample_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per requested sample: its row, relatives and sequence files.

    Samples whose source rows disagree are rejected and listed. Relatives are
    gathered once per family, not once per member.
    """
    roots = sn.requested_roots(read_table(spark, data_dir, "snapshot_roots")).where("snapshot_id is not null")
    asked = roots.groupBy(F.col("root_value").alias("root_id")).agg(F.array_sort(F.collect_set("snapshot_id")).alias("snapshot_ids"))
    samples = (read_table(spark, data_dir, "sample_info").distinct().groupBy(F.col("Sample").alias("root_id"))
               .agg(F.count("*").alias("versions"), F.first(F.struct("Family_ID", "Population")).alias("row")))
    samples = write_and_read(samples.join(asked, "root_id"), "profile_samples")
    log.info("rejected samples at %s", write_table(samples.where("versions > 1").select("root_id", "versions"), "profiles_rejected"))
    good = samples.where("versions = 1").select("root_id", "snapshot_ids", F.col("row.Family_ID").alias("family_id"), "row.Population")

    families = (read_table(spark, data_dir, "pedigree").groupBy(F.col("Family_ID").alias("family_id"))
                .agg(F.array_sort(F.collect_set("Individual_ID")).alias("members")))
    links = (read_table(spark, data_dir, "bam_file").select(F.col("Sample").alias("root_id"), F.col("BAM_File_Ref").alias("file_id"))
             .distinct().join(good.select("root_id"), "root_id", "left_semi"))
    manifest = read_table(spark, data_dir, "file_manifest").join(links.select("file_id"), "file_id", "left_semi").distinct()
    in_order = F.array_sort(F.collect_list(F.struct("path", "file_id", "size")))
    files = (links.join(manifest, "file_id").groupBy("root_id")
             .agg(F.transform(in_order, lambda f: F.struct(f["file_id"], f["path"], f["size"])).alias("files"),
                  F.sum("size").alias("total_size")))
    relatives = F.filter("members", lambda m: m != F.col("root_id"))
    element = "array<struct<file_id:string,path:string,size:bigint>>"
    profiles = (good.join(families, "family_id", "left").join(files, "root_id", "left")
                .select("root_id", "snapshot_ids", "family_id", "Population",
                        F.coalesce(relatives, F.array().cast("array<string>")).alias("relatives"),
                        F.coalesce(F.col("files").cast(element), F.array().cast(element)).alias("files"),
                        F.coalesce("total_size", F.lit(0)).cast("bigint").alias("total_size")))
    return write_and_read(profiles, "sample_profiles")


def save_cohort_snapshot(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER, super_population: str = "EST",
                         name: str = "saved_cohort") -> DataFrame:
    """Save all samples a user's search finds as a new snapshot the user can read.

    Writes the root values, the sample and pedigree rows they reach, the
    catalog and the policies. The snapshot is catalogued under the dataset of
    the newest snapshot the user could read. Returns each root value with how
    many sample rows and pedigree rows it brings.
    """
    policies, catalog = read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "snapshots")
    readable = readable_snapshot_ids(policies, user)
    hits = access_filter(read_table(spark, data_dir, "index_docs"), readable).where(F.col("Super_Population") == super_population)
    new_id = str(uuid.uuid4())
    roots = write_and_read(hits.select(F.lit(new_id).alias("snapshot_id"), F.col("root_id").alias("root_value")).distinct(),
                           "cohort_roots")
    tables = {t: read_table(spark, data_dir, t) for t in ("sample_info", "pedigree")}
    members = cut_and_write(spark, tables, sn.SAMPLE_PEDIGREE, roots, "cohort")

    newest = catalog.join(readable, "snapshot_id", "left_semi").orderBy(F.desc("created_date"), "snapshot_id").limit(1)
    entry = newest.withColumns({"snapshot_id": F.lit(new_id), "name": F.lit(name), "description": F.lit(None).cast("string"),
                                "created_date": F.current_timestamp(), "asset": F.lit(sn.SAMPLE_PEDIGREE.name)})
    write_table(catalog.unionByName(entry), "snapshots")
    grant = newest.select(F.lit("snapshot").alias("resource_type"), F.lit(new_id).alias("resource_id"),
                          F.lit(READER).alias("policy"), F.lit(user).alias("member"))
    write_table(policies.unionByName(grant, allowMissingColumns=True), "policies")

    samples = members["sample_info"].select(F.col("Sample").alias("root_value"), "Family_ID")
    relatives = members["pedigree"].groupBy("Family_ID").agg(F.count("*").alias("n"))
    per_sample = samples.groupBy("root_value").agg(F.count("*").alias("sample_rows"))
    per_family = samples.distinct().join(relatives, "Family_ID").groupBy("root_value").agg(F.sum("n").alias("pedigree_rows"))
    return (roots.select("root_value").join(per_sample, "root_value", "left").join(per_family, "root_value", "left")
            .na.fill(0, ["sample_rows", "pedigree_rows"]))


def retire_snapshot(spark: SparkSession, data_dir: str, snapshot_name: str = "all_samples_release") -> DataFrame:
    """Remove every snapshot of a name from catalog, roots, policies and documents.

    Documents stay, with their other memberships in stored order.
    """
    catalog = read_table(spark, data_dir, "snapshots")
    named = F.coalesce(F.col("name") == snapshot_name, F.lit(False))
    retired = [r[0] for r in catalog.where(named).select("snapshot_id").distinct().collect()]
    gone = lambda c: F.coalesce(c.isin(retired), F.lit(False))
    write_table(catalog.where(~named), "snapshots")
    write_table(read_table(spark, data_dir, "snapshot_roots").where(~gone(F.col("snapshot_id"))), "snapshot_roots")
    write_table(read_table(spark, data_dir, "policies")
                .where(~((F.col("resource_type") == "snapshot") & gone(F.col("resource_id")))), "policies")
    docs = read_table(spark, data_dir, "index_docs")
    index = write_and_read(docs.withColumn("snapshot_ids", F.filter("snapshot_ids", lambda s: ~gone(s))), "index_retired")
    return index.select("root_id", "snapshot_ids")


def reconcile_snapshot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, samples without a document and documents without a sample.

    Both sides are stacked and reduced per snapshot and key; the keys that
    stand on one side only are written out.
    """
    catalog = read_table(spark, data_dir, "snapshots")
    known = read_table(spark, data_dir, "sample_info").select(F.col("Sample").alias("root_value"))
    samples = (read_table(spark, data_dir, "snapshot_roots").join(known, "root_value", "left_semi")
               .select("snapshot_id", F.col("root_value").alias("root_id"), F.lit(True).alias("in_tables"), F.lit(False).alias("in_index")))
    documents = (read_table(spark, data_dir, "index_docs").where("root_id is not null")
                 .select(F.explode("snapshot_ids").alias("snapshot_id"), "root_id", F.lit(False).alias("in_tables"), F.lit(True).alias("in_index")))
    keys = (samples.union(documents).join(catalog.select("snapshot_id"), "snapshot_id", "left_semi")
            .groupBy("snapshot_id", "root_id").agg(F.max("in_tables").alias("in_tables"), F.max("in_index").alias("in_index")))
    keys = write_and_read(keys, "reconciled_keys")
    write_table(keys.where("in_tables <> in_index").select("snapshot_id", "root_id", F.when(F.col("in_tables"), "missing").otherwise("extra").alias("problem")),
                "unreconciled_keys")
    counts = keys.groupBy("snapshot_id").agg(
        F.count_if("in_tables").alias("samples"), F.count_if("in_index").alias("documents"),
        F.count_if(F.expr("in_tables and not in_index")).alias("missing"), F.count_if(F.expr("in_index and not in_tables")).alias("extra"))
    return catalog.select("snapshot_id").join(counts, "snapshot_id", "left").na.fill(0)


# Reference SQL (DuckDB, tables as views) for the jobs above.

BUILD_SAMPLE_PROFILES_SQL = """
WITH roots AS (SELECT root_value, list(DISTINCT snapshot_id ORDER BY snapshot_id) AS snapshot_ids
               FROM snapshot_roots WHERE root_value IS NOT NULL GROUP BY root_value),
one AS (SELECT Sample, any_value(Family_ID) AS family_id, any_value(Population) AS Population
        FROM (SELECT DISTINCT * FROM sample_info) GROUP BY Sample HAVING count(*) = 1),
links AS (SELECT DISTINCT Sample, BAM_File_Ref FROM bam_file),
found AS (SELECT l.Sample, list({'file_id': m.file_id, 'path': m.path, 'size': m.size} ORDER BY m.path, m.file_id) AS files,
                 sum(m.size)::BIGINT AS total_size
          FROM links l JOIN (SELECT DISTINCT * FROM file_manifest) m ON m.file_id = l.BAM_File_Ref GROUP BY l.Sample)
SELECT o.Sample AS root_id, r.snapshot_ids, o.family_id, o.Population,
       coalesce((SELECT list(DISTINCT p.Individual_ID ORDER BY p.Individual_ID) FROM pedigree p
                 WHERE p.Family_ID = o.family_id AND p.Individual_ID <> o.Sample), []) AS relatives,
       coalesce(f.files, []) AS files, coalesce(f.total_size, 0) AS total_size
FROM one o JOIN roots r ON r.root_value = o.Sample LEFT JOIN found f ON f.Sample = o.Sample
"""

SAVE_COHORT_SNAPSHOT_SQL = f"""
WITH roots AS (SELECT DISTINCT root_id FROM index_docs d WHERE Super_Population = 'EST' AND EXISTS (
  SELECT 1 FROM policies p WHERE p.resource_type = 'snapshot' AND p.policy = 'reader' AND p.member = '{EXAMPLE_USER}'
  AND list_contains(d.snapshot_ids, p.resource_id)))
SELECT root_id AS root_value, (SELECT count(*) FROM sample_info s WHERE s.Sample = root_id)::BIGINT AS sample_rows,
       (SELECT count(*) FROM pedigree p WHERE p.Family_ID IN (
          SELECT s.Family_ID FROM sample_info s WHERE s.Sample = root_id))::BIGINT AS pedigree_rows
FROM roots
"""

RETIRE_SNAPSHOT_SQL = """
WITH gone AS (SELECT list(snapshot_id) AS ids FROM snapshots WHERE name = 'all_samples_release')
SELECT root_id, list_filter(snapshot_ids, lambda s: NOT coalesce(list_contains(ids, s), false)) AS snapshot_ids FROM index_docs, gone
"""

RECONCILE_SNAPSHOT_INDEX_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, root_value AS k FROM snapshot_roots WHERE root_value IN (SELECT Sample FROM sample_info)),
d AS (SELECT DISTINCT unnest(snapshot_ids) AS snapshot_id, root_id AS k FROM index_docs)
SELECT c.snapshot_id, (SELECT count(*) FROM s WHERE s.snapshot_id = c.snapshot_id) AS samples,
       (SELECT count(*) FROM d WHERE d.snapshot_id = c.snapshot_id) AS documents,
       (SELECT count(*) FROM (SELECT k FROM s WHERE s.snapshot_id = c.snapshot_id EXCEPT SELECT k FROM d WHERE d.snapshot_id = c.snapshot_id)) AS missing,
       (SELECT count(*) FROM (SELECT k FROM d WHERE d.snapshot_id = c.snapshot_id EXCEPT SELECT k FROM s WHERE s.snapshot_id = c.snapshot_id)) AS extra
FROM snapshots c
"""
