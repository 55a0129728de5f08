"""Ready-made file-manifest jobs: links, load reports, lookups and rollups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import manifest as mf
from cohortspark.operators.load_batches import plan_batches
from cohortspark.functions.paths import sample_from_path
from cohortspark.operators.snapshots import requested_roots
from cohortspark.sources.sinks import write_and_read, write_ndjson, write_table, write_texts
from cohortspark.sources.tables import read_table

log = logging.getLogger(__name__)


def link_bam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """BAM link rows derived from registered BAM paths, written as a table."""
    links = mf.bam_links_from_manifest(read_table(spark, data_dir, "file_manifest"))
    return write_and_read(links, "bam_file_links").select("Sample", "BAM_File_Ref", "BAM_File_Path")


def plan_load_batches(spark: SparkSession, data_dir: str, max_files: int = 25, max_bytes: int = 100_000_000_000) -> DataFrame:
    """Every registered file's place in load batches that the loader can take.

    Writes one list per batch as JSON lines, in order, under ``batch=<number>``.
    """
    planned = write_and_read(plan_batches(read_table(spark, data_dir, "file_manifest"), max_files, max_bytes), "load_plan")
    line = F.struct("position", F.to_json(F.struct("file_id", "path", "size", "position")).alias("line"))
    lists = planned.groupBy("batch").agg(F.array_sort(F.collect_list(line)).alias("lines")).select(
        F.format_string("batch=%d/list.json", "batch").alias("path"), F.concat(F.array_join("lines.line", "\n"), F.lit("\n")).alias("text"))
    log.info("load lists at %s", write_texts(lists, "load_lists"))
    return planned


def bulk_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per state for every load tag and job."""
    return mf.bulk_load_report(read_table(spark, data_dir, "load_results"))


def load_target_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, success, file id and last error per load target."""
    return mf.load_target_outcome(read_table(spark, data_dir, "load_results"))


STAGING_BUCKET = "gs://staging-example"


def append_bam_links(spark: SparkSession, data_dir: str, load_tag: str = "bam_links_01") -> DataFrame:
    """Append links for all staged BAM files to the link table, under a load tag.

    A staged URI names its registered file by its path. The written table gives
    appended rows a row id derived from tag and URI; URIs without a registered
    file are listed.
    """
    uri = F.col("source_path")
    staged = (read_table(spark, data_dir, "load_results").where(uri.startswith(f"{STAGING_BUCKET}/bam_files/") & uri.endswith(".bam"))
              .select(F.substring(uri, len(STAGING_BUCKET) + 1, 2**31 - 1).alias("path")).distinct()
              .withColumn("Sample", sample_from_path(F.col("path"))))
    new = write_and_read(mf.fileref_table(staged, read_table(spark, data_dir, "file_manifest")), "new_bam_links")
    log.info("BAM files without a registered file at %s", write_table(new.where("file_ref is null"), "unregistered_bam_files"))
    row_id = F.substring(F.sha2(F.concat_ws("\u0000", F.lit(load_tag), "path"), 256), 1, 32)
    rows = new.select("Sample", F.col("path").alias("BAM_File_Path"), F.col("file_ref").alias("BAM_File_Ref"),
                      F.lit(load_tag).alias("load_tag"), row_id.alias("row_id"))
    table = write_and_read(read_table(spark, data_dir, "bam_file").unionByName(rows, allowMissingColumns=True), "bam_file")
    return table.select("Sample", "BAM_File_Path", "BAM_File_Ref", "load_tag")


def retry_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all files that earlier loads left out; write the next control file."""
    requests = write_and_read(mf.retry_requests(read_table(spark, data_dir, "load_results")), "retry_requests")
    control = requests.where("outcome = 'load'").select(F.col("source_path").alias("sourcePath"), F.col("target_path").alias("targetPath"),
                                                        "description")
    log.info("control file at %s", write_ndjson(control, "bulk_load_control"))
    return requests


def undo_bulk_load(spark: SparkSession, data_dir: str, load_tag: str = "bulk_00_00000") -> DataFrame:
    """Delete a load's results and files; report what each BAM-asset snapshot loses.

    Writes the remaining results and the remaining manifest as new tables. Files
    go even if links or other loads still refer to them.
    """
    results, manifest = read_table(spark, data_dir, "load_results"), read_table(spark, data_dir, "file_manifest")
    deleted = write_and_read(mf.loaded_files(results, load_tag), "deleted_files")
    log.info("remaining load results at %s", write_table(mf.delete_load_results(results, load_tag), "load_results"))
    log.info("remaining files at %s", write_table(manifest.join(deleted, "file_id", "left_anti"), "file_manifest"))
    snapshots = read_table(spark, data_dir, "snapshots").where("asset = 'sample_bam'").select("snapshot_id").distinct()
    samples = read_table(spark, data_dir, "sample_info").select("Sample").distinct()
    roots = (requested_roots(read_table(spark, data_dir, "snapshot_roots"), snapshots)
             .withColumnRenamed("root_value", "Sample").join(samples, "Sample", "left_semi"))
    losses = mf.snapshot_losses(roots, read_table(spark, data_dir, "bam_file"), manifest, deleted)
    return snapshots.join(losses, "snapshot_id", "left").fillna(0)


def fileref_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """BAM link rows with references set from registered paths."""
    return mf.fileref_backfill(read_table(spark, data_dir, "bam_file"), read_table(spark, data_dir, "file_manifest"))


def dangling_file_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """BAM link rows whose file reference names no registered file."""
    return mf.dangling_refs(read_table(spark, data_dir, "bam_file"), read_table(spark, data_dir, "file_manifest"))


def file_lookup(spark: SparkSession, data_dir: str, directory: str = "/vcf_files/release_2",
                depth: int = 2) -> DataFrame:
    """Files under one manifest directory down to a given depth."""
    return mf.lookup_directory(read_table(spark, data_dir, "file_manifest"), directory, depth)


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, file counts and checksums of every manifest directory."""
    return mf.directory_rollup(read_table(spark, data_dir, "file_manifest"))


def manifest_delete(spark: SparkSession, data_dir: str, load_tag: str = "batch 07") -> DataFrame:
    """Delete a load tag's files; write the remaining manifest; report links."""
    remaining, report = mf.delete_by_load_tag(read_table(spark, data_dir, "file_manifest"),
                                              read_table(spark, data_dir, "bam_file"), load_tag)
    write_and_read(remaining, "file_manifest", sort_within=["path"])
    return report


def manifest_batch(spark: SparkSession, data_dir: str, last: int = 500, n: int = 100) -> DataFrame:
    """One slice of the path-ordered manifest for a load batch."""
    return mf.manifest_slice(read_table(spark, data_dir, "file_manifest"), last, n)


# Reference SQL (DuckDB, tables as views) for the jobs above.

LINK_BAM_FILES_SQL = """
SELECT split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS Sample, file_id AS BAM_File_Ref, path AS BAM_File_Path
FROM file_manifest WHERE starts_with(path, '/bam_files/') AND ends_with(path, '.bam')
"""

BULK_LOAD_REPORT_SQL = """
SELECT load_tag, job_id, count(*)::BIGINT AS total_files,
       count(*) FILTER (WHERE state = 'succeeded')::BIGINT AS succeeded_files,
       count(*) FILTER (WHERE state = 'failed')::BIGINT AS failed_files,
       count(*) FILTER (WHERE state = 'not_tried')::BIGINT AS not_tried_files,
       count(*) FILTER (WHERE state = 'running')::BIGINT AS running_files
FROM (SELECT DISTINCT * FROM load_results) GROUP BY load_tag, job_id
"""

LOAD_TARGET_OUTCOME_SQL = """
SELECT target_path, count(*)::BIGINT AS attempts, coalesce(bool_or(state = 'succeeded'), false) AS succeeded,
       min(file_id) FILTER (WHERE state = 'succeeded') AS file_id,
       max(error) FILTER (WHERE state = 'failed') AS last_error
FROM (SELECT DISTINCT * FROM load_results) GROUP BY target_path
"""

FILEREF_BACKFILL_SQL = """
SELECT b.Sample, b.BAM_File_Path, coalesce(m.ref, b.BAM_File_Ref) AS BAM_File_Ref
FROM bam_file b LEFT JOIN (SELECT path, min(file_id) AS ref FROM file_manifest GROUP BY path) m
  ON m.path = b.BAM_File_Path
"""

DANGLING_FILE_REFS_SQL = """
SELECT Sample, BAM_File_Path, BAM_File_Ref FROM bam_file b
WHERE BAM_File_Ref IS NOT NULL AND NOT EXISTS (SELECT 1 FROM file_manifest m WHERE m.file_id = b.BAM_File_Ref)
"""

FILE_LOOKUP_SQL = """
SELECT file_id, path, size, (len(string_split(substr(path, length('/vcf_files/release_2/') + 1), '/')))::INTEGER
       AS level
FROM file_manifest WHERE starts_with(path, '/vcf_files/release_2/')
  AND len(string_split(substr(path, length('/vcf_files/release_2/') + 1), '/')) <= 2
"""

MANIFEST_DELETE_SQL = """
SELECT m.file_id, m.path, (SELECT count(*) FROM bam_file b WHERE b.BAM_File_Ref = m.file_id)::BIGINT
       AS referencing_rows
FROM file_manifest m WHERE m.load_tag = 'batch 07'
"""

MANIFEST_BATCH_SQL = """
WITH o AS (SELECT (row_number() OVER (ORDER BY path, file_id))::BIGINT AS position, path, file_id FROM file_manifest),
l AS (SELECT least(500, count(*)) AS l FROM o)
SELECT position, path, file_id FROM o, l WHERE position <= l.l AND position >= greatest(1, l.l - 100 + 1)
"""

APPEND_BAM_LINKS_SQL = f"""
SELECT Sample, BAM_File_Path, BAM_File_Ref, NULL AS load_tag FROM bam_file
UNION ALL
SELECT string_split(string_split(path, '/')[-1], '.')[1], path,
       (SELECT min(file_id) FROM file_manifest m WHERE m.path = u.path), 'bam_links_01'
FROM (SELECT DISTINCT replace(source_path, '{STAGING_BUCKET}/', '/') AS path FROM load_results
      WHERE source_path LIKE '{STAGING_BUCKET}/bam\\_files/%.bam' ESCAPE '\\') u
"""

RETRY_BULK_LOAD_SQL = """
WITH r AS (SELECT DISTINCT source_path, target_path FROM load_results WHERE state IN ('failed', 'not_tried'))
SELECT source_path, target_path,
       CASE WHEN ends_with(source_path, '.bam') THEN string_split(string_split(source_path, '/')[-1], '.')[1] || ' BAM file'
            ELSE string_split(source_path, '/')[-1] END AS description,
       CASE WHEN NOT starts_with(target_path, '/') THEN 'invalid'
            WHEN target_path IN (SELECT target_path FROM load_results WHERE state = 'succeeded') THEN 'exists'
            WHEN target_path IN (SELECT target_path FROM load_results WHERE state = 'running') THEN 'running'
            WHEN (SELECT count(*) FROM r o WHERE o.target_path = r.target_path) > 1 THEN 'conflict' ELSE 'load' END AS outcome
FROM r
"""

UNDO_BULK_LOAD_SQL = """
WITH gone AS (SELECT DISTINCT file_id FROM load_results WHERE load_tag = 'bulk_00_00000' AND file_id IS NOT NULL),
f AS (SELECT file_id, max(size) AS size, file_id IN (SELECT file_id FROM gone) AS gone FROM file_manifest WHERE file_id IS NOT NULL GROUP BY file_id),
cut AS (SELECT DISTINCT s.snapshot_id, b.Sample, f.* FROM snapshots s JOIN snapshot_roots r USING (snapshot_id)
        JOIN sample_info i ON i.Sample = r.root_value JOIN bam_file b ON b.Sample = i.Sample JOIN f ON f.file_id = b.BAM_File_Ref
        WHERE s.asset = 'sample_bam'),
lost AS (SELECT snapshot_id, count(*) AS files, sum(size) AS bytes
         FROM (SELECT DISTINCT snapshot_id, file_id, size FROM cut WHERE gone) GROUP BY snapshot_id),
bare AS (SELECT snapshot_id, count(*) AS samples
         FROM (SELECT snapshot_id, Sample FROM cut GROUP BY ALL HAVING bool_and(gone)) GROUP BY snapshot_id)
SELECT DISTINCT snapshot_id, coalesce(files, 0)::BIGINT, coalesce(bytes, 0)::BIGINT, coalesce(samples, 0)::BIGINT
FROM snapshots LEFT JOIN lost USING (snapshot_id) LEFT JOIN bare USING (snapshot_id) WHERE asset = 'sample_bam'
"""
