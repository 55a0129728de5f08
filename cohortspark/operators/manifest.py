"""File manifests: registered files, bulk-load results and directory views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.paths import ancestors, base_name, depth, parent_dir, sample_from_path
from cohortspark.session import work_dir

LOAD_STATES = ("succeeded", "failed", "not_tried", "running")


def bulk_load_report(load_results: DataFrame) -> DataFrame:
    """Per (load_tag, job_id): distinct rows and the count in each state.

    A null tag forms its own group; exact repeated rows count once.
    """
    distinct = load_results.distinct()
    return distinct.groupBy("load_tag", "job_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_files"),
        *[F.count_if(F.col("state") == s).cast("bigint").alias(f"{s}_files") for s in LOAD_STATES])


def load_target_outcome(load_results: DataFrame) -> DataFrame:
    """Per target path: attempts, any success, its file id and last error."""
    ok = F.col("state") == "succeeded"
    failed = F.col("state") == "failed"
    return load_results.distinct().groupBy("target_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.coalesce(F.max(ok), F.lit(False)).alias("succeeded"),
        F.min(F.when(ok, F.col("file_id"))).alias("file_id"),
        F.max(F.when(failed, F.col("error"))).alias("last_error"))


def bam_links_from_manifest(manifest: DataFrame) -> DataFrame:
    """Sample-to-BAM link rows from registered '/bam_files/...bam' paths."""
    bam = manifest.where(F.col("path").startswith("/bam_files/") & F.col("path").endswith(".bam"))
    return bam.select(sample_from_path(F.col("path")).alias("Sample"),
                      F.col("file_id").alias("BAM_File_Ref"),
                      F.col("path").alias("BAM_File_Path"))


def fileref_backfill(links: DataFrame, manifest: DataFrame) -> DataFrame:
    """Set BAM_File_Ref from the manifest where the path is registered.

    When several files share a path the smallest id wins; unmatched rows keep
    their reference. Every link row is kept, repeats included.
    """
    by_path = (manifest.where(F.col("path").isNotNull())
               .groupBy(F.col("path").alias("BAM_File_Path")).agg(F.min("file_id").alias("_ref")))
    return (links.join(by_path, "BAM_File_Path", "left")
            .select("Sample", "BAM_File_Path", F.coalesce("_ref", "BAM_File_Ref").alias("BAM_File_Ref")))


def fileref_table(paths: DataFrame, manifest: DataFrame, sample_column: str = "Sample") -> DataFrame:
    """Resolve paths to registered file ids: (sample, file_ref, path) rows.

    Every input row is kept; a path with no registered file gets a null
    reference, and when several files share a path the smallest id wins.
    """
    by_path = (manifest.where(F.col("path").isNotNull())
               .groupBy("path").agg(F.min("file_id").alias("file_ref")))
    return paths.join(by_path, "path", "left").select(sample_column, "file_ref", "path")


def retry_requests(load_results: DataFrame) -> DataFrame:
    """Unloaded (source, target) pairs with what the next load should do.

    ``outcome`` is the first that applies: ``invalid`` (the target is no
    absolute path), ``exists`` (the target was loaded), ``running`` (it is being
    loaded), ``conflict`` (another request wants it) or ``load``. BAM files are
    described by their sample, others by their file name.
    """
    state = F.col("state")
    pairs = load_results.groupBy("source_path", "target_path").agg(
        F.max(F.coalesce(state.isin("failed", "not_tried"), F.lit(False))).alias("unloaded"),
        F.max(F.coalesce(state == "succeeded", F.lit(False))).alias("done"),
        F.max(F.coalesce(state == "running", F.lit(False))).alias("busy"))
    targets = pairs.groupBy("target_path").agg(F.count_if("unloaded").alias("requests"), F.max("done").alias("taken"),
                                               F.max("busy").alias("loading"))
    source = F.col("source_path")
    outcome = (F.when(~F.coalesce(F.col("target_path").startswith("/"), F.lit(False)), "invalid")
               .when(F.col("taken"), "exists").when(F.col("loading"), "running")
               .when(F.col("requests") > 1, "conflict").otherwise("load"))
    described = F.when(source.endswith(".bam"), F.concat(sample_from_path(source), F.lit(" BAM file"))).otherwise(base_name(source))
    return (pairs.where("unloaded").join(targets, "target_path", "left")
            .select("source_path", "target_path", described.alias("description"), outcome.alias("outcome")))


def delete_load_results(load_results: DataFrame, load_tag: str, job_id: str | None = None) -> DataFrame:
    """Load results without the rows of one tag (and optionally one job)."""
    gone = F.col("load_tag") == load_tag
    if job_id is not None:
        gone = gone & (F.col("job_id") == job_id)
    return load_results.where(~F.coalesce(gone, F.lit(False)))


def loaded_files(load_results: DataFrame, load_tag: str) -> DataFrame:
    """Distinct ids of the files that a load tag's results name."""
    return load_results.where((F.col("load_tag") == load_tag) & F.col("file_id").isNotNull()).select("file_id").distinct()


def snapshot_losses(roots: DataFrame, links: DataFrame, manifest: DataFrame, deleted: DataFrame) -> DataFrame:
    """What snapshots lose when files are deleted: files, their bytes, and samples left without any.

    ``roots`` holds distinct (snapshot_id, Sample) pairs. Every sample's files
    are judged once, not once per snapshot, and only samples that lose one are
    joined to the snapshots. Snapshots that lose nothing have no row.
    """
    sizes = manifest.where("file_id is not null").groupBy("file_id").agg(F.max("size").alias("size"))
    sizes = sizes.join(deleted.withColumn("_gone", F.lit(True)), "file_id", "left")
    reached = (links.where("Sample is not null").select("Sample", F.col("BAM_File_Ref").alias("file_id")).distinct()
               .join(sizes, "file_id").withColumn("_gone", F.coalesce("_gone", F.lit(False))))
    bare = reached.groupBy("Sample").agg(F.min("_gone").alias("_bare")).where("_bare").select("Sample")
    files = (roots.join(reached.where("_gone"), "Sample").select("snapshot_id", "file_id", "size").distinct()
             .groupBy("snapshot_id").agg(F.count("*").alias("lost_files"), F.coalesce(F.sum("size"), F.lit(0)).alias("lost_bytes")))
    samples = roots.join(bare, "Sample", "left_semi").groupBy("snapshot_id").agg(F.count("*").alias("bare_samples"))
    return files.join(samples, "snapshot_id", "left").fillna(0, ["bare_samples"])


def dangling_refs(links: DataFrame, manifest: DataFrame) -> DataFrame:
    """Link rows whose non-null file reference names no registered file."""
    ids = manifest.select(F.col("file_id").alias("BAM_File_Ref"))
    return (links.where(F.col("BAM_File_Ref").isNotNull())
            .join(ids, "BAM_File_Ref", "left_anti")
            .select("Sample", "BAM_File_Path", "BAM_File_Ref"))


def lookup_directory(manifest: DataFrame, directory: str, depth_limit: int,
                     file_ids: DataFrame | None = None) -> DataFrame:
    """Files under ``directory`` down to a depth: 0 none, -1 all, else N levels.

    With ``file_ids`` (a ``file_id`` column, such as a snapshot's file
    references) only those files are listed.
    """
    prefix = directory.rstrip("/") + "/"
    under = manifest.where(F.col("path").startswith(prefix))
    if file_ids is not None:
        under = under.join(file_ids.select("file_id").distinct(), "file_id", "left_semi")
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    level = F.size(F.split(rest, "/", -1)).cast("int")
    out = under.select("file_id", "path", "size", level.alias("level"))
    if depth_limit == 0:
        return out.where(F.lit(False))
    if depth_limit > 0:
        out = out.where(F.col("level") <= depth_limit)
    return out


def delete_by_load_tag(manifest: DataFrame, links: DataFrame, load_tag: str) -> tuple[DataFrame, DataFrame]:
    """Remove a load tag's files even if still referenced.

    Returns the remaining manifest and, per deleted file, how many link rows
    still point to it.
    """
    deleted = manifest.where(F.col("load_tag") == load_tag)
    remaining = manifest.where(~F.coalesce(F.col("load_tag") == load_tag, F.lit(False)))
    refs = (links.where(F.col("BAM_File_Ref").isNotNull())
            .groupBy(F.col("BAM_File_Ref").alias("file_id")).agg(F.count(F.lit(1)).alias("_refs")))
    report = (deleted.select("file_id", "path").join(refs, "file_id", "left")
              .select("file_id", "path", F.coalesce("_refs", F.lit(0)).cast("bigint").alias("referencing_rows")))
    return remaining, report


def manifest_slice(manifest: DataFrame, last: int, n: int) -> DataFrame:
    """Positions max(1, L-n+1)..L of the path-ordered list, L = min(last, rows).

    Equivalent to taking the first ``last`` entries and then their last
    ``n``; only the first ``last`` rows are ever sorted on one task.
    """
    from cohortspark.operators.ranking import top_n
    head = top_n(manifest.select("path", "file_id"), last, F.col("path").asc(), F.col("file_id").asc(),
                 name="position", rank_type="bigint")
    total = F.max("position").over(Window.partitionBy())
    return (head.withColumn("_l", total).where(F.col("position") >= F.col("_l") - F.lit(n - 1))
            .select("position", "path", "file_id"))


def directory_sizes(manifest: DataFrame) -> DataFrame:
    """Total size and file count below every directory, at any depth."""
    return (manifest.select(F.explode(ancestors(F.col("path"))).alias("directory"), "size")
            .groupBy("directory").agg(F.sum("size").cast("bigint").alias("total_size"),
                                      F.count(F.lit(1)).cast("bigint").alias("file_count")))


def _streaming_md5():
    """A partition function hashing each directory's concatenated, sorted
    child checksums as a stream, so no group is held in memory.

    Built as a closure so it ships to executors by value.
    """
    def hash_partition(batches):
        import hashlib

        import pandas as pd
        current, digest = None, None
        out_dirs, out_sums = [], []
        for batch in batches:
            for d, c in zip(batch["directory"], batch["checksum"]):
                if d != current:
                    if current is not None:
                        out_dirs.append(current)
                        out_sums.append(digest.hexdigest())
                    current, digest = d, hashlib.md5()
                digest.update(("" if c is None else c).encode("utf-8"))
            if len(out_dirs) >= 10_000:
                yield pd.DataFrame({"directory": out_dirs, "checksum": out_sums})
                out_dirs, out_sums = [], []
        if current is not None:
            out_dirs.append(current)
            out_sums.append(digest.hexdigest())
        if out_dirs:
            yield pd.DataFrame({"directory": out_dirs, "checksum": out_sums})
    return hash_partition


def directory_checksums(manifest: DataFrame) -> DataFrame:
    """Checksum of every directory, bottom-up.

    A file's checksum is its crc32c; a directory's is the hex MD5 of its
    direct children's checksums sorted ascending and concatenated. Each level
    is partitioned by directory, sorted, and hashed as a stream; the loop
    runs once per directory depth, not per directory.
    """
    work_dir(manifest.sparkSession)
    files = manifest.select(parent_dir(F.col("path")).alias("directory"), F.col("crc32c").alias("checksum"))
    dirs = manifest.select(F.explode(ancestors(F.col("path"))).alias("directory")).distinct()
    dirs = dirs.withColumn("_depth", depth(F.col("directory")))
    max_depth = dirs.agg(F.max("_depth")).first()[0]
    if max_depth is None:
        return dirs.select("directory", F.lit(None).cast("string").alias("checksum")).limit(0)
    files = files.withColumn("_depth", depth(F.col("directory")))
    done = None
    below = None
    for level in range(max_depth, -1, -1):
        children = files.where(F.col("_depth") == level).select("directory", "checksum")
        if below is not None:
            sub = below.where(F.col("_depth") == level + 1).select(
                parent_dir(F.col("directory")).alias("directory"), "checksum")
            children = children.unionByName(sub)
        hashed = (children.repartition("directory").sortWithinPartitions("directory", "checksum")
                  .mapInPandas(_streaming_md5(), "directory string, checksum string"))
        hashed = hashed.withColumn("_depth", F.lit(level)).checkpoint(eager=True)
        below = hashed
        done = hashed if done is None else done.unionByName(hashed)
    return done.select("directory", "checksum")


def directory_rollup(manifest: DataFrame) -> DataFrame:
    return (directory_sizes(manifest).join(directory_checksums(manifest), "directory")
            .select("directory", "total_size", "file_count", "checksum"))
