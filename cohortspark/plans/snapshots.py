"""Ready-made snapshot jobs: cuts, scans, unions, catalog and root checks.

Cuts write each member table once for all snapshots of an asset,
partitioned by ``snapshot_id``; a scan of one snapshot then reads only that
partition.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import kinship
from cohortspark.operators import snapshots as sn
from cohortspark.operators.access import readable_snapshot_ids
from cohortspark.operators.growth import released_by, snapshot_sketches
from cohortspark.operators.ranking import top_n
from cohortspark.operators.spelling import closest_terms
from cohortspark.plans.common import EXAMPLE_USER, snapshot_id
from cohortspark.sources.sinks import write_and_read
from cohortspark.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def _asset_roots(spark: SparkSession, data_dir: str, asset: str, snapshots: DataFrame | None = None) -> DataFrame:
    chosen = read_table(spark, data_dir, "snapshots") if snapshots is None else snapshots
    chosen = chosen.where(F.col("asset") == asset)
    return sn.requested_roots(read_table(spark, data_dir, "snapshot_roots"), chosen)


def write_cut(cut: dict[str, DataFrame], job: str) -> dict[str, DataFrame]:
    """Write every member table, all columns plus snapshot_id, partitioned."""
    return {name: write_and_read(df, f"{job}_{name}", partition_by=["snapshot_id"]) for name, df in cut.items()}


def cut_and_write(spark: SparkSession, tables: dict[str, DataFrame], asset: sn.Asset, roots: DataFrame,
                  job: str) -> dict[str, DataFrame]:
    """Cut all snapshots of an asset, writing each member table before the
    next link is followed from the written copy, so no table is computed
    twice and every later join starts from a short lineage."""
    root = sn.select_roots(tables[asset.root_table], asset.root_column, roots)
    written = {asset.root_table: write_and_read(root, f"{job}_{asset.root_table}", partition_by=["snapshot_id"])}
    for link in asset.links:
        child = sn.follow_link(written[link.parent], link.parent_column, tables[link.child],
                               link.child_column)
        written[link.child] = write_and_read(child, f"{job}_{link.child}", partition_by=["snapshot_id"])
    return written


def cut_snapshot_pedigree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every pedigree-asset snapshot in one pass and list the cut rows."""
    roots = _asset_roots(spark, data_dir, "sample_pedigree")
    out = cut_and_write(spark, _tables(spark, data_dir, "sample_info", "pedigree"), sn.SAMPLE_PEDIGREE, roots,
                        "cut_pedigree")
    return (out["sample_info"].select("snapshot_id", F.lit("sample_info").alias("table_name"),
                                      F.col("Sample").alias("row_key"), "Family_ID")
            .unionByName(out["pedigree"].select("snapshot_id", F.lit("pedigree").alias("table_name"),
                                                F.col("Individual_ID").alias("row_key"), "Family_ID")))


def _cut_bam(spark: SparkSession, data_dir: str, snapshots: DataFrame | None = None) -> dict[str, DataFrame]:
    roots = _asset_roots(spark, data_dir, "sample_bam", snapshots)
    return cut_and_write(spark, _tables(spark, data_dir, "sample_info", "bam_file"), sn.SAMPLE_BAM, roots, "cut_bam")


def cut_snapshot_bam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every BAM-asset snapshot: root samples plus their BAM links."""
    out = _cut_bam(spark, data_dir)
    return (out["sample_info"].select("snapshot_id", F.lit("sample_info").alias("table_name"),
                                      F.col("Sample").alias("row_key"), F.lit(None).cast("string").alias("file_ref"))
            .unionByName(out["bam_file"].select("snapshot_id", F.lit("bam_file").alias("table_name"),
                                                F.col("Sample").alias("row_key"),
                                                F.col("BAM_File_Ref").alias("file_ref"))))


def _snapshot_files(spark: SparkSession, data_dir: str, snapshots: DataFrame | None = None) -> DataFrame:
    roots = _asset_roots(spark, data_dir, "sample_bam", snapshots)
    tables = _tables(spark, data_dir, "sample_info", "bam_file", "file_manifest")
    return sn.cut_snapshots(tables, sn.SAMPLE_BAM_FILES, roots)["file_manifest"]


def cut_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three levels: root samples, their BAM links, the files they reference.

    Per-snapshot byte totals come from a grouped sum joined back on
    snapshot_id, not a window, so a huge snapshot is never one task.
    """
    files = write_and_read(_snapshot_files(spark, data_dir), "cut_files", partition_by=["snapshot_id"])
    totals = files.groupBy("snapshot_id").agg(F.sum("size").cast("bigint").alias("snapshot_bytes"))
    return files.join(totals, "snapshot_id").select("snapshot_id", "file_id", "path", "size", "snapshot_bytes")


def snapshot_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: BAM-asset snapshots, distinct files they reach, the bytes
    of those files once each, and the bytes counted once per snapshot."""
    files = _snapshot_files(spark, data_dir)
    datasets = read_table(spark, data_dir, "snapshots").select("snapshot_id", "dataset")
    per = files.join(datasets, "snapshot_id")
    distinct_files = (per.select("dataset", "file_id", "size").distinct()
                      .groupBy("dataset").agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                                              F.sum("size").cast("bigint").alias("distinct_bytes")))
    totals = per.groupBy("dataset").agg(F.count_distinct("snapshot_id").cast("bigint").alias("snapshots"),
                                        F.sum("size").cast("bigint").alias("snapshot_bytes"))
    return totals.join(distinct_files, "dataset").select("dataset", "snapshots", "files", "distinct_bytes",
                                                         "snapshot_bytes")


def readable_files(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER) -> DataFrame:
    """Files reachable through the BAM-asset snapshots a user may read."""
    readable = readable_snapshot_ids(read_table(spark, data_dir, "policies"), user)
    chosen = read_table(spark, data_dir, "snapshots").join(readable, "snapshot_id", "left_semi")
    files = _snapshot_files(spark, data_dir, chosen)
    return files.groupBy("file_id", "path", "size").agg(F.count(F.lit(1)).cast("bigint").alias("snapshot_count"))


def snapshot_project(spark: SparkSession, data_dir: str, snapshot_name: str = "Release_2022_03") -> DataFrame:
    """Cut one pedigree snapshot keeping only the asset's listed columns.

    The projection follows the links, so Family_ID still picks the pedigree
    rows although sample_info does not keep it.
    """
    snapshots = read_table(spark, data_dir, "snapshots")
    sid = snapshot_id(snapshots, snapshot_name)
    asset = replace(sn.SAMPLE_PEDIGREE, columns={"sample_info": ("Sample", "Population", "Super_Population"),
                                                 "pedigree": ()})
    roots = sn.requested_roots(read_table(spark, data_dir, "snapshot_roots").where(F.col("snapshot_id") == sid))
    tables = _tables(spark, data_dir, "sample_info", "pedigree")
    full = sn.cut_snapshots(tables, replace(asset, columns={}), roots)
    projected = {"sample_info": sn.project_columns(full["sample_info"], asset.columns["sample_info"] + ("snapshot_id",)),
                 "pedigree": full["pedigree"]}
    out = write_cut(projected, "project")
    return out["sample_info"].select("Sample", "Population", "Super_Population")


def snapshot_membership_diff(spark: SparkSession, data_dir: str, first: str = "pilot_2020_01",
                             second: str = "trio_2021_02") -> DataFrame:
    """Root values only in the first snapshot, only in the second, or in both,
    with how many stored documents hold each."""
    snapshots = read_table(spark, data_dir, "snapshots")
    roots = read_table(spark, data_dir, "snapshot_roots")
    a = roots.where(F.col("snapshot_id") == snapshot_id(snapshots, first))
    b = roots.where(F.col("snapshot_id") == snapshot_id(snapshots, second))
    diff = sn.membership_diff(a, b)
    docs = (read_table(spark, data_dir, "index_docs").groupBy(F.col("root_id").alias("root_value"))
            .agg(F.count(F.lit(1)).alias("_docs")))
    return (diff.join(docs, "root_value", "left")
            .select("root_value", "side", F.coalesce("_docs", F.lit(0)).cast("bigint").alias("doc_count")))


def pedigree_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: members, members with a sample row, named parents and
    named parents missing from the pedigree."""
    return sn.pedigree_linkage(read_table(spark, data_dir, "pedigree"), read_table(spark, data_dir, "sample_info"))


def snapshot_union(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("pilot_2020_01", "trio_2021_02"),
                   super_population: str = "NRD") -> DataFrame:
    """Root rows of several snapshots stacked under their names, filtered."""
    snapshots = read_table(spark, data_dir, "snapshots").where(F.col("name").isin(*names))
    roots = sn.requested_roots(read_table(spark, data_dir, "snapshot_roots"), snapshots)
    rows = sn.select_roots(read_table(spark, data_dir, "sample_info"), "Sample", roots)
    stacked = sn.stack_snapshots(rows, snapshots)
    return stacked.where(F.col("Super_Population") == super_population).select("label", "Sample", "Population")


def snapshot_scan(spark: SparkSession, data_dir: str, snapshot_name: str = "trio_2021_02") -> DataFrame:
    """Cut one snapshot and read its BAM link table."""
    snapshots = read_table(spark, data_dir, "snapshots")
    sid = snapshot_id(snapshots, snapshot_name)
    links = _cut_bam(spark, data_dir, snapshots.where(F.col("snapshot_id") == sid))["bam_file"]
    return links.where(F.col("snapshot_id") == sid).select("Sample", "BAM_File_Path", "BAM_File_Ref")


def snapshot_catalog(spark: SparkSession, data_dir: str, user: str = "stewards@example.org",
                     text: str = "RELEASE", offset: int = 5, limit: int = 10,
                     sort: str = "created_date", descending: bool = True) -> DataFrame:
    """One page of the snapshots a user can see matching a text, newest first.

    ``sort`` may also be ``name`` or ``description``; equal values are in order of id.
    """
    if sort not in ("created_date", "name", "description"):
        raise ValueError(f"cannot sort snapshots by {sort!r}")
    found = sn.catalog_search(read_table(spark, data_dir, "snapshots"), read_table(spark, data_dir, "policies"),
                              user, text)
    page = top_n(found, limit, F.col(sort).desc() if descending else F.col(sort).asc(), F.col("snapshot_id").asc(), offset=offset)
    return page.select("rank", "snapshot_id", "name", "created_date")


def _root_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    roots = sn.requested_roots(read_table(spark, data_dir, "snapshot_roots"))
    return sn.root_match_counts(read_table(spark, data_dir, "sample_info"), "Sample", roots)


def check_single_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested root values that match no sample row or several."""
    return _root_counts(spark, data_dir).where(F.col("matching_rows") != 1)


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested, resolved, missing and repeated roots per snapshot."""
    return sn.snapshot_sizes(read_table(spark, data_dir, "snapshots"), _root_counts(spark, data_dir))


def suggest_root_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every requested root value that names no sample, the samples it may have meant."""
    roots = read_table(spark, data_dir, "snapshot_roots").where("root_value is not null")
    samples = read_table(spark, data_dir, "sample_info").where("Sample is not null").select(F.col("Sample").alias("term")).distinct()
    unknown = write_and_read(
        roots.distinct().join(samples, F.col("root_value") == F.col("term"), "left_anti")
        .groupBy("root_value").agg(F.countDistinct("snapshot_id").alias("snapshots")), "unknown_roots")
    closest = closest_terms(unknown.select(F.col("root_value").alias("value")), samples)
    return (unknown.join(closest, F.col("root_value") == F.col("value"), "left")
            .select("root_value", "snapshots", "distance", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("candidate")).alias("suggestion")))


def release_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct samples that each dataset had released by each snapshot."""
    return released_by(read_table(spark, data_dir, "snapshots"), snapshot_sketches(read_table(spark, data_dir, "snapshot_roots")))


def unrelated_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kin groups of the pedigree, with one sample selected per group."""
    return kinship.unrelated_cohort(read_table(spark, data_dir, "pedigree"), read_table(spark, data_dir, "sample_info"))


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot pairs sharing roots: shared count and each one's size."""
    return sn.snapshot_overlap(read_table(spark, data_dir, "snapshot_roots"))


def orphan_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested root values naming no sample row, with request counts."""
    return sn.orphan_roots(read_table(spark, data_dir, "snapshot_roots"),
                           read_table(spark, data_dir, "sample_info"), "Sample")


# Reference SQL (DuckDB, tables as views) for the jobs above.

_ROOTS = """(SELECT DISTINCT r.snapshot_id, r.root_value FROM snapshot_roots r
   JOIN snapshots s ON s.snapshot_id = r.snapshot_id WHERE s.asset = '{asset}' AND r.root_value IS NOT NULL)"""

CUT_SNAPSHOT_PEDIGREE_SQL = f"""
WITH roots AS {_ROOTS.format(asset="sample_pedigree")},
root_rows AS (SELECT r.snapshot_id, si.Sample, si.Family_ID FROM sample_info si JOIN roots r ON si.Sample = r.root_value),
fams AS (SELECT DISTINCT snapshot_id, Family_ID FROM root_rows WHERE Family_ID IS NOT NULL)
SELECT snapshot_id, 'sample_info' AS table_name, Sample AS row_key, Family_ID FROM root_rows
UNION ALL
SELECT f.snapshot_id, 'pedigree', p.Individual_ID, p.Family_ID FROM pedigree p JOIN fams f ON p.Family_ID = f.Family_ID
"""

CUT_SNAPSHOT_BAM_SQL = f"""
WITH roots AS {_ROOTS.format(asset="sample_bam")},
root_rows AS (SELECT r.snapshot_id, si.Sample FROM sample_info si JOIN roots r ON si.Sample = r.root_value),
keys AS (SELECT DISTINCT snapshot_id, Sample FROM root_rows)
SELECT snapshot_id, 'sample_info' AS table_name, Sample AS row_key, NULL::VARCHAR AS file_ref FROM root_rows
UNION ALL
SELECT k.snapshot_id, 'bam_file', b.Sample, b.BAM_File_Ref FROM bam_file b JOIN keys k ON b.Sample = k.Sample
"""

_FILES = """
WITH roots AS {roots},
keys AS (SELECT DISTINCT r.snapshot_id, si.Sample FROM sample_info si JOIN roots r ON si.Sample = r.root_value),
refs AS (SELECT DISTINCT k.snapshot_id, b.BAM_File_Ref FROM bam_file b JOIN keys k ON b.Sample = k.Sample
         WHERE b.BAM_File_Ref IS NOT NULL),
files AS (SELECT r.snapshot_id, m.file_id, m.path, m.size FROM file_manifest m JOIN refs r ON m.file_id = r.BAM_File_Ref)
"""

CUT_SNAPSHOT_FILES_SQL = _FILES.format(roots=_ROOTS.format(asset="sample_bam")) + """
SELECT snapshot_id, file_id, path, size, (sum(size) OVER (PARTITION BY snapshot_id))::BIGINT AS snapshot_bytes FROM files
"""

READABLE_FILES_SQL = _FILES.format(roots=f"""(SELECT DISTINCT r.snapshot_id, r.root_value FROM snapshot_roots r
   JOIN snapshots s ON s.snapshot_id = r.snapshot_id
   WHERE s.asset = 'sample_bam' AND r.root_value IS NOT NULL AND s.snapshot_id IN (
     SELECT resource_id FROM policies WHERE resource_type = 'snapshot' AND policy = 'reader'
     AND member = '{EXAMPLE_USER}'))""") + """
SELECT file_id, path, size, count(*)::BIGINT AS snapshot_count FROM files GROUP BY file_id, path, size
"""

SNAPSHOT_PROJECT_SQL = """
SELECT si.Sample, si.Population, si.Super_Population FROM sample_info si
JOIN (SELECT DISTINCT r.root_value FROM snapshot_roots r JOIN snapshots s ON s.snapshot_id = r.snapshot_id
      WHERE s.name = 'Release_2022_03') rv ON si.Sample = rv.root_value
"""

SNAPSHOT_UNION_SQL = """
SELECT s.name AS label, si.Sample, si.Population FROM sample_info si
JOIN (SELECT DISTINCT snapshot_id, root_value FROM snapshot_roots) r ON si.Sample = r.root_value
JOIN snapshots s ON s.snapshot_id = r.snapshot_id
WHERE s.name IN ('pilot_2020_01', 'trio_2021_02') AND si.Super_Population = 'NRD'
"""

SNAPSHOT_SCAN_SQL = """
SELECT b.Sample, b.BAM_File_Path, b.BAM_File_Ref FROM bam_file b WHERE b.Sample IN (
  SELECT si.Sample FROM sample_info si JOIN snapshot_roots r ON si.Sample = r.root_value
  JOIN snapshots s ON s.snapshot_id = r.snapshot_id WHERE s.name = 'trio_2021_02')
"""

SNAPSHOT_CATALOG_SQL = """
SELECT rank, snapshot_id, name, created_date FROM (
  SELECT (row_number() OVER (ORDER BY created_date DESC, snapshot_id))::INTEGER AS rank, snapshot_id, name, created_date
  FROM snapshots s
  WHERE EXISTS (SELECT 1 FROM policies p WHERE p.resource_type = 'snapshot' AND p.resource_id = s.snapshot_id
                AND p.member = 'stewards@example.org')
    AND (contains(lower(name), 'release') OR coalesce(contains(lower(description), 'release'), false)))
WHERE rank BETWEEN 6 AND 15
"""

_MATCH_COUNTS = """
WITH pairs AS (SELECT DISTINCT snapshot_id, root_value FROM snapshot_roots WHERE root_value IS NOT NULL),
counts AS (SELECT p.snapshot_id, p.root_value,
                  (SELECT count(*) FROM sample_info si WHERE si.Sample = p.root_value)::BIGINT AS matching_rows
           FROM pairs p)
"""

CHECK_SINGLE_ROW_SQL = _MATCH_COUNTS + "SELECT * FROM counts WHERE matching_rows <> 1"

SNAPSHOT_SIZES_SQL = _MATCH_COUNTS + """
SELECT s.snapshot_id, s.name, count(c.root_value)::BIGINT AS requested,
       count(*) FILTER (WHERE c.matching_rows = 1)::BIGINT AS resolved,
       count(*) FILTER (WHERE c.matching_rows = 0)::BIGINT AS missing,
       count(*) FILTER (WHERE c.matching_rows >= 2)::BIGINT AS repeated
FROM snapshots s LEFT JOIN counts c ON c.snapshot_id = s.snapshot_id GROUP BY s.snapshot_id, s.name
"""

SNAPSHOT_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT snapshot_id, root_value FROM snapshot_roots WHERE root_value IS NOT NULL),
n AS (SELECT snapshot_id, count(*) AS roots FROM r GROUP BY snapshot_id)
SELECT a.snapshot_id AS snapshot_a, b.snapshot_id AS snapshot_b, count(*)::BIGINT AS shared_roots,
       any_value(na.roots)::BIGINT AS roots_a, any_value(nb.roots)::BIGINT AS roots_b
FROM r a JOIN r b ON a.root_value = b.root_value AND a.snapshot_id < b.snapshot_id
JOIN n na ON na.snapshot_id = a.snapshot_id JOIN n nb ON nb.snapshot_id = b.snapshot_id
GROUP BY a.snapshot_id, b.snapshot_id
"""

ORPHAN_ROOTS_SQL = """
SELECT snapshot_id, root_value, count(*)::BIGINT AS occurrences FROM snapshot_roots r
WHERE root_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sample_info si WHERE si.Sample = r.root_value)
GROUP BY snapshot_id, root_value
"""

SNAPSHOT_STORAGE_SQL = _FILES.format(roots=_ROOTS.format(asset="sample_bam")) + """,
per AS (SELECT f.*, s.dataset FROM files f JOIN snapshots s ON s.snapshot_id = f.snapshot_id),
d AS (SELECT dataset, count(*)::BIGINT AS files, sum(size)::BIGINT AS distinct_bytes
      FROM (SELECT DISTINCT dataset, file_id, size FROM per) GROUP BY dataset)
SELECT p.dataset, count(DISTINCT p.snapshot_id)::BIGINT AS snapshots, any_value(d.files) AS files,
       any_value(d.distinct_bytes) AS distinct_bytes, sum(p.size)::BIGINT AS snapshot_bytes
FROM per p JOIN d USING (dataset) GROUP BY p.dataset
"""

SNAPSHOT_MEMBERSHIP_DIFF_SQL = """
WITH a AS (SELECT DISTINCT r.root_value FROM snapshot_roots r JOIN snapshots s ON s.snapshot_id = r.snapshot_id
           WHERE s.name = 'pilot_2020_01' AND r.root_value IS NOT NULL),
b AS (SELECT DISTINCT r.root_value FROM snapshot_roots r JOIN snapshots s ON s.snapshot_id = r.snapshot_id
      WHERE s.name = 'trio_2021_02' AND r.root_value IS NOT NULL),
d AS (SELECT coalesce(a.root_value, b.root_value) AS root_value,
             CASE WHEN a.root_value IS NOT NULL AND b.root_value IS NOT NULL THEN 'both'
                  WHEN a.root_value IS NOT NULL THEN 'first_only' ELSE 'second_only' END AS side
      FROM a FULL OUTER JOIN b ON a.root_value = b.root_value)
SELECT d.root_value, d.side, (SELECT count(*) FROM index_docs i WHERE i.root_id = d.root_value)::BIGINT AS doc_count
FROM d
"""

PEDIGREE_LINKAGE_SQL = """
WITH people AS (SELECT * FROM pedigree WHERE Family_ID IS NOT NULL),
m AS (SELECT Family_ID, count(*)::BIGINT AS individuals,
             count(*) FILTER (WHERE Individual_ID IN (SELECT Sample FROM sample_info WHERE Sample IS NOT NULL))::BIGINT
             AS with_sample
      FROM people GROUP BY Family_ID),
p AS (SELECT Family_ID, parent_id FROM (SELECT Family_ID, Paternal_ID AS parent_id FROM people
                                        UNION ALL SELECT Family_ID, Maternal_ID FROM people) WHERE parent_id <> '0'),
pc AS (SELECT Family_ID, count(*)::BIGINT AS parents_named,
              count(*) FILTER (WHERE parent_id NOT IN (SELECT Individual_ID FROM pedigree))::BIGINT AS parents_missing
       FROM p GROUP BY Family_ID)
SELECT m.Family_ID, m.individuals, m.with_sample, coalesce(pc.parents_named, 0)::BIGINT AS parents_named,
       coalesce(pc.parents_missing, 0)::BIGINT AS parents_missing
FROM m LEFT JOIN pc USING (Family_ID)
"""

SUGGEST_ROOT_CORRECTIONS_SQL = """
WITH s AS (SELECT DISTINCT Sample FROM sample_info WHERE Sample IS NOT NULL),
r AS (SELECT root_value, count(DISTINCT snapshot_id) AS snapshots FROM snapshot_roots
      WHERE root_value IS NOT NULL AND root_value NOT IN (SELECT Sample FROM s) GROUP BY root_value),
p AS (SELECT root_value, Sample, levenshtein(root_value, Sample) AS d FROM r, s
      WHERE abs(length(root_value) - length(Sample)) <= 2 AND levenshtein(root_value, Sample) <= 2),
b AS (SELECT root_value, min(d) AS distance FROM p GROUP BY root_value),
c AS (SELECT root_value, b.distance, count(*) AS candidates, min(Sample) AS one FROM p JOIN b USING (root_value) WHERE d = distance GROUP BY ALL)
SELECT r.root_value, snapshots, distance::INT, coalesce(candidates, 0), CASE WHEN candidates = 1 THEN one END
FROM r LEFT JOIN c USING (root_value)
"""

UNRELATED_COHORT_SQL = """
WITH RECURSIVE named AS (SELECT Individual_ID AS a, unnest([Paternal_ID, Maternal_ID, Siblings, Second_Order, Third_Order]) AS b FROM pedigree),
e AS (SELECT a, b FROM named WHERE b <> '0' UNION SELECT b, a FROM named WHERE b <> '0'),
r AS (SELECT DISTINCT Individual_ID AS id, Individual_ID AS other FROM pedigree WHERE Individual_ID IS NOT NULL
      UNION SELECT r.id, e.b FROM r JOIN e ON e.a = r.other),
g AS (SELECT id, min(other) AS kin_group, count(*) AS group_size, min(other) FILTER (WHERE other IN (SELECT Sample FROM sample_info)) AS chosen
      FROM r WHERE other IN (SELECT Individual_ID FROM pedigree) GROUP BY id)
SELECT id AS Individual_ID, kin_group, group_size, coalesce(id = chosen, false) AS selected FROM g
"""
