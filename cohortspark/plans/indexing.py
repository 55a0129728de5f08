"""Ready-made indexing jobs over a dataset folder.

Each job reads the folder's tables, indexes or inspects the sample index and,
where it changes the index, writes the new index to a fresh location (after
listing rejected keys) and returns it read back from there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.dates import normalize_created
from cohortspark.operators import indexing as ix
from cohortspark.operators.ranking import global_position
from cohortspark.operators.refresh import index_changed, row_states
from cohortspark.operators.snapshots import requested_roots, select_roots
from cohortspark.plans.common import AS_OF, snapshot_id, snapshot_keys, snapshot_root_rows
from cohortspark.plans.ingest import upserted_samples
from cohortspark.sources.sinks import write_and_read, write_table
from cohortspark.sources.tables import read_table

log = logging.getLogger(__name__)

INDEX_VIEW = ["root_id", "snapshot_ids", "sample", "family_id", "Population", "date_created"]


def publish(result: ix.IndexResult, job: str) -> DataFrame:
    """List rejected keys, then write the index with its field kinds."""
    rejected_path = write_table(result.rejected, f"{job}_rejected")
    rejected = result.index.sparkSession.read.parquet(rejected_path)
    n = rejected.count()
    if n:
        log.warning("%s: %d root keys rejected, listed at %s", job, n, rejected_path)
    mapped = ix.apply_mapping(result.index, ix.SAMPLE_MAPPING)
    return write_and_read(mapped, job, sort_within=["root_id"])


def _builder(as_of):
    return lambda rows: ix.sample_documents(rows, as_of)


def _index_one(spark: SparkSession, data_dir: str, name: str, as_of, keep: bool) -> DataFrame:
    sid = snapshot_id(read_table(spark, data_dir, "snapshots"), name)
    rows = snapshot_root_rows(spark, data_dir, sid)
    index = read_table(spark, data_dir, "index_docs")
    result = ix.index_snapshot(index, rows, "Sample", sid, _builder(as_of), keep_existing=keep)
    return publish(result, "index_keep" if keep else "index_overwrite")


def index_snapshot_keep(spark: SparkSession, data_dir: str, snapshot_name: str = "trio_2021_02",
                        as_of=AS_OF) -> DataFrame:
    """Index one snapshot; existing documents keep their body and gain it."""
    return _index_one(spark, data_dir, snapshot_name, as_of, keep=True).select(*INDEX_VIEW)


def index_snapshot_overwrite(spark: SparkSession, data_dir: str, snapshot_name: str = "trio_2021_02",
                             as_of=AS_OF) -> DataFrame:
    """Index one snapshot rebuilding its documents; membership resets to it."""
    return _index_one(spark, data_dir, snapshot_name, as_of, keep=False).select(*INDEX_VIEW)


def index_all_snapshots(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Index every snapshot in creation order (ties by id), keeping documents.

    One pass: each key gathers its snapshots in order, so the plan does not
    grow with the number of snapshots.
    """
    snapshots = read_table(spark, data_dir, "snapshots")
    roots = requested_roots(read_table(spark, data_dir, "snapshot_roots"), snapshots)
    order = snapshots.select("snapshot_id", F.struct("created_date", "snapshot_id").alias("_order"))
    rows = select_roots(read_table(spark, data_dir, "sample_info"), "Sample", roots).join(order, "snapshot_id")
    index = read_table(spark, data_dir, "index_docs")
    result = ix.index_many_snapshots(index, rows, "Sample", _builder(as_of))
    return publish(result, "index_all").select(*INDEX_VIEW)


def resume_index_snapshot(spark: SparkSession, data_dir: str, snapshot_name: str = "all_samples_release",
                          as_of=AS_OF) -> DataFrame:
    """Resume indexing a snapshot above its stored high-water mark."""
    sid = snapshot_id(read_table(spark, data_dir, "snapshots"), snapshot_name)
    index = read_table(spark, data_dir, "index_docs")
    mark = ix.high_water_mark(index, sid)
    rows = snapshot_root_rows(spark, data_dir, sid)
    if mark is not None:
        rows = rows.where(F.col("Sample") > F.lit(mark))
    result = ix.index_snapshot(index, rows, "Sample", sid, _builder(as_of), keep_existing=True)
    return publish(result, "index_resume").select(*INDEX_VIEW)


def index_changed_samples(spark: SparkSession, data_dir: str, snapshot_name: str = "all_samples_release", as_of=AS_OF) -> DataFrame:
    """After a sample load, index the snapshot's new and changed samples in any key order.

    Writes the new index, the rejected keys, and the state each key was indexed
    from, which a next run takes instead of the old sample table.
    """
    sid = snapshot_id(read_table(spark, data_dir, "snapshots"), snapshot_name)
    old = read_table(spark, data_dir, "sample_info")
    new = upserted_samples(spark, data_dir).select(*old.columns)
    roots = read_table(spark, data_dir, "snapshot_roots").where(F.col("snapshot_id") == sid)
    states = write_and_read(row_states(old, "Sample"), "sample_states")
    result = index_changed(read_table(spark, data_dir, "index_docs"), new, "Sample", roots, sid, _builder(as_of), states)
    publish(result, "index_changed")
    write_table(result.states, "indexed_states")
    return result.indexed.select("root_id", "is_new", "snapshot_ids", "family_id", "Population")


def default_documents(spark: SparkSession, data_dir: str, snapshot_name: str = "qc_pass_2019_04",
                      as_of=AS_OF) -> DataFrame:
    """Documents holding only a creation time, when no builder is given."""
    sid = snapshot_id(read_table(spark, data_dir, "snapshots"), snapshot_name)
    return ix.default_documents(snapshot_keys(spark, data_dir, sid), as_of)


def build_documents_udf(spark: SparkSession, data_dir: str, snapshot_name: str = "qc_pass_2019_04",
                        as_of=AS_OF) -> DataFrame:
    """Run Python builder code per root key (here the echo builder)."""
    snapshots = read_table(spark, data_dir, "snapshots")
    sid = snapshot_id(snapshots, snapshot_name)
    info = snapshots.where(F.col("snapshot_id") == sid).select("name", "data_project").first()
    context = snapshot_keys(spark, data_dir, sid).select(
        "root_id", F.lit(sid).alias("snapshot_id"), F.lit(info["name"]).alias("snapshot_name"),
        F.lit(info["data_project"]).alias("project"))
    return ix.run_builder(context, ix.echo_builder(as_of),
                          "date_created string, root_row_id string, snapshot_id string, "
                          "snapshot_name string, snapshot_data_project string")


def root_keys(spark: SparkSession, data_dir: str, snapshot_name: str = "qc_pass_2019_04") -> DataFrame:
    """A snapshot's root keys in ascending order with positions; repeats kept."""
    sid = snapshot_id(read_table(spark, data_dir, "snapshots"), snapshot_name)
    # The hash of the whole row lets a key with very many rows span several tasks.
    keys = snapshot_root_rows(spark, data_dir, sid).select(F.col("Sample").alias("root_key"), F.xxhash64("*").alias("row"))
    return global_position(keys, [F.col("root_key").asc(), F.col("row").asc()]).select("position", "root_key")


def compact_streamed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold streamed document versions into the index; report each key's share.

    A key's latest version replaces all its stored documents. Returns, per key
    of the written index, the folded versions, the last batch, the documents
    and the snapshots they list.
    """
    batches, docs = read_table(spark, data_dir, "index_batches"), read_table(spark, data_dir, "index_docs")
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    latest = write_and_read(
        batches.dropDuplicates(["root_id", "batch_id"]).groupBy("root_id")
        .agg(F.count("*").alias("versions_folded"), F.max(F.struct("batch_id", document.alias("document"))).alias("last")),
        "latest_versions")
    kept = docs.join(latest.select("root_id"), "root_id", "left_anti").select(*docs.columns)
    index = write_and_read(ix.apply_mapping(kept.union(latest.select("last.document.*")), ix.SAMPLE_MAPPING), "index_compacted",
                           sort_within=["root_id"])
    members = index.select("root_id", F.posexplode_outer("snapshot_ids").alias("at", "snapshot_id"))
    per_key = members.groupBy("root_id").agg(F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("documents"),
                                             F.array_sort(F.collect_set("snapshot_id")).alias("snapshot_ids"))
    folded = latest.select("root_id", "versions_folded", F.col("last.batch_id").alias("last_batch"))
    return per_key.join(folded, "root_id", "left").select(
        "root_id", F.coalesce("versions_folded", F.lit(0)).cast("bigint").alias("versions_folded"), "last_batch", "documents", "snapshot_ids")


def check_unique_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root keys held by more than one stored document."""
    return ix.duplicate_documents(read_table(spark, data_dir, "index_docs"))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per snapshot and the greatest root key among them."""
    return ix.high_water_marks(read_table(spark, data_dir, "index_docs"), read_table(spark, data_dir, "snapshots"))


def delete_documents(spark: SparkSession, data_dir: str, snapshot_name: str = "qc_pass_2019_04") -> DataFrame:
    """Delete documents keyed by a snapshot's root values; writes the rest."""
    sid = snapshot_id(read_table(spark, data_dir, "snapshots"), snapshot_name)
    keys = (read_table(spark, data_dir, "snapshot_roots").where(F.col("snapshot_id") == sid)
            .select(F.col("root_value").alias("root_id")))
    remaining = ix.delete_documents(read_table(spark, data_dir, "index_docs"), keys)
    return write_and_read(remaining, "index_delete", sort_within=["root_id"]).select("root_id", "snapshot_ids")


def lookup_existing(spark: SparkSession, data_dir: str, snapshot_name: str = "trio_2021_02") -> DataFrame:
    """Stored documents per root key of one snapshot."""
    sid = snapshot_id(read_table(spark, data_dir, "snapshots"), snapshot_name)
    return ix.lookup_existing(snapshot_keys(spark, data_dir, sid), read_table(spark, data_dir, "index_docs"))


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's status against its current sample rows."""
    return ix.stale_documents(read_table(spark, data_dir, "index_docs"), read_table(spark, data_dir, "sample_info"))


def refresh_stale_documents(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rebuild stale documents from their current sample rows, keeping
    membership; write the refreshed index to a new location."""
    index = read_table(spark, data_dir, "index_docs")
    refreshed = ix.refresh_documents(index, read_table(spark, data_dir, "sample_info"), _builder(as_of))
    return write_and_read(ix.apply_mapping(refreshed, ix.SAMPLE_MAPPING), "index_refresh", sort_within=["root_id"])


def add_index_fields(spark: SparkSession, data_dir: str,
                     fields: tuple[str, ...] = ("Gender", "Relationship", "Has_Omni_Genotypes")) -> DataFrame:
    """Add keyword fields to the stored index and fill them from the sample table."""
    index = ix.apply_mapping(read_table(spark, data_dir, "index_docs"), ix.SAMPLE_MAPPING)
    extended = ix.fill_new_fields(index, read_table(spark, data_dir, "sample_info"), "Sample", dict.fromkeys(fields, "keyword"))
    return write_and_read(extended, "extended_index").select("root_id", "snapshot_ids", "sample", *fields)


def index_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored documents each known index defect affects."""
    return ix.index_health(read_table(spark, data_dir, "index_docs"), read_table(spark, data_dir, "sample_info"),
                           read_table(spark, data_dir, "snapshots"))


def dump_index(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Every stored document, no access check, ordered by root key."""
    out = read_table(spark, data_dir, "index_docs").orderBy("root_id")
    return out.limit(limit) if limit is not None else out


def show_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index field with its kind and number of documents holding a value."""
    return ix.describe_fields(read_table(spark, data_dir, "index_docs"), ix.SAMPLE_MAPPING)


def normalize_date_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation stamps in either encoding read as one timestamp."""
    docs = read_table(spark, data_dir, "index_docs")
    return docs.select("root_id", "date_created", normalize_created(F.col("date_created")).alias("created"))


# Reference SQL (DuckDB, tables as views) for the jobs above.

_GOOD_KEYS = """
variants AS (SELECT Sample AS k, count(*) AS n
             FROM (SELECT DISTINCT * FROM sample_info WHERE Sample IN (SELECT k FROM keys)) GROUP BY Sample),
docs AS (SELECT root_id AS k, count(*) AS n FROM index_docs GROUP BY root_id),
good AS (SELECT v.k, coalesce(d.n, 0) AS ndocs FROM variants v LEFT JOIN docs d ON d.k = v.k
         WHERE v.n = 1 AND coalesce(d.n, 0) <= 1)"""

_KEEP_BODY = _GOOD_KEYS + """,
updated AS (
  SELECT i.root_id,
         CASE WHEN g.k IS NULL THEN i.snapshot_ids
              WHEN coalesce(list_contains(coalesce(i.snapshot_ids, []::VARCHAR[]), (SELECT sid FROM s)), false)
                   THEN coalesce(i.snapshot_ids, []::VARCHAR[])
              ELSE list_append(coalesce(i.snapshot_ids, []::VARCHAR[]), (SELECT sid FROM s)) END AS snapshot_ids,
         i.sample, i.family_id, i.Population, i.date_created
  FROM index_docs i LEFT JOIN good g ON g.k = i.root_id),
fresh AS (
  SELECT DISTINCT si.Sample AS root_id, [(SELECT sid FROM s)] AS snapshot_ids, si.Sample AS sample,
         si.Family_ID AS family_id, si.Population, '2023-01-01 00:00:00' AS date_created
  FROM sample_info si JOIN good g ON g.k = si.Sample WHERE g.ndocs = 0)
SELECT * FROM updated UNION ALL SELECT * FROM fresh
"""

INDEX_SNAPSHOT_KEEP_SQL = """
WITH s AS (SELECT snapshot_id AS sid FROM snapshots WHERE name = 'trio_2021_02'),
keys AS (SELECT DISTINCT si.Sample AS k FROM sample_info si JOIN snapshot_roots r ON si.Sample = r.root_value
         WHERE r.snapshot_id = (SELECT sid FROM s)),""" + _KEEP_BODY

INDEX_SNAPSHOT_OVERWRITE_SQL = """
WITH s AS (SELECT snapshot_id AS sid FROM snapshots WHERE name = 'trio_2021_02'),
keys AS (SELECT DISTINCT si.Sample AS k FROM sample_info si JOIN snapshot_roots r ON si.Sample = r.root_value
         WHERE r.snapshot_id = (SELECT sid FROM s)),""" + _GOOD_KEYS + """,
kept AS (SELECT root_id, snapshot_ids, sample, family_id, Population, date_created FROM index_docs i
         WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.k = i.root_id)),
fresh AS (
  SELECT DISTINCT si.Sample AS root_id, [(SELECT sid FROM s)] AS snapshot_ids, si.Sample AS sample,
         si.Family_ID AS family_id, si.Population, '2023-01-01 00:00:00' AS date_created
  FROM sample_info si JOIN good g ON g.k = si.Sample)
SELECT * FROM kept UNION ALL SELECT * FROM fresh
"""

RESUME_INDEX_SNAPSHOT_SQL = """
WITH s AS (SELECT snapshot_id AS sid FROM snapshots WHERE name = 'all_samples_release'),
mark AS (SELECT max(root_id) AS m FROM index_docs WHERE list_contains(snapshot_ids, (SELECT sid FROM s))),
keys AS (SELECT DISTINCT si.Sample AS k FROM sample_info si JOIN snapshot_roots r ON si.Sample = r.root_value
         WHERE r.snapshot_id = (SELECT sid FROM s)
           AND ((SELECT m FROM mark) IS NULL OR si.Sample > (SELECT m FROM mark))),""" + _KEEP_BODY

INDEX_ALL_SNAPSHOTS_SQL = """
WITH pairs AS (SELECT DISTINCT si.Sample AS k, sn.snapshot_id, sn.created_date
               FROM sample_info si JOIN snapshot_roots r ON si.Sample = r.root_value
               JOIN snapshots sn ON sn.snapshot_id = r.snapshot_id),
lists AS (SELECT k, list(snapshot_id ORDER BY created_date, snapshot_id) AS ids FROM pairs GROUP BY k),
keys AS (SELECT k FROM lists),""" + _GOOD_KEYS + """,
good_lists AS (SELECT g.k, g.ndocs, l.ids FROM good g JOIN lists l ON l.k = g.k),
updated AS (
  SELECT i.root_id,
         CASE WHEN g.k IS NULL THEN i.snapshot_ids
              ELSE list_concat(coalesce(i.snapshot_ids, []::VARCHAR[]),
                               list_filter(g.ids, lambda x: NOT coalesce(list_contains(
                                   coalesce(i.snapshot_ids, []::VARCHAR[]), x), false))) END AS snapshot_ids,
         i.sample, i.family_id, i.Population, i.date_created
  FROM index_docs i LEFT JOIN good_lists g ON g.k = i.root_id),
fresh AS (
  SELECT DISTINCT si.Sample AS root_id, g.ids AS snapshot_ids, si.Sample AS sample,
         si.Family_ID AS family_id, si.Population, '2023-01-01 00:00:00' AS date_created
  FROM sample_info si JOIN good_lists g ON g.k = si.Sample WHERE g.ndocs = 0)
SELECT * FROM updated UNION ALL SELECT * FROM fresh
"""

DEFAULT_DOCUMENTS_SQL = """
SELECT DISTINCT si.Sample AS root_id, 1672531200000::BIGINT AS date_created
FROM sample_info si JOIN snapshot_roots r ON si.Sample = r.root_value
JOIN snapshots s ON s.snapshot_id = r.snapshot_id WHERE s.name = 'qc_pass_2019_04'
"""

ROOT_KEYS_SQL = """
SELECT (row_number() OVER (ORDER BY si.Sample))::BIGINT AS position, si.Sample AS root_key
FROM sample_info si JOIN (SELECT DISTINCT r.root_value FROM snapshot_roots r
                          JOIN snapshots s ON s.snapshot_id = r.snapshot_id
                          WHERE s.name = 'qc_pass_2019_04') rv ON si.Sample = rv.root_value
"""

CHECK_UNIQUE_DOCUMENTS_SQL = """
SELECT root_id, count(*)::BIGINT AS doc_count FROM index_docs GROUP BY root_id HAVING count(*) > 1
"""

HIGH_WATER_MARK_SQL = """
SELECT s.snapshot_id, count(d.root_id)::BIGINT AS doc_count, coalesce(max(d.root_id), '') AS high_water_mark
FROM snapshots s LEFT JOIN index_docs d ON list_contains(d.snapshot_ids, s.snapshot_id)
GROUP BY s.snapshot_id
"""

DELETE_DOCUMENTS_SQL = """
SELECT root_id, snapshot_ids FROM index_docs i WHERE NOT EXISTS (
  SELECT 1 FROM snapshot_roots r JOIN snapshots s ON s.snapshot_id = r.snapshot_id
  WHERE s.name = 'qc_pass_2019_04' AND r.root_value = i.root_id)
"""

LOOKUP_EXISTING_SQL = """
WITH keys AS (SELECT DISTINCT si.Sample AS k FROM sample_info si JOIN snapshot_roots r ON si.Sample = r.root_value
              JOIN snapshots s ON s.snapshot_id = r.snapshot_id WHERE s.name = 'trio_2021_02')
SELECT k AS root_key, (SELECT count(*) FROM index_docs d WHERE d.root_id = keys.k)::BIGINT AS doc_count FROM keys
"""

STALE_DOCUMENTS_SQL = """
WITH v AS (SELECT Sample, count(*) AS n, min(Family_ID) AS fam, min(Population) AS pop,
                  min(Super_Population) AS sp
           FROM (SELECT DISTINCT * FROM sample_info WHERE Sample IS NOT NULL) GROUP BY Sample)
SELECT d.root_id,
       CASE WHEN v.Sample IS NULL THEN 'missing' WHEN v.n > 1 THEN 'ambiguous'
            WHEN d.family_id IS NOT DISTINCT FROM v.fam AND d.Population IS NOT DISTINCT FROM v.pop
                 AND d.Super_Population IS NOT DISTINCT FROM v.sp THEN 'current'
            ELSE 'stale' END AS status
FROM index_docs d LEFT JOIN v ON v.Sample = d.root_id
"""

DUMP_INDEX_SQL = "SELECT * FROM index_docs ORDER BY root_id"

SHOW_INDEX_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, '{ix.kind_of(f, ix.SAMPLE_MAPPING)}' AS kind, count({f})::BIGINT AS non_null_count "
    f"FROM index_docs" for f in ix.INDEX_COLUMNS)

NORMALIZE_DATE_CREATED_SQL = """
SELECT root_id, date_created,
       CASE WHEN regexp_full_match(date_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(date_created, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(date_created, '[0-9]+') THEN epoch_ms(date_created::BIGINT) END AS created
FROM index_docs
"""

REFRESH_STALE_DOCUMENTS_SQL = """
WITH v AS (SELECT Sample, count(*) AS n FROM (SELECT DISTINCT * FROM sample_info WHERE Sample IS NOT NULL)
           GROUP BY Sample),
one AS (SELECT DISTINCT si.* FROM sample_info si JOIN v ON v.Sample = si.Sample WHERE v.n = 1),
j AS (SELECT d.*, o.Sample AS o_sample, o.Family_ID AS o_fam, o.Population AS o_pop,
             o.Super_Population AS o_sp, o.Phase1_E_Platform AS o_e, o.Phase1_LC_Centers AS o_lc,
             o.EBV_Coverage AS o_ebv, o.Population_Description AS o_pd, o.Super_Population_Description AS o_spd,
             (o.Sample IS NOT NULL AND NOT (d.family_id IS NOT DISTINCT FROM o.Family_ID
                AND d.Population IS NOT DISTINCT FROM o.Population
                AND d.Super_Population IS NOT DISTINCT FROM o.Super_Population)) AS stale
      FROM index_docs d LEFT JOIN one o ON o.Sample = d.root_id)
SELECT root_id, snapshot_ids,
       CASE WHEN stale THEN '2023-01-01 00:00:00' ELSE date_created END AS date_created,
       CASE WHEN stale THEN o_sample ELSE sample END AS sample,
       CASE WHEN stale THEN o_fam ELSE family_id END AS family_id,
       CASE WHEN stale THEN o_pop ELSE Population END AS Population,
       CASE WHEN stale THEN o_sp ELSE Super_Population END AS Super_Population,
       CASE WHEN stale THEN o_e ELSE Phase1_E_Platform END AS Phase1_E_Platform,
       CASE WHEN stale THEN o_lc ELSE Phase1_LC_Centers END AS Phase1_LC_Centers,
       CASE WHEN stale THEN regexp_replace(o_ebv::VARCHAR, '\\.0$', '') ELSE EBV_Coverage END AS EBV_Coverage,
       CASE WHEN stale THEN o_pd ELSE population_description END AS population_description,
       CASE WHEN stale THEN o_spd ELSE super_population_description END AS super_population_description
FROM j
"""

INDEX_HEALTH_SQL = """
WITH v AS (SELECT Sample, count(*) AS n, min(Family_ID) AS fam, min(Population) AS pop,
                  min(Super_Population) AS sp
           FROM (SELECT DISTINCT * FROM sample_info WHERE Sample IS NOT NULL) GROUP BY Sample),
c AS (SELECT root_id, count(*) AS docs FROM index_docs GROUP BY root_id),
r AS (SELECT d.*, c.docs, v.n, v.fam, v.pop, v.sp,
             EXISTS (SELECT 1 FROM unnest(d.snapshot_ids) AS u(x)
                     WHERE u.x IS NOT NULL AND u.x NOT IN (SELECT snapshot_id FROM snapshots)) AS unknown
      FROM index_docs d JOIN c USING (root_id) LEFT JOIN v ON v.Sample = d.root_id),
f AS (SELECT docs > 1 AS repeated_root_id, n IS NULL AS missing_sample, coalesce(n > 1, false) AS ambiguous_sample,
             coalesce(n = 1 AND NOT (family_id IS NOT DISTINCT FROM fam AND Population IS NOT DISTINCT FROM pop
                                     AND Super_Population IS NOT DISTINCT FROM sp), false) AS stale_body,
             coalesce(len(list_filter(snapshot_ids, lambda x: x IS NOT NULL)) = 0, true) AS empty_membership,
             coalesce(unknown, false) AS unknown_snapshot,
             date_created IS NOT NULL AND NOT (
               (regexp_full_match(date_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(date_created, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
               OR regexp_full_match(date_created, '[0-9]+')) AS unreadable_date_created
      FROM r)
SELECT * FROM (
  SELECT 'repeated_root_id' AS "check", count(*) FILTER (WHERE repeated_root_id)::BIGINT AS documents FROM f
  UNION ALL SELECT 'missing_sample', count(*) FILTER (WHERE missing_sample) FROM f
  UNION ALL SELECT 'ambiguous_sample', count(*) FILTER (WHERE ambiguous_sample) FROM f
  UNION ALL SELECT 'stale_body', count(*) FILTER (WHERE stale_body) FROM f
  UNION ALL SELECT 'empty_membership', count(*) FILTER (WHERE empty_membership) FROM f
  UNION ALL SELECT 'unknown_snapshot', count(*) FILTER (WHERE unknown_snapshot) FROM f
  UNION ALL SELECT 'unreadable_date_created', count(*) FILTER (WHERE unreadable_date_created) FROM f)
"""

COMPACT_STREAMED_INDEX_SQL = """
WITH v AS (SELECT DISTINCT * FROM index_batches),
n AS (SELECT root_id, count(DISTINCT batch_id) AS versions_folded, max(batch_id) AS last_batch FROM v GROUP BY root_id),
t AS (SELECT root_id, snapshot_ids FROM index_docs WHERE root_id NOT IN (SELECT root_id FROM n)
      UNION ALL SELECT v.root_id, v.snapshot_ids FROM v JOIN n ON v.root_id = n.root_id AND v.batch_id = n.last_batch)
SELECT t.root_id, coalesce(any_value(n.versions_folded), 0) AS versions_folded, any_value(n.last_batch) AS last_batch,
       count(*) AS documents,
       coalesce(list_sort(list_distinct(flatten(list(coalesce(t.snapshot_ids, []))))), []) AS snapshot_ids
FROM t LEFT JOIN n USING (root_id) GROUP BY t.root_id
"""

ADD_INDEX_FIELDS_SQL = """
SELECT d.root_id, d.snapshot_ids, d.sample, s.Gender, s.Relationship, s.Has_Omni_Genotypes
FROM index_docs d LEFT JOIN (
    SELECT Sample, min(Gender) AS Gender, min(Relationship) AS Relationship, min(Has_Omni_Genotypes::VARCHAR) AS Has_Omni_Genotypes
    FROM (SELECT DISTINCT * FROM sample_info) GROUP BY Sample HAVING count(*) = 1) s ON s.Sample = d.root_id
"""
