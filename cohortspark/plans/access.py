"""Ready-made access reports: grants, visibility and policy upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import access as ac
from cohortspark.plans.common import EXAMPLE_USER
from cohortspark.sources.sinks import write_and_read
from cohortspark.sources.tables import read_table


def readable_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's snapshots with an exact reader policy."""
    return ac.reader_grants(read_table(spark, data_dir, "policies"))


def access_filter(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER) -> DataFrame:
    """Documents listing at least one snapshot the user may read, once each."""
    readable = ac.readable_snapshot_ids(read_table(spark, data_dir, "policies"), user)
    return ac.access_filter(read_table(spark, data_dir, "index_docs"), readable).select("root_id", "snapshot_ids")


def check_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of any policy against every catalogued snapshot."""
    policies = read_table(spark, data_dir, "policies")
    requests = ac.all_pairs_requests(policies.select("member").distinct(), read_table(spark, data_dir, "snapshots"))
    return ac.check_access(requests, policies)


def policy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct members of every policy on every resource."""
    return ac.policy_members(read_table(spark, data_dir, "policies"))


def apply_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log and write the resulting policy table anew."""
    result = ac.apply_policy_changes(read_table(spark, data_dir, "policies"),
                                     read_table(spark, data_dir, "policy_changes"))
    return write_and_read(result, "policies")


def readable_snapshot_docs(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER) -> DataFrame:
    """For one user, documents visible through each readable snapshot."""
    readable = ac.readable_snapshot_ids(read_table(spark, data_dir, "policies"), user)
    counts = ac.snapshot_doc_counts(read_table(spark, data_dir, "index_docs"), readable)
    names = read_table(spark, data_dir, "snapshots").select("snapshot_id", "name")
    return counts.join(names, "snapshot_id", "left").select("snapshot_id", "name", "doc_count")


def user_visible_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every member with a reader grant, how many documents they see."""
    return ac.visible_counts(read_table(spark, data_dir, "index_docs"), read_table(spark, data_dir, "policies"))


def dataset_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's policies on each dataset, with its name and snapshots."""
    return ac.dataset_access(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "snapshots"))


def policy_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged change per policy tuple, in time order, with its effect."""
    return ac.change_history(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "policy_changes"))


# Reference SQL (DuckDB, tables as views) for the jobs above.

_READERS = "resource_type = 'snapshot' AND policy = 'reader'"

READABLE_SNAPSHOTS_SQL = f"SELECT DISTINCT member, resource_id AS snapshot_id FROM policies WHERE {_READERS}"

ACCESS_FILTER_SQL = f"""SELECT root_id, snapshot_ids FROM index_docs d WHERE EXISTS (
  SELECT 1 FROM policies p WHERE p.resource_type = 'snapshot' AND p.policy = 'reader'
  AND p.member = '{EXAMPLE_USER}' AND list_contains(d.snapshot_ids, p.resource_id))"""

CHECK_ACCESS_SQL = f"""
SELECT m.member, s.snapshot_id,
       EXISTS (SELECT 1 FROM policies p WHERE p.resource_type = 'snapshot' AND p.policy = 'reader'
               AND p.member = m.member AND p.resource_id = s.snapshot_id) AS allowed
FROM (SELECT DISTINCT member FROM policies) m, (SELECT DISTINCT snapshot_id FROM snapshots) s
"""

POLICY_MEMBERS_SQL = """
SELECT resource_type, resource_id, policy, list(DISTINCT member ORDER BY member) AS members,
       count(DISTINCT member)::BIGINT AS member_count
FROM policies GROUP BY resource_type, resource_id, policy
"""

APPLY_POLICY_CHANGES_SQL = """
WITH last AS (
  SELECT resource_type, resource_id, policy, member, action FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id, policy, member
                                 ORDER BY changed_at DESC, change_id DESC) AS rn FROM policy_changes) WHERE rn = 1)
SELECT DISTINCT p.resource_type, p.resource_id, p.policy, p.member FROM policies p
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.resource_type = p.resource_type AND l.resource_id = p.resource_id
                  AND l.policy = p.policy AND l.member = p.member)
UNION
SELECT resource_type, resource_id, policy, member FROM last WHERE action = 'add'
"""

READABLE_SNAPSHOT_DOCS_SQL = f"""
WITH r AS (SELECT DISTINCT resource_id AS snapshot_id FROM policies
           WHERE {_READERS} AND member = '{EXAMPLE_USER}')
SELECT r.snapshot_id, s.name,
       (SELECT count(*) FROM index_docs d WHERE list_contains(d.snapshot_ids, r.snapshot_id))::BIGINT AS doc_count
FROM r LEFT JOIN snapshots s ON s.snapshot_id = r.snapshot_id
"""

USER_VISIBLE_COUNTS_SQL = f"""
WITH g AS (SELECT DISTINCT member, resource_id FROM policies WHERE {_READERS}),
d AS (SELECT row_number() OVER () AS rid, snapshot_ids FROM index_docs)
SELECT m.member, (SELECT count(*) FROM d WHERE EXISTS (
          SELECT 1 FROM g WHERE g.member = m.member AND list_contains(d.snapshot_ids, g.resource_id)))::BIGINT
       AS visible_docs
FROM (SELECT DISTINCT member FROM g) m
"""

POLICY_AUDIT_TRAIL_SQL = """
WITH start AS (SELECT DISTINCT resource_type, resource_id, policy, member FROM policies),
steps AS (
  SELECT c.resource_type, c.resource_id, c.policy, c.member, c.change_id, c.changed_at, c.action,
         (row_number() OVER w)::INTEGER AS step, lag(c.action) OVER w AS prev,
         EXISTS (SELECT 1 FROM start s WHERE s.resource_type = c.resource_type AND s.resource_id = c.resource_id
                 AND s.policy = c.policy AND s.member = c.member) AS at_start
  FROM policy_changes c
  WINDOW w AS (PARTITION BY c.resource_type, c.resource_id, c.policy, c.member ORDER BY c.changed_at, c.change_id))
SELECT resource_type, resource_id, policy, member, step, change_id, changed_at, action,
       CASE WHEN prev IS NULL THEN at_start ELSE prev = 'add' END AS present_before,
       action = 'add' AS present_after,
       (CASE WHEN prev IS NULL THEN at_start ELSE prev = 'add' END) <> (action = 'add') AS effective
FROM steps
"""

DATASET_ACCESS_SQL = """
WITH held AS (SELECT member, resource_id AS dataset_id, list(DISTINCT policy ORDER BY policy) AS policies
              FROM policies WHERE resource_type = 'dataset' GROUP BY member, resource_id),
catalog AS (SELECT dataset_id, max(dataset) AS dataset, count(*)::BIGINT AS snapshots FROM snapshots GROUP BY dataset_id)
SELECT h.member, h.dataset_id, c.dataset, h.policies, coalesce(c.snapshots, 0)::BIGINT AS snapshots
FROM held h LEFT JOIN catalog c USING (dataset_id)
"""
