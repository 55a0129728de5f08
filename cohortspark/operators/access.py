"""Row-level access: who may read which snapshot, and which documents they see.

Only a ``reader`` policy on a snapshot grants search; discoverer, steward and
custodian policies, dataset policies and differently cased names grant nothing.
Access is a filter, not a security boundary: anyone who can read the files can
bypass it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READER = "reader"
POLICY_KEY = ["resource_type", "resource_id", "policy", "member"]
# Grants of one user are inlined as a literal array up to this many ids; a
# larger set is matched with a semi-join instead.
MAX_INLINE_GRANTS = 10_000


def reader_grants(policies: DataFrame) -> DataFrame:
    """Distinct (member, snapshot_id) pairs with an exact reader policy."""
    return (policies
            .where((F.col("resource_type") == "snapshot") & (F.col("policy") == READER))
            .select("member", F.col("resource_id").alias("snapshot_id"))
            .distinct())


def readable_snapshot_ids(policies: DataFrame, user: str) -> DataFrame:
    """Snapshot ids the user may read, once each."""
    return (reader_grants(policies.where(F.col("member") == user))
            .select("snapshot_id"))


def _inline_ids(ids: DataFrame, column: str = "snapshot_id") -> list[str] | None:
    """The ids as a sorted list when there are few enough, else None."""
    rows = ids.select(column).where(F.col(column).isNotNull()).limit(MAX_INLINE_GRANTS + 1).collect()
    if len(rows) > MAX_INLINE_GRANTS:
        return None
    return sorted(r[0] for r in rows)


def membership_signatures(docs: DataFrame, ids_col: str = "snapshot_ids") -> DataFrame:
    """Distinct membership lists with their snapshot ids exploded.

    Many documents share one membership list, so matching grants against the
    distinct lists shuffles far less than matching every document.
    """
    sig = F.array_sort(F.array_distinct(F.col(ids_col)))
    return (docs.select(sig.alias("_sig")).distinct()
            .select("_sig", F.explode("_sig").alias("snapshot_id")))


def access_filter(docs: DataFrame, readable: DataFrame,
                  ids_col: str = "snapshot_ids") -> DataFrame:
    """Documents listing at least one readable snapshot, each row once.

    Null or empty membership never matches, so a user without grants sees
    nothing. A small grant set becomes one ``arrays_overlap`` filter evaluated
    in the scan's codegen stage; a large one a semi-join on distinct
    membership lists.
    """
    ids = _inline_ids(readable)
    if ids is not None:
        if not ids:
            return docs.where(F.lit(False))
        grant = F.array(*[F.lit(i) for i in ids])
        return docs.where(F.coalesce(F.arrays_overlap(F.col(ids_col), grant), F.lit(False)))
    sigs = membership_signatures(docs, ids_col)
    visible = (sigs.join(readable.select("snapshot_id").distinct(), "snapshot_id", "left_semi")
               .select("_sig").distinct())
    keyed = docs.withColumn("_sig", F.array_sort(F.array_distinct(F.col(ids_col))))
    return keyed.join(visible, "_sig", "left_semi").drop("_sig")


def trim_membership(docs: DataFrame, readable: DataFrame, ids_col: str = "snapshot_ids",
                    key: str | None = None) -> DataFrame:
    """Keep only readable ids in each membership list, in stored order.

    A small grant set is applied as a literal filter on each list. A large
    one needs ``key``, a column unique per row (such as a hit's rank): list
    elements are exploded with their positions, semi-joined to the grants
    and gathered back per row.
    """
    ids = _inline_ids(readable)
    if ids is not None:
        grant = F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<string>")
        keep = lambda x: F.coalesce(F.array_contains(grant, x), F.lit(False))
        return docs.withColumn(ids_col, F.filter(F.col(ids_col), keep))
    if key is None:
        raise ValueError("trimming membership against a large grant set needs a row key")
    elements = (docs.select(key, F.posexplode(ids_col).alias("_pos", "snapshot_id"))
                .join(readable.select("snapshot_id").distinct(), "snapshot_id", "left_semi"))
    kept = (elements.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", "snapshot_id"))).alias("_k"))
            .select(key, F.transform("_k", lambda e: e["snapshot_id"]).alias("_trimmed")))
    empty = F.when(F.col(ids_col).isNull(), F.lit(None)).otherwise(F.array().cast("array<string>"))
    return (docs.join(kept, key, "left")
            .withColumn(ids_col, F.coalesce(F.col("_trimmed"), empty)).drop("_trimmed"))


def visible_counts(docs: DataFrame, policies: DataFrame,
                   ids_col: str = "snapshot_ids") -> DataFrame:
    """For every member with a reader grant, how many documents they see.

    Documents are first counted per distinct membership list. Each list then
    gathers the distinct readers of its snapshots, and the counts are summed per
    reader before the shuffle, so no row per reader and list is ever moved.
    """
    sig = F.array_sort(F.array_distinct(F.col(ids_col)))
    per_sig = docs.groupBy(sig.alias("_sig")).agg(F.count(F.lit(1)).alias("_docs"))
    exploded = per_sig.select(F.sha2(F.to_json("_sig").cast("binary"), 256).alias("_list"), "_docs", F.explode("_sig").alias("snapshot_id"))
    grants = reader_grants(policies)
    readers = grants.groupBy("snapshot_id").agg(F.array_sort(F.collect_set("member")).alias("_readers"))
    seen = (exploded.join(readers, "snapshot_id")
            .groupBy("_list", "_docs").agg(F.array_distinct(F.flatten(F.collect_set("_readers"))).alias("_readers"))
            .select("_docs", F.explode("_readers").alias("member"))
            .groupBy("member").agg(F.sum("_docs").alias("visible_docs")))
    members = grants.select("member").distinct()
    return (members.join(seen, "member", "left")
            .select("member", F.coalesce("visible_docs", F.lit(0)).cast("bigint").alias("visible_docs")))


def policy_members(policies: DataFrame) -> DataFrame:
    """Members of every policy on every resource, sorted, with their number."""
    return (policies.select(*POLICY_KEY).distinct()
            .groupBy("resource_type", "resource_id", "policy")
            .agg(F.array_sort(F.collect_list("member")).alias("members"),
                 F.count(F.lit(1)).alias("member_count")))


def check_access(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Yes or no for each (member, snapshot_id) request."""
    grants = reader_grants(policies).withColumn("_allowed", F.lit(True))
    return (requests.join(grants, ["member", "snapshot_id"], "left")
            .select("member", "snapshot_id",
                    F.coalesce("_allowed", F.lit(False)).alias("allowed")))


def all_pairs_requests(members: DataFrame, snapshots: DataFrame, block: int = 100_000) -> DataFrame:
    """Every (member, snapshot_id) pair.

    Snapshot ids are paired with members as a literal list exploded next to
    each member, so no join and no cross product is planned. A catalog
    larger than ``block`` is numbered in a distributed sort and handled one
    block of ids at a time, so the driver never holds more than ``block``.
    """
    ids = snapshots.select("snapshot_id").where(F.col("snapshot_id").isNotNull()).distinct()
    first = [r[0] for r in ids.limit(block + 1).collect()]
    if len(first) <= block:
        return _pair_with(members, sorted(first))
    from cohortspark.operators.ranking import global_position
    numbered = global_position(ids, [F.col("snapshot_id").asc()])
    total = numbered.count()
    parts = []
    for start in range(0, total, block):
        chunk = [r[0] for r in numbered.where(F.col("position").between(start + 1, start + block))
                 .select("snapshot_id").collect()]
        parts.append(_pair_with(members, chunk))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _pair_with(members: DataFrame, ids: list[str]) -> DataFrame:
    arr = F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<string>")
    return members.select("member", F.explode(arr).alias("snapshot_id"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of every policy tuple, by time and then change id."""
    order = F.struct(F.col("changed_at"), F.col("change_id"), F.col("action"))
    return (changes.groupBy(*POLICY_KEY).agg(F.max(order).alias("_last"))
            .select(*POLICY_KEY, F.col("_last.changed_at").alias("changed_at"),
                    F.col("_last.change_id").alias("change_id"),
                    F.col("_last.action").alias("action")))


def apply_changes(policies: DataFrame, latest: DataFrame) -> DataFrame:
    """Current members after the last change of each tuple.

    Since 'add' makes a tuple present and 'remove' absent whatever came
    before, only the last change per tuple decides; untouched tuples keep
    their starting state.
    """
    start = policies.select(*POLICY_KEY).distinct()
    untouched = start.join(latest.select(*POLICY_KEY), POLICY_KEY, "left_anti")
    added = latest.where(F.col("action") == "add").select(*POLICY_KEY)
    return untouched.unionByName(added)


def apply_policy_changes(policies: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_changes(policies, latest_changes(changes))


def snapshot_doc_counts(docs: DataFrame, snapshot_ids: DataFrame,
                        ids_col: str = "snapshot_ids") -> DataFrame:
    """Documents listing each given snapshot id (a row counts once per id)."""
    exploded = docs.select(F.explode(F.array_distinct(F.col(ids_col))).alias("snapshot_id"))
    wanted = snapshot_ids.select("snapshot_id").distinct()
    counts = (exploded.join(wanted, "snapshot_id", "left_semi")
              .groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("doc_count")))
    return (wanted.join(counts, "snapshot_id", "left")
            .select("snapshot_id", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count")))



def change_history(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Every change of every policy tuple in time order (ties by change id),
    with whether the tuple was present before and after it.

    The window runs per tuple over its own changes only; presence before the
    first change comes from the starting policies.
    """
    start = policies.select(*POLICY_KEY).distinct().withColumn("_present", F.lit(True))
    order = Window.partitionBy(*POLICY_KEY).orderBy("changed_at", "change_id")
    steps = (changes.join(start, POLICY_KEY, "left")
             .withColumn("step", F.row_number().over(order).cast("int"))
             .withColumn("_prev", F.lag("action").over(order)))
    before = F.when(F.col("_prev").isNull(), F.coalesce(F.col("_present"), F.lit(False))).otherwise(
        F.col("_prev") == "add")
    after = F.col("action") == "add"
    return steps.select(*POLICY_KEY, "step", "change_id", "changed_at", "action",
                        before.alias("present_before"), after.alias("present_after"),
                        (before != after).alias("effective"))


def dataset_access(policies: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per member and dataset: the sorted distinct policies held on it, the
    dataset's name and how many catalogued snapshots it has (0 for a dataset
    missing from the catalog)."""
    held = (policies.where(F.col("resource_type") == "dataset")
            .select("member", F.col("resource_id").alias("dataset_id"), "policy").distinct()
            .groupBy("member", "dataset_id").agg(F.array_sort(F.collect_list("policy")).alias("policies")))
    catalog = snapshots.groupBy("dataset_id").agg(F.max("dataset").alias("dataset"),
                                                  F.count(F.lit(1)).cast("bigint").alias("snapshots"))
    return (held.join(catalog, "dataset_id", "left")
            .select("member", "dataset_id", "dataset", "policies",
                    F.coalesce("snapshots", F.lit(0)).cast("bigint").alias("snapshots")))
