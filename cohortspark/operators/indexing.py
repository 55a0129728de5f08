"""Document building and index maintenance.

An index is a table with one row per document. Two fields are reserved:
``root_id`` (the root key, also the document id) and ``snapshot_ids`` (the
snapshots holding the document). The other fields are typed by a mapping as
``keyword`` (exact text) or ``text`` (tokenized); fields outside the mapping
are ``unmapped``. Kinds travel with the table as column metadata.

Indexing a snapshot never loops over keys: the snapshot's root keys are
joined to the index once. Keys whose source rows disagree, or that the index
already holds more than once, are rejected and leave the index untouched.
"""


import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortspark.functions.dates import epoch_millis, stamp_text
from cohortspark.functions.json import whole_json
from cohortspark.sources.sinks import write_and_read

RESERVED = ("root_id", "snapshot_ids")

# Field kinds of the sample index.
SAMPLE_MAPPING = {
    "sample": "keyword",
    "family_id": "keyword",
    "Population": "keyword",
    "Super_Population": "keyword",
    "Phase1_E_Platform": "keyword",
    "Phase1_LC_Centers": "keyword",
    "EBV_Coverage": "keyword",
    "population_description": "text",
    "super_population_description": "text",
}

INDEX_COLUMNS = ("root_id", "snapshot_ids", "date_created", "sample", "family_id",
                 "Population", "Super_Population", "Phase1_E_Platform",
                 "Phase1_LC_Centers", "EBV_Coverage", "population_description",
                 "super_population_description")

REJECT_CONFLICT = "source rows differ"
REJECT_DUPLICATE = "several documents hold the key"


def kind_of(field: str, mapping: dict[str, str]) -> str:
    if field in RESERVED:
        return "reserved"
    return mapping.get(field, "unmapped")


def apply_mapping(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Type mapped fields (keywords and texts become strings unless they are
    lists) and record every field's kind in the column metadata."""
    cols = []
    for f in df.schema.fields:
        kind = kind_of(f.name, mapping)
        c = F.col(f"`{f.name}`")
        if kind in ("keyword", "text") and not f.dataType.typeName() == "array":
            c = c.cast("string")
        cols.append(c.alias(f.name, metadata={**(f.metadata or {}), "kind": kind}))
    return df.select(*cols)


def add_mapped_fields(index: DataFrame, fields: dict[str, str]) -> DataFrame:
    """A later mapping: add new keyword or text fields, null in existing
    documents, with their kinds recorded; existing fields keep theirs."""
    new = {name: kind for name, kind in fields.items() if name not in index.columns}
    out = index
    for name, kind in new.items():
        out = out.withColumn(name, F.lit(None).cast("string").alias(name, metadata={"kind": kind}))
    return out


def fill_new_fields(index: DataFrame, source: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """Add new fields and fill them from the source row that each document's root key names.

    A key whose source rows differ in any column, or that has none, leaves the
    new fields null. Fields that the index already has keep kind and values.
    """
    new = [name for name in fields if name not in index.columns]
    if not new:
        return index
    variants, rows = key_variants(source, key)
    certain = (rows.join(variants.where("_variants = 1"), key, "left_semi")
               .select(F.col(key).alias("_key"), F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in new]).alias("_values")))
    filled = add_mapped_fields(index, fields).join(certain, F.col("root_id") == F.col("_key"), "left")
    return filled.select(*index.columns, *[F.col(f"_values.`{c}`").alias(c, metadata={"kind": fields[c]}) for c in new])


def describe_fields(index: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Each field with its kind and the number of documents holding a value.

    One aggregate counts all columns in a single scan; an empty list counts
    as a value.
    """
    fields = index.schema.fields
    counts = index.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    kinds = [(f.metadata or {}).get("kind") or kind_of(f.name, mapping) for f in fields]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.lit(k).alias("kind"),
                 F.col(f"c{i}").cast("bigint").alias("non_null_count"))
        for i, (f, k) in enumerate(zip(fields, kinds))]))
    return counts.select(stacked.alias("r")).select("r.*")


def keyword_text(col: Column) -> Column:
    """A number as keyword text: '6' for 6.0, '11.04' for 11.04."""
    return F.regexp_replace(col.cast("string"), r"\.0$", "")


def sample_documents(root_rows: DataFrame, as_of: datetime | str) -> DataFrame:
    """The sample builder: one document body per root row of ``sample_info``."""
    return root_rows.select(
        F.col("Sample").alias("root_id"),
        F.lit(stamp_text(as_of)).alias("date_created"),
        F.col("Sample").alias("sample"),
        F.col("Family_ID").alias("family_id"),
        "Population", "Super_Population", "Phase1_E_Platform", "Phase1_LC_Centers",
        keyword_text(F.col("EBV_Coverage")).alias("EBV_Coverage"),
        F.col("Population_Description").alias("population_description"),
        F.col("Super_Population_Description").alias("super_population_description"))


def default_documents(keys: DataFrame, as_of: datetime | str) -> DataFrame:
    """Bodies when no builder is given: only the creation time in epoch ms."""
    return keys.select("root_id", F.lit(epoch_millis(as_of)).cast("bigint").alias("date_created"))


def key_variants(root_rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Per key the number of distinct source rows, and the rows themselves.

    Exact repeats collapse in the map-side part of the distinct, so a key
    repeated across a third of the table still moves little data.
    """
    distinct_rows = root_rows.where(F.col(key).isNotNull()).distinct()
    variants = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
    return variants, distinct_rows


def document_counts(index: DataFrame) -> DataFrame:
    return index.groupBy("root_id").agg(F.count(F.lit(1)).alias("_docs"))


def key_decisions(root_rows: DataFrame, key: str, index: DataFrame,
                  pin: bool = True) -> tuple[DataFrame, DataFrame]:
    """Classify the root keys: rejected with a reason, or good.

    Returns ``(decisions, distinct_rows)``. ``decisions`` has one row per key
    with ``root_id``, ``reason`` (null when good) and ``_has_doc``. With
    ``pin`` the decisions are written to the shared folder once. All later
    steps read that table, and Spark picks their joins by its size in bytes.
    Only documents of these keys are counted, not the whole index.
    """
    variants, distinct_rows = key_variants(root_rows, key)
    keys = variants.select(F.col(key).alias("root_id"), "_variants")
    touched = index.select("root_id").join(keys.select("root_id"), "root_id", "left_semi")
    with_docs = keys.join(document_counts(touched), "root_id", "left")
    docs = F.coalesce(F.col("_docs"), F.lit(0))
    reason = (F.when(F.col("_variants") > 1, F.lit(REJECT_CONFLICT))
              .when(docs > 1, F.lit(REJECT_DUPLICATE)))
    decisions = with_docs.select("root_id", reason.alias("reason"), (docs == 1).alias("_has_doc"))
    if pin:
        decisions = write_and_read(decisions, "key_decisions")
    return decisions, distinct_rows


def append_missing(old: Column, new_ids: Column) -> Column:
    """``old`` (null as empty) followed by the ids of ``new_ids`` it lacks.

    The stored order and any repeats of the old list are kept.
    """
    base = F.coalesce(old, F.array().cast("array<string>"))
    return F.concat(base, F.filter(new_ids, lambda x: ~F.coalesce(F.array_contains(base, x), F.lit(False))))


@dataclass
class IndexResult:
    index: DataFrame
    rejected: DataFrame


def _conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """Columns of ``like`` in its order; absent ones null."""
    types = {f.name: f.dataType for f in like.schema.fields}
    cols = []
    for name in like.columns:
        if name in df.columns:
            cols.append(F.col(f"`{name}`").cast(types[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*cols)


Builder = Callable[[DataFrame], DataFrame]


def index_snapshot(index: DataFrame, root_rows: DataFrame, key: str, snapshot_id: str,
                   builder: Builder, keep_existing: bool = True, pin: bool = True) -> IndexResult:
    """Index one snapshot's root rows into ``index``.

    ``keep_existing=True``: a key with one document keeps its body and gains
    the snapshot; other good keys get a new document. ``False``: every good
    key gets a freshly built document whose membership is this snapshot
    alone. Documents of other keys and of rejected keys are unchanged.
    """
    decisions, distinct_rows = key_decisions(root_rows, key, index, pin)
    rejected = decisions.where(F.col("reason").isNotNull()).select("root_id", "reason")
    good = decisions.where(F.col("reason").isNull())
    sid = F.array(F.lit(snapshot_id))
    if keep_existing:
        hits = good.where("_has_doc").select("root_id", F.lit(True).alias("_hit"))
        tagged = index.join(hits, "root_id", "left")
        ids = F.when(F.col("_hit"), append_missing(F.col("snapshot_ids"), sid)).otherwise(F.col("snapshot_ids"))
        kept = tagged.withColumn("snapshot_ids", ids).drop("_hit")
        build_keys = good.where(~F.col("_has_doc")).select("root_id")
    else:
        kept = index.join(good.select("root_id"), "root_id", "left_anti")
        build_keys = good.select("root_id")
    rows = distinct_rows.join(build_keys.withColumnRenamed("root_id", key), key, "left_semi")
    built = builder(rows).withColumn("snapshot_ids", sid)
    new_index = _conform(kept, index).unionByName(_conform(built, index))
    return IndexResult(new_index, rejected)


def index_many_snapshots(index: DataFrame, root_rows: DataFrame, key: str,
                         builder: Builder, pin: bool = True) -> IndexResult:
    """Index several snapshots in order, keeping existing documents.

    ``root_rows`` are the source rows with ``snapshot_id`` and ``_order``
    (any sortable value giving the indexing order). The result equals
    indexing one snapshot after another with ``keep_existing=True``: each
    key's snapshots are gathered in order, an existing document appends the
    ones it lacks, and a new document is built once with the whole list.
    The work is a fixed number of joins whatever the number of snapshots.
    """
    source = root_rows.drop("snapshot_id", "_order")
    decisions, distinct_rows = key_decisions(source, key, index, pin)
    rejected = decisions.where(F.col("reason").isNotNull()).select("root_id", "reason")
    order = (root_rows.where(F.col(key).isNotNull())
             .select(F.col(key).alias("root_id"), "_order", "snapshot_id").distinct()
             .groupBy("root_id")
             .agg(F.array_sort(F.collect_list(F.struct("_order", "snapshot_id"))).alias("_o"))
             .select("root_id", F.transform("_o", lambda s: s["snapshot_id"]).alias("_ids")))
    good = decisions.where(F.col("reason").isNull()).join(order, "root_id")
    if pin:
        # Existing and new documents both read the ordered lists; gather
        # them once.
        good = write_and_read(good, "key_snapshots")
    hits = good.where("_has_doc").select("root_id", "_ids")
    tagged = index.join(hits, "root_id", "left")
    ids = F.when(F.col("_ids").isNotNull(), append_missing(F.col("snapshot_ids"), F.col("_ids"))).otherwise(
        F.col("snapshot_ids"))
    kept = tagged.withColumn("snapshot_ids", ids).drop("_ids")
    fresh = good.where(~F.col("_has_doc")).select(F.col("root_id").alias(key), "_ids")
    built = builder(distinct_rows.join(fresh.select(key), key, "left_semi")).join(
        fresh.select(F.col(key).alias("root_id"), F.col("_ids").alias("snapshot_ids")), "root_id")
    return IndexResult(_conform(kept, index).unionByName(_conform(built, index)), rejected)


def high_water_marks(index: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot: documents listing it and the greatest root key, or ''."""
    exploded = index.select("root_id", F.explode(F.array_distinct("snapshot_ids")).alias("snapshot_id"))
    per = exploded.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("doc_count"),
                                              F.max("root_id").alias("high_water_mark"))
    return (snapshots.select("snapshot_id").join(per, "snapshot_id", "left")
            .select("snapshot_id", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"),
                    F.coalesce("high_water_mark", F.lit("")).alias("high_water_mark")))


def high_water_mark(index: DataFrame, snapshot_id: str) -> str | None:
    """Greatest root key among documents listing the snapshot (one value)."""
    row = (index.where(F.coalesce(F.array_contains("snapshot_ids", F.lit(snapshot_id)), F.lit(False)))
           .agg(F.max("root_id")).first())
    return row[0] if row else None


def delete_documents(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every document whose root key is among ``keys.root_id``."""
    return index.join(keys.where(F.col("root_id").isNotNull()).select("root_id").distinct(),
                      "root_id", "left_anti")


def duplicate_documents(index: DataFrame) -> DataFrame:
    """Root keys held by more than one document, with how many."""
    return (document_counts(index).where(F.col("_docs") > 1)
            .select("root_id", F.col("_docs").cast("bigint").alias("doc_count")))


def lookup_existing(keys: DataFrame, index: DataFrame) -> DataFrame:
    """For each key, how many documents already hold it."""
    return (keys.join(document_counts(index), "root_id", "left")
            .select(F.col("root_id").alias("root_key"),
                    F.coalesce("_docs", F.lit(0)).cast("bigint").alias("doc_count")))


def put_documents(index: DataFrame, writes: DataFrame, seq: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Apply create-or-replace writes by id; the last write of an id wins.

    Returns the new index and a report with, per written id, ``result``
    ('created' when the id was absent and written once, else 'updated') and
    ``version`` (stored documents before plus writes).
    """
    order = F.struct(F.col(seq), *[F.col(f"`{c}`") for c in writes.columns if c != seq])
    last = (writes.groupBy("root_id")
            .agg(F.max(order).alias("_w"), F.count(F.lit(1)).alias("_writes")))
    body_cols = [c for c in writes.columns if c != seq]
    latest = last.select(*[F.col(f"_w.`{c}`").alias(c) for c in body_cols])
    before = document_counts(index)
    report = (last.select("root_id", "_writes").join(before, "root_id", "left")
              .select("root_id",
                      F.when(F.col("_docs").isNull() & (F.col("_writes") == 1), F.lit("created"))
                      .otherwise(F.lit("updated")).alias("result"),
                      (F.coalesce("_docs", F.lit(0)) + F.col("_writes")).cast("bigint").alias("version")))
    kept = index.join(last.select("root_id"), "root_id", "left_anti")
    return _conform(kept, index).unionByName(_conform(latest, index)), report


def stale_documents(index: DataFrame, sample_info: DataFrame) -> DataFrame:
    """Status of each document against its current sample rows.

    'missing' without rows, 'ambiguous' when the rows differ, 'stale' when
    family, population or super-population disagree (nulls equal only
    nulls), else 'current'.
    """
    variants, distinct_rows = key_variants(sample_info, "Sample")
    single = (distinct_rows.join(variants.where(F.col("_variants") == 1), "Sample", "left_semi")
              .select(F.col("Sample").alias("root_id"), F.col("Family_ID").alias("_fam"),
                      F.col("Population").alias("_pop"), F.col("Super_Population").alias("_sp")))
    info = variants.select(F.col("Sample").alias("root_id"), "_variants").join(single, "root_id", "left")
    joined = index.select("root_id", "family_id", "Population", "Super_Population").join(info, "root_id", "left")
    agree = (F.col("family_id").eqNullSafe(F.col("_fam")) & F.col("Population").eqNullSafe(F.col("_pop"))
             & F.col("Super_Population").eqNullSafe(F.col("_sp")))
    status = (F.when(F.col("_variants").isNull(), F.lit("missing"))
              .when(F.col("_variants") > 1, F.lit("ambiguous"))
              .when(agree, F.lit("current")).otherwise(F.lit("stale")))
    return joined.select("root_id", status.alias("status"))


def index_health(index: DataFrame, sample_info: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Documents affected by each known index defect, one row per check.

    Checks: root keys held by several documents; sample rows missing,
    ambiguous, or disagreeing with the body (stale); empty membership;
    membership naming a snapshot missing from the catalog; creation stamps in
    neither known encoding. Every check is a column of one row per document
    and all are summed in a single aggregate. Unknown snapshot ids are found
    per distinct membership list, not per document.
    """
    from cohortspark.functions.dates import normalize_created

    variants, distinct_rows = key_variants(sample_info, "Sample")
    single = (distinct_rows.join(variants.where(F.col("_variants") == 1), "Sample", "left_semi")
              .select(F.col("Sample").alias("root_id"), F.col("Family_ID").alias("_fam"),
                      F.col("Population").alias("_pop"), F.col("Super_Population").alias("_sp")))
    info = variants.select(F.col("Sample").alias("root_id"), "_variants").join(single, "root_id", "left")
    sig = F.array_sort(F.array_distinct(F.col("snapshot_ids")))
    unknown = (index.select(sig.alias("_sig")).distinct()
               .select("_sig", F.explode("_sig").alias("snapshot_id"))
               .join(snapshots.select("snapshot_id").distinct(), "snapshot_id", "left_anti")
               .select("_sig").distinct().withColumn("_unknown", F.lit(True)))
    rows = (index.withColumn("_sig", sig).join(unknown, "_sig", "left")
            .join(document_counts(index), "root_id").join(info, "root_id", "left"))
    agree = (F.col("family_id").eqNullSafe(F.col("_fam")) & F.col("Population").eqNullSafe(F.col("_pop"))
             & F.col("Super_Population").eqNullSafe(F.col("_sp")))
    checks = {
        "repeated_root_id": F.col("_docs") > 1,
        "missing_sample": F.col("_variants").isNull(),
        "ambiguous_sample": F.col("_variants") > 1,
        "stale_body": (F.col("_variants") == 1) & ~agree,
        "empty_membership": F.col("snapshot_ids").isNull() | (F.size(F.array_compact("snapshot_ids")) == 0),
        "unknown_snapshot": F.coalesce(F.col("_unknown"), F.lit(False)),
        "unreadable_date_created": F.col("date_created").isNotNull() & normalize_created(F.col("date_created")).isNull(),
    }
    counted = rows.agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(n) for n, c in checks.items()])
    return counted.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("documents"))
                                              for n in checks])).alias("c")).select("c.*")


def refresh_documents(index: DataFrame, sample_info: DataFrame, builder: Builder) -> DataFrame:
    """Rebuild the body of every stale document from its current sample row.

    A document is stale when its key has exactly one distinct sample row and
    that row disagrees on family, population or super-population. Rebuilt
    documents keep their root key and membership; all other documents,
    including missing and ambiguous ones, are unchanged.
    """
    status = stale_documents(index, sample_info)
    variants, distinct_rows = key_variants(sample_info, "Sample")
    single = distinct_rows.join(variants.where(F.col("_variants") == 1), "Sample", "left_semi")
    stale_keys = status.where(F.col("status") == "stale").select("root_id").distinct()
    fresh = builder(single.join(stale_keys.withColumnRenamed("root_id", "Sample"), "Sample", "left_semi"))
    body = [c for c in index.columns if c not in ("root_id", "snapshot_ids")]
    flagged = index.join(stale_keys.withColumn("_stale", F.lit(True)), "root_id", "left")
    # A key may hold a stale and a current document; only rows whose own
    # body disagrees with the fresh one are rebuilt.
    current = flagged.join(fresh.select("root_id", *[F.col(c).alias(f"_new_{c}") for c in body if c in fresh.columns]),
                           "root_id", "left")
    is_stale = F.coalesce(F.col("_stale"), F.lit(False)) & _row_disagrees(body)
    cols = [F.col("root_id"), F.col("snapshot_ids")]
    for c in body:
        new = F.col(f"_new_{c}") if c in fresh.columns else F.col(f"`{c}`")
        cols.append(F.when(is_stale, new).otherwise(F.col(f"`{c}`")).alias(c))
    return current.select(*cols)


def _row_disagrees(body: list[str]) -> Column:
    """True when this row's own keyword body differs from the fresh one."""
    checks = [~F.col(f"`{a}`").eqNullSafe(F.col(f"_new_{a}"))
              for a in ("family_id", "Population", "Super_Population") if a in body]
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def run_builder(context: DataFrame, fn: Callable[[str, str, str, str], str],
                schema: StructType | str | None = None) -> DataFrame:
    """Run user code once per root key and parse its JSON output.

    ``context`` has ``root_id``, ``snapshot_id``, ``snapshot_name`` and
    ``project``. ``fn`` is called with those four strings and returns a JSON
    object as text; its lines are joined. Calls run in Arrow batches on the
    executors. Empty or invalid output is an error, raised before anything is
    written. Without ``schema`` the fields are inferred from the output.
    """
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(StringType())
    def call(rid: pd.Series, sid: pd.Series, name: pd.Series, project: pd.Series) -> pd.Series:
        out = [fn(a, b, c, d) for a, b, c, d in zip(rid, sid, name, project)]
        return pd.Series(["".join(o) if isinstance(o, list) else o for o in out])

    # Written once, so that the output that is checked is the output returned.
    raw = write_and_read(context.select("root_id", call("root_id", "snapshot_id", "snapshot_name", "project").alias("_json")),
                         "builder_output")
    parsed = raw.withColumn("_v", whole_json(F.col("_json")))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    bad = parsed.where(~is_object).select("root_id", "_json").limit(5).collect()
    if bad:
        raise ValueError(f"builder output is empty or not a JSON object for {[r.root_id for r in bad]}")
    if schema is None:
        ddl = parsed.agg(F.schema_of_variant_agg("_v")).first()[0]
        schema = _object_ddl(ddl)
    return parsed.select("root_id", F.from_json("_json", schema).alias("_doc")).select("root_id", "_doc.*")


def _object_ddl(variant_schema: str) -> str:
    """'OBJECT<a: STRING, b: BIGINT>' -> 'a STRING, b BIGINT'."""
    inner = variant_schema[len("OBJECT<"):-1]
    return inner.replace(": ", " ")


def echo_builder(as_of: datetime | str) -> Callable[[str, str, str, str], str]:
    """Builder that echoes its context, with a creation stamp."""
    stamp = stamp_text(as_of)

    def build(root_id: str, snapshot_id: str, snapshot_name: str, project: str) -> str:
        return json.dumps({"date_created": stamp, "root_row_id": root_id, "snapshot_id": snapshot_id,
                           "snapshot_name": snapshot_name, "snapshot_data_project": project})
    return build
