"""Secret scans over every version of a text, kept in an incremental ledger.

A text version is a *blob*, named by the SHA-256 of its bytes. The ledger holds
what each (blob, rule, rule version) scan found, also when it found nothing, so
a later run scans only pairs it has not seen. Findings are joined back to every
path that ever held the blob. Only built-in SQL functions touch the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.sources.sinks import write_and_read


@dataclass(frozen=True)
class Rule:
    """A named pattern; ``secret_group`` must hold ``least`` characters or more."""

    name: str
    version: int
    pattern: str
    secret_group: int = 0
    least: int = 1


# Rules in the order in which findings at one position are listed.
RULES = (
    Rule("assign", 1, r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("key_block", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (code points, end exclusive) of the rule's matches.

    Splitting at the matches gives the stretches between them, so a match
    starts after all earlier stretches and matches.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    secrets = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.secret_group)), F.length)
    rows = F.arrays_zip(F.slice(gaps, 1, F.size(sizes)).alias("gap"), sizes.alias("size"), secrets.alias("secret"))
    empty = F.array().cast("array<struct<start:int,end:int,secret:int>>")
    found = F.aggregate(
        rows, F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda state, row: F.struct(
            (state["at"] + row["gap"] + row["size"]).alias("at"),
            F.concat(state["spans"], F.array(F.struct(
                (state["at"] + row["gap"]).alias("start"), (state["at"] + row["gap"] + row["size"]).alias("end"),
                row["secret"].alias("secret")))).alias("spans")),
        lambda state: F.filter(state["spans"], lambda span: span["secret"] >= rule.least))
    # Most texts match nothing: one search settles them.
    return F.when(text.rlike(rule.pattern), F.transform(found, lambda x: F.struct(x["start"], x["end"]))).otherwise(
        F.array().cast("array<struct<start:int,end:int>>"))


def scan_new_blobs(versions: DataFrame, text_col: str = "text", ledger: DataFrame | None = None,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger after scanning the blobs of ``versions`` that it lacks.

    Ledger columns: ``blob``, ``rule``, ``rule_version``, ``spans``. Copies of
    a text are scanned once. A null text counts as empty. Each rule reads only
    the blobs that it has not seen in its present version. The result is a new
    table in the shared folder and includes the old ledger.
    """
    blobs = versions.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    blobs = blobs.select(F.sha2(F.encode("text", "UTF-8"), 256).alias("blob"), "text")
    wanted = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("rule_version")) for r in rules])
    if ledger is not None:
        seen = (ledger.groupBy("blob").agg(F.collect_set(F.struct("rule", "rule_version")).alias("seen")))
        blobs = (blobs.join(seen, "blob", "left")
                 .withColumn("todo", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<struct<rule:string,rule_version:int>>"))))
                 .where(F.size("todo") > 0).drop("seen"))
    else:
        blobs = blobs.withColumn("todo", wanted)
    once = blobs.groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
    scans = F.array(*[
        F.when(F.array_contains("todo", F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("rule_version"))),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("rule_version"), _spans(F.col("text"), r).alias("spans")))
        for r in rules])
    new = once.select("blob", F.explode(F.filter(scans, lambda x: x.isNotNull())).alias("scan")).select("blob", "scan.*")
    return write_and_read(new if ledger is None else ledger.select("blob", "rule", "rule_version", "spans").union(new), "secret_ledger")


def findings(versions: DataFrame, ledger: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every version with ``blob`` and ``secrets``, sorted by start, then rule order.

    ``secrets`` is an array of ``start, place, rule, end``, where ``place`` is
    the rule's position in ``rules``; empty if nothing was found. All other
    columns but the text pass through as the struct ``row``.
    """
    places = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(f"{r.name}:{r.version}"), F.lit(k))])
    hits = (ledger.where(F.size("spans") > 0)
            .withColumn("place", places[F.concat_ws(":", "rule", "rule_version")]).where("place is not null")
            .select("blob", "place", "rule", F.explode("spans").alias("span")).groupBy("blob")
            .agg(F.sort_array(F.collect_set(F.struct(F.col("span.start"), "place", "rule", F.col("span.end")))).alias("secrets")))
    text = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    rows = versions.select(F.struct(*[c for c in versions.columns if c != text_col]).alias("row"), F.sha2(text, 256).alias("blob"))
    return rows.join(hits, "blob", "left").select(
        "row", "blob", F.coalesce("secrets", F.array().cast(hits.schema["secrets"].dataType)).alias("secrets"))
