"""Shared pieces of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators.snapshots import requested_roots, select_roots
from cohortspark.sources.tables import read_table

# The point in time stamped on documents built by the example jobs.
AS_OF = "2023-01-01T00:00:00+00:00"
# The example user of the access-controlled reports.
EXAMPLE_USER = "user0007@example.org"


def snapshot_id(snapshots: DataFrame, name: str) -> str:
    """Resolve a snapshot name to its id; the name must be unique."""
    rows = snapshots.where(F.col("name") == name).select("snapshot_id").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one snapshot named {name!r}, found {len(rows)}")
    return rows[0][0]


def snapshot_root_rows(spark: SparkSession, data_dir: str, sid: str) -> DataFrame:
    """``sample_info`` rows selected by one snapshot's root values."""
    roots = requested_roots(read_table(spark, data_dir, "snapshot_roots").where(F.col("snapshot_id") == sid))
    return select_roots(read_table(spark, data_dir, "sample_info"), "Sample", roots).drop("snapshot_id")


def snapshot_keys(spark: SparkSession, data_dir: str, sid: str) -> DataFrame:
    """Distinct non-null root keys of one snapshot as ``root_id``."""
    return snapshot_root_rows(spark, data_dir, sid).select(F.col("Sample").alias("root_id")).distinct()


def tokens_sql(field: str) -> str:
    """DuckDB expression for the token list of a text field."""
    return (f"list_transform(regexp_extract_all(coalesce({field}, ''), '[\\p{{L}}\\p{{N}}]+'), "
            f"lambda t: lower(t))")


def bm25_sql(docs_sql: str, field: str, terms: list[str], operator: str = "or",
             keep_all: bool = False) -> str:
    """DuckDB query scoring ``docs_sql`` rows with BM25 on ``field``.

    Yields every column of the documents plus ``rid``, ``score`` and ``hits``
    (distinct query tokens present), for matching rows only, or for all rows
    (score 0 when nothing matches) with ``keep_all``.
    """
    values = ", ".join(f"('{t}')" for t in terms)
    need = "hits >= 1" if operator == "or" else f"hits = {len(terms)}"
    return f"""
    WITH d AS (SELECT *, row_number() OVER () AS rid FROM ({docs_sql})),
    tok AS (SELECT *, {tokens_sql(field)} AS toks FROM d),
    corpus AS (SELECT * FROM tok WHERE len(toks) > 0),
    stats AS (SELECT count(*)::DOUBLE AS n, avg(len(toks)) AS avgdl FROM corpus),
    q(term) AS (VALUES {values}),
    dfs AS (SELECT term, (SELECT count(*) FROM corpus c WHERE list_contains(c.toks, term))::DOUBLE AS df FROM q),
    tfs AS (SELECT c.rid, dfs.term, dfs.df, len(list_filter(c.toks, lambda x: x = dfs.term))::DOUBLE AS tf,
                   len(c.toks)::DOUBLE AS dl
            FROM corpus c, dfs),
    scored AS (SELECT rid,
                      sum(CASE WHEN tf > 0 THEN ln(1 + (s.n - df + 0.5) / (df + 0.5)) * tf * 2.2
                               / (tf + 1.2 * (0.25 + 0.75 * dl / s.avgdl)) ELSE 0 END) AS score,
                      count(*) FILTER (WHERE tf > 0) AS hits
               FROM tfs, stats s GROUP BY rid)
    SELECT tok.*, coalesce(scored.score, 0) AS score, coalesce(scored.hits, 0) AS hits
    FROM tok LEFT JOIN scored USING (rid) WHERE {"true" if keep_all else need}
    """


def visible_docs_sql(user: str) -> str:
    """DuckDB: index_docs rows listing a snapshot the user reads, each once."""
    return f"""SELECT * FROM index_docs d WHERE EXISTS (
        SELECT 1 FROM policies p WHERE p.resource_type = 'snapshot' AND p.policy = 'reader'
        AND p.member = '{user}' AND list_contains(d.snapshot_ids, p.resource_id))"""
