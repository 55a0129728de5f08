"""Run a job and its reference SQL on the same tables and compare rows."""

import math

import duckdb

from cohortspark.sources.tables import DATASET_TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in DATASET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def compare(df, con, sql):
    got = rows(tuple(r) for r in df.collect())
    want = rows(con.execute(sql).fetchall())
    return got, want
