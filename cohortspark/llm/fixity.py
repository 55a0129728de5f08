"""Archive records and Merkle audits of their replicas.

Every record of an archive file is hashed, then ordered ranges of offsets, then
ranges of ranges, up to one root per file. Replicas with equal roots are equal.
Where roots differ, only children of differing branches are compared, level by
level, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.sources.sinks import write_and_read

RANGE_BYTES = 1 << 16
FAN_OUT = 16


def warc_record(uri: Column, payload: Column, kind: str = "resource", media_type: str = "text/html") -> Column:
    """A WARC 1.1 record as bytes; null parts count as empty.

    The record id is derived from uri and payload, so equal input gives equal
    bytes. The capture date is fixed, as the input has none.
    """
    uri, body = F.coalesce(uri, F.lit("")), F.encode(F.coalesce(payload, F.lit("")), "UTF-8")
    name = F.sha1(F.concat(F.encode(uri, "UTF-8"), body))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    head = F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:"), F.concat_ws("-", *parts),
                    F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "), F.regexp_replace(uri, r"[\r\n]", ""),
                    F.lit(f"\r\nContent-Type: {media_type}\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def record_table(records: DataFrame, archive: Column, order: Column, record: Column, keep: list[str]) -> DataFrame:
    """Hash records and lay them out in their archive files.

    Returns ``archive``, ``offset``, ``length``, ``hash`` and the ``keep``
    columns. Only hashes and lengths are shuffled; the caller sizes archives.
    """
    rows = records.select(archive.alias("archive"), order.alias("_order"), F.octet_length(record).cast("long").alias("length"),
                          F.sha2(record, 256).alias("hash"), *keep)
    before = Window.partitionBy("archive").orderBy("_order", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_order")


def build_tree(records: DataFrame, levels: int) -> DataFrame:
    """Hashes of offset ranges: ``archive``, ``level`` (1: smallest), ``place``, ``hash``.

    A range's hash covers the ordered (offset, length, hash) of its records; a
    higher one covers up to ``FAN_OUT`` ranges below it. Repeated rows count
    once. Rows without an archive or offset cannot be placed and are ignored.
    """
    rows = records.where("archive is not null and offset is not null").select(
        "archive", F.floor(F.col("offset") / RANGE_BYTES).alias("place"), F.col("offset").alias("_at"),
        F.concat_ws(":", "offset", "length", "hash").alias("_leaf"))
    out = None
    for level in range(1, levels + 1):
        nodes = write_and_read(
            rows.groupBy("archive", "place").agg(F.sort_array(F.collect_set(F.struct("_at", "_leaf"))).alias("_rows"))
            .select("archive", F.lit(level).alias("level"), "place", F.sha2(F.array_join(F.col("_rows._leaf"), ",").cast("binary"), 256).alias("hash")),
            "fixity_ranges")
        out = nodes if out is None else out.union(nodes)
        rows = nodes.select("archive", F.floor(F.col("place") / FAN_OUT).alias("place"), F.col("place").alias("_at"),
                            F.concat_ws(":", "place", "hash").alias("_leaf"))
    return out


def levels_for(records: DataFrame) -> int:
    """Levels that bring the largest archive down to one root."""
    last, levels = records.agg(F.max("offset")).first()[0] or 0, 1
    while last // (RANGE_BYTES * FAN_OUT ** (levels - 1)):
        levels += 1
    return levels


def audit_replica(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``archive, offset, length, hash`` tables that differ between replicas.

    Returns ``archive``, ``offset``, ``status`` (``altered``, ``missing`` from
    the replica, or ``extra`` in it) and both hashes. Equal replicas, also two
    empty ones, give no row. Hashes are compared null-safe.
    """
    levels = max(levels_for(primary), levels_for(replica))
    left, right = build_tree(primary, levels), build_tree(replica, levels)
    suspects = None
    for level in range(levels, 0, -1):
        a = left.where(F.col("level") == level).select("archive", "place", F.col("hash").alias("a"))
        b = right.where(F.col("level") == level).select("archive", "place", F.col("hash").alias("b"))
        if suspects is not None:
            above = suspects.select("archive", F.explode(F.sequence(F.col("place") * FAN_OUT, F.col("place") * FAN_OUT + FAN_OUT - 1)).alias("place"))
            a, b = a.join(above, ["archive", "place"], "left_semi"), b.join(above, ["archive", "place"], "left_semi")
        suspects = a.join(b, ["archive", "place"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("archive", "place")
        suspects = write_and_read(suspects, "fixity_suspects")
    of = lambda rows, name: (rows.withColumn("place", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["archive", "place"], "left_semi")
                             .select("archive", "offset", F.struct("length", "hash").alias(name)).distinct())
    both = of(primary, "a").join(of(replica, "b"), ["archive", "offset"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("altered")
    return both.select("archive", "offset", status.alias("status"), F.col("a.hash").alias("primary_hash"), F.col("b.hash").alias("replica_hash"))
