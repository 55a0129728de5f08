"""An index stored in buckets, so that a change rewrites only what it touches.

A document lies in the bucket that its root key hashes to. Every version of the
index is a small list: for each bucket, the folder that holds its current
documents. A change reads the buckets of its keys, writes these anew and
publishes a list that differs in them alone. A version counts once its list is
complete, so a change that fails half-way leaves the index as it was, and
repeating it is harmless. Folders of older versions stay; reading an older list
gives the index of that time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.streaming.batches import batch_path, committed_batches, is_committed

BUCKET = "_bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _publish(index: DataFrame, root: str, version: int, buckets: int, unchanged: DataFrame | None) -> None:
    """Write documents by bucket, then the list that makes them current."""
    spark, folder = index.sparkSession, batch_path(f"{root}/documents", version)
    placed = index.withColumn(BUCKET, bucket_of(F.col("root_id"), buckets))
    (placed.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, "root_id").write.mode("overwrite").partitionBy(BUCKET).parquet(folder))
    listed = spark.read.schema(placed.schema).parquet(folder).select(BUCKET).distinct().select(F.col(BUCKET).alias("bucket"), F.concat(F.lit(f"{folder}/{BUCKET}="), F.col(BUCKET)).alias("path"))
    if unchanged is not None:
        listed = listed.union(unchanged)
    listed.coalesce(1).write.mode("overwrite").parquet(batch_path(f"{root}/lists", version))


def create(index: DataFrame, root: str, buckets: int = 256) -> None:
    """Store an index under ``root`` as version 0; does nothing if that exists.

    Choose ``buckets`` so that one holds what a task can rewrite, 100 MB or so.
    """
    if is_committed(index.sparkSession, batch_path(f"{root}/lists", 0)):
        return
    index.limit(0).write.mode("overwrite").parquet(f"{root}/columns")
    index.sparkSession.createDataFrame([(buckets,)], "buckets int").write.mode("overwrite").parquet(f"{root}/buckets")
    _publish(index, root, 0, buckets, None)


def _current_list(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    versions = [v for v in committed_batches(spark, f"{root}/lists") if before is None or v < before]
    if not versions:
        raise ValueError(f"no index at {root}" + ("" if before is None else f" before version {before}"))
    return spark.read.schema("bucket int, path string").parquet(batch_path(f"{root}/lists", versions[-1]))


def _documents(spark: SparkSession, root: str, listed: DataFrame) -> DataFrame:
    """The documents of the listed buckets; the list has one row per bucket at most."""
    columns = spark.read.parquet(f"{root}/columns").schema
    paths = [r.path for r in listed.select("path").collect()]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def read(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The whole index, as of the latest version or the last one below ``before``."""
    return _documents(spark, root, _current_list(spark, root, before))


def update(spark: SparkSession, root: str, version: int, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Publish a version in which the documents of some buckets have changed.

    ``keys.root_id`` names every key that may change. ``change`` takes all
    documents of these keys' buckets and returns what they become; it must
    neither add nor change a key outside ``keys``. Returns the buckets that were
    rewritten, none if this version is complete already or there are no keys.
    """
    if is_committed(spark, batch_path(f"{root}/lists", version)):
        return []
    current = _current_list(spark, root, version)
    buckets = spark.read.parquet(f"{root}/buckets").first()[0]
    touched = sorted(r[0] for r in keys.select(bucket_of(F.col("root_id"), buckets)).distinct().collect())
    inside = F.col("bucket").isin(touched)
    changed = change(_documents(spark, root, current.where(inside)))
    _publish(changed, root, version, buckets, current.where(~inside))
    return touched
