"""Per-batch output folders for ``foreachBatch`` sinks.

Each micro-batch writes under ``<root>/batch=<id>``; the folder counts only
once Spark's ``_SUCCESS`` marker is there. A replayed batch finds its marker
and does nothing, so output is exactly once although the sink runs at least
once. Paths go through Hadoop's file system API, so any cluster store works.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(jpath))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches under ``root`` whose output is complete."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("batch=") and is_committed(spark, str(status.getPath())):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    return [batch_path(root, i) for i in committed_batches(spark, root)]


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start a streaming query with ``n`` state partitions.

    A stateful query fixes its number of state partitions from the session
    when it first starts and keeps it in its checkpoint. The default is the
    cluster's core count, so state is spread over every core rather than a
    fixed count unrelated to the cluster. The session setting is restored
    once the query has started (the query keeps its own copy).
    """
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, old)
