"""Named Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATASET_TABLES = (
    "snapshots", "snapshot_roots", "sample_info", "pedigree", "bam_file",
    "file_manifest", "load_results", "policies", "policy_changes",
    "index_docs", "source_lines", "index_batches",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work.

    A table stored as one large row group scans as a single task; parsing,
    tokenizing or regex work on it would then use one core. When the input
    has fewer partitions than the session's default parallelism it is
    redistributed round-robin; inputs already split that finely (any large
    table) are returned unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
