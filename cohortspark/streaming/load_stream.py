"""Streaming loads: staged sample lines and bulk file-load results.

Both keep their exactly-once guarantee in the checkpoint: repeated input is
dropped by streaming deduplication held in the state store, and each batch
writes to a folder named by its batch id that a replay leaves alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.operators.manifest import LOAD_STATES
from cohortspark.sources import json_lines as jl
from cohortspark.streaming.batches import batch_path, committed_paths, is_committed, state_partitions


def _run(frame: DataFrame, sink, checkpoint: str, mode: str = "append", partitions: int | None = None) -> None:
    with state_partitions(frame.sparkSession, partitions):
        query = (frame.writeStream.outputMode(mode).foreachBatch(sink)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _reader(spark: SparkSession, schema: StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def stream_sample_lines(spark: SparkSession, lines_dir: str, lines_schema: StructType, table_schema: StructType,
                        checkpoint: str, output: str, max_files_per_trigger: int | None = None,
                        partitions: int | None = None) -> None:
    """Judge staged lines as they arrive; append good rows, quarantine bad.

    Lines are judged one by one (no per-file budget). A line seen again, in
    the same batch or a later one, is dropped by (path, line_no).
    """
    lines = _reader(spark, lines_schema, max_files_per_trigger).parquet(lines_dir)
    fresh = lines.dropDuplicates(["path", "line_no"])
    judged = jl.judge_lines(fresh, table_schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        good_out = batch_path(f"{output}/rows", batch_id)
        if is_committed(spark, good_out):
            return
        batch.persist()
        try:
            jl.quarantine(batch).write.mode("overwrite").parquet(batch_path(f"{output}/quarantine", batch_id))
            jl.good_rows(batch, table_schema).write.mode("overwrite").parquet(good_out)
        finally:
            batch.unpersist()

    _run(judged, write_batch, checkpoint, partitions=partitions)


def loaded_sample_rows(spark: SparkSession, output: str) -> DataFrame | None:
    paths = committed_paths(spark, f"{output}/rows")
    return spark.read.parquet(*paths) if paths else None


def stream_load_counts(spark: SparkSession, results_dir: str, results_schema: StructType, checkpoint: str,
                       output: str, max_files_per_trigger: int | None = None,
                       partitions: int | None = None) -> None:
    """Per-(load_tag, job_id) state counts, updated as results arrive.

    Exact repeats are dropped across batches by streaming deduplication;
    each batch writes the groups it changed, stamped with its batch id.
    """
    results = _reader(spark, results_schema, max_files_per_trigger).parquet(results_dir)
    counts = results.dropDuplicates().groupBy("load_tag", "job_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_files"),
        *[F.count_if(F.col("state") == s).cast("bigint").alias(f"{s}_files") for s in LOAD_STATES])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch_path(output, batch_id)
        if not is_committed(spark, out):
            batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(out)

    _run(counts, write_batch, checkpoint, mode="update", partitions=partitions)


def current_load_counts(spark: SparkSession, output: str) -> DataFrame | None:
    """Each group's counts from the latest batch that updated it."""
    paths = committed_paths(spark, output)
    if not paths:
        return None
    cols = ["total_files", *[f"{s}_files" for s in LOAD_STATES]]
    updates = spark.read.parquet(*paths)
    latest = updates.groupBy("load_tag", "job_id").agg(F.max(F.struct("_batch", *cols)).alias("_l"))
    return latest.select("load_tag", "job_id", *[F.col(f"_l.{c}").alias(c) for c in cols])
