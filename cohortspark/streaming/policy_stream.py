"""Keep policy members current from a stream of grants and revocations.

The last change of each (resource_type, resource_id, policy, member) tuple
decides whether it is present, and "last" is by change time then change id,
never by arrival. The running maximum per tuple is a streaming aggregation
held in the checkpointed state store, so a late change that is older than
one already seen simply loses, and a restart resumes from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.operators.access import POLICY_KEY, apply_changes
from cohortspark.streaming.batches import batch_path, committed_paths, is_committed, state_partitions


def stream_latest_changes(spark: SparkSession, changes_dir: str, changes_schema: StructType, checkpoint: str,
                          output: str, max_files_per_trigger: int | None = None,
                          partitions: int | None = None) -> None:
    """Consume available change files; each batch writes the tuples it updated."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch_path(output, batch_id)
        if not is_committed(spark, out):
            batch.write.mode("overwrite").parquet(out)

    reader = spark.readStream.schema(changes_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.parquet(changes_dir)
    latest = changes.groupBy(*POLICY_KEY).agg(
        F.max(F.struct("changed_at", "change_id", "action")).alias("_last"))
    with state_partitions(spark, partitions):
        query = (latest.writeStream.outputMode("update").foreachBatch(write_batch)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_members(spark: SparkSession, policies: DataFrame, output: str) -> DataFrame:
    """Starting policies with every tuple's latest streamed change applied."""
    paths = committed_paths(spark, output)
    if not paths:
        return policies.select(*POLICY_KEY).distinct()
    updates = spark.read.parquet(*paths)
    latest = (updates.groupBy(*POLICY_KEY).agg(F.max("_last").alias("_last"))
              .select(*POLICY_KEY, F.col("_last.action").alias("action")))
    return apply_changes(policies, latest)
