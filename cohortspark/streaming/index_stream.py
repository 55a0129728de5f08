"""Index a snapshot's root values as they arrive.

The index is stored in buckets. Each micro-batch reads and rewrites only the
buckets of its own keys and publishes them as one new version, so its cost
follows its keys, not the index, and nothing has to be compacted later.

Indexing one snapshot in keep mode is idempotent and free of order (a key's
document is created once and gains the snapshot once). So after all values have
arrived the index equals the batch job's, whatever the batching, restarts or
replays; a replayed batch finds its version complete and does nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark.operators import bucket_index
from cohortspark.operators.indexing import SAMPLE_MAPPING, apply_mapping, index_snapshot
from cohortspark.operators.snapshots import requested_roots, select_roots
from cohortspark.streaming.batches import batch_path


def stream_index_snapshot(spark: SparkSession, roots_dir: str, roots_schema: StructType, index_root: str,
                          sample_info: DataFrame, snapshot_id: str, builder: Callable[[DataFrame], DataFrame],
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the stream until the available files are consumed.

    ``index_root`` holds an index that ``bucket_index.create`` has stored; read
    the result with ``bucket_index.read``. Call again later with the same
    ``checkpoint`` to resume after the last complete batch.
    """
    def index_batch(batch: DataFrame, batch_id: int) -> None:
        roots = requested_roots(batch.where(F.col("snapshot_id") == snapshot_id))
        rows = select_roots(sample_info, "Sample", roots).drop("snapshot_id")
        keys = rows.select(F.col("Sample").alias("root_id")).distinct()

        def indexed(documents: DataFrame) -> DataFrame:
            result = index_snapshot(documents, rows, "Sample", snapshot_id, builder, keep_existing=True)
            result.rejected.write.mode("overwrite").parquet(batch_path(f"{index_root}/rejected", batch_id))
            return apply_mapping(result.index, SAMPLE_MAPPING)

        bucket_index.update(spark, index_root, batch_id + 1, keys, indexed)

    reader = spark.readStream.schema(roots_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(roots_dir).writeStream.foreachBatch(index_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
