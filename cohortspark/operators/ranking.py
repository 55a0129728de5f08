"""Ordering, paging and positions without funnelling data into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import work_dir


def top_n(df: DataFrame, n: int, *order: Column, offset: int = 0,
          name: str = "rank", rank_type: str = "int") -> DataFrame:
    """Rows ``offset+1`` .. ``offset+n`` in order, numbered from ``offset+1``.

    Sort, offset and limit plan as a per-partition top-k merged on one task,
    so only ``offset + n`` rows per partition ever move.
    """
    page = df.orderBy(*order)
    if offset:
        page = page.offset(offset)
    page = page.limit(n)
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.withColumn(name, pos.cast(rank_type))


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total order, computed in parallel.

    Rows are range-partitioned and sorted, and each row records its partition
    and its index inside it. That result is checkpointed to the shared folder
    so both passes see the same partitions, even after a lost executor. A
    row's position is then the number of rows in earlier partitions plus its
    index; only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    work_dir(spark)
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_idx", F.monotonically_increasing_id()))
    pinned = sorted_df.checkpoint(eager=True)
    counts = dict(pinned.groupBy("_pid").count().collect())
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    if not offsets:
        return pinned.drop("_pid", "_idx").withColumn(name, F.lit(None).cast("bigint"))
    offset_of = F.element_at(
        F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]),
        F.col("_pid"))
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    within = F.col("_idx") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + F.lit(1)
    return (pinned.withColumn(name, (offset_of + within).cast("bigint"))
            .drop("_pid", "_idx"))
