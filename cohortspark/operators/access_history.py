"""Access at a point in time, replayed from the log of policy changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.access import READER, reader_grants

KEY = ["member", "snapshot_id"]


def judge_requests(requests: DataFrame, policies: DataFrame, changes: DataFrame, period_days: int = 7) -> DataFrame:
    """Whether each request's member could read its snapshot when they asked.

    ``requests`` holds ``member, snapshot_id, asked_at`` and any other columns;
    every row comes back with ``allowed``. The last reader grant or revocation
    up to that time decides, ties by ``change_id``; before the first one,
    ``policies`` does, the state before all changes. A request without a member,
    snapshot or time is denied.

    The log is joined as of each request without comparing requests with changes:
    both are sorted together. A member and snapshot with very many requests are
    spread over periods of time, and the state at the start of each period comes
    from one row per earlier period.
    """
    def period(at: str):
        return F.floor(F.unix_seconds(at) / (86_400 * period_days))

    asked = requests.select(*KEY, period("asked_at").alias("period"), F.col("asked_at").alias("at"), F.struct("*").alias("request"))
    grants = (changes.where((F.col("resource_type") == "snapshot") & (F.col("policy") == READER))
              .select("member", F.col("resource_id").alias("snapshot_id"), period("changed_at").alias("period"),
                      F.col("changed_at").alias("at"), "change_id", (F.col("action") == "add").alias("allows")))

    ended = grants.groupBy(*KEY, "period").agg(F.max_by("allows", F.struct("at", "change_id")).alias("ends"))
    periods = asked.select(*KEY, "period").distinct().join(ended, [*KEY, "period"], "full")
    earlier = Window.partitionBy(*KEY).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    at_first = reader_grants(policies).withColumn("at_first", F.lit(True))
    opening = (periods.withColumn("before", F.last("ends", ignorenulls=True).over(earlier)).join(at_first, KEY, "left")
               .select(*KEY, "period", F.coalesce("before", "at_first", F.lit(False)).alias("allows")))

    # Within a period: its opening state, then changes, then the requests of the same moment.
    rows = (opening.withColumn("step", F.lit(0))
            .unionByName(grants.withColumn("step", F.lit(1)), allowMissingColumns=True)
            .unionByName(asked.withColumn("step", F.lit(2)), allowMissingColumns=True))
    so_far = (Window.partitionBy(*KEY, "period").orderBy(F.col("at").asc_nulls_first(), "step", "change_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.col("member").isNotNull() & F.col("snapshot_id").isNotNull() & F.col("at").isNotNull()
    return (rows.withColumn("allowed", F.last("allows", ignorenulls=True).over(so_far)).where("step = 2")
            .select("request.*", (known & F.coalesce("allowed", F.lit(False))).alias("allowed")))
