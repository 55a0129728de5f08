"""Streams equal their batch jobs after late rows and a restart.

The policy changes, load results and staged lines are made up for the tests.
"""

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from cohortspark.functions.schema import table_schema
from cohortspark.operators.access import apply_policy_changes
from cohortspark.operators.manifest import bulk_load_report
from cohortspark.session import work_dir
from cohortspark.streaming import load_stream, policy_stream

CHANGES = table_schema("change_id bigint, changed_at timestamp, action string, resource_type string, "
                       "resource_id string, policy string, member string")
RESULTS = table_schema("load_tag string, job_id string, source_path string, target_path string, state string, "
                       "file_id string, error string")


def _folder(spark, name):
    return f"{work_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _change(i, minute, action, member):
    return (i, datetime(2020, 1, 1, 0, minute), action, "snapshot", "s1", "reader", member)


def test_policy_stream_applies_late_changes_in_time_order(spark):
    start = spark.createDataFrame([("snapshot", "s1", "reader", "m1")],
                                  "resource_type string, resource_id string, policy string, member string")
    first = [_change(1, 10, "remove", "m1"), _change(2, 5, "add", "m2")]
    late = [_change(3, 1, "add", "m1"), _change(4, 20, "remove", "m2"), _change(5, 7, "add", "m3")]
    src, ckpt, out = _folder(spark, "changes"), _folder(spark, "ckpt"), _folder(spark, "out")
    spark.createDataFrame(first, CHANGES).write.parquet(f"{src}/part=0")
    policy_stream.stream_latest_changes(spark, f"{src}/part=*", CHANGES, ckpt, out)
    spark.createDataFrame(late, CHANGES).write.parquet(f"{src}/part=1")
    policy_stream.stream_latest_changes(spark, f"{src}/part=*", CHANGES, ckpt, out)
    streamed = {r.member for r in policy_stream.current_members(spark, start, out).collect()}
    batch = {r.member for r in apply_policy_changes(start, spark.createDataFrame(first + late, CHANGES)).collect()}
    assert streamed == batch == {"m3"}


def test_load_counts_count_repeats_once_across_batches(spark):
    row = ("t1", "j1", "/src/a", "/dst/a", "failed", None, "boom")
    rows = [row, ("t1", "j1", "/src/b", "/dst/b", "succeeded", "f-b", None), (None, "j2", "/s", "/d", "running", None, None)]
    src, ckpt, out = _folder(spark, "results"), _folder(spark, "ckpt"), _folder(spark, "out")
    spark.createDataFrame(rows, RESULTS).write.parquet(f"{src}/part=0")
    load_stream.stream_load_counts(spark, f"{src}/part=*", RESULTS, ckpt, out)
    spark.createDataFrame([row], RESULTS).write.parquet(f"{src}/part=1")
    load_stream.stream_load_counts(spark, f"{src}/part=*", RESULTS, ckpt, out)
    key = lambda df: sorted(tuple(r) for r in df.select(sorted(df.columns)).collect())
    streamed = load_stream.current_load_counts(spark, out)
    assert key(streamed) == key(bulk_load_report(spark.createDataFrame(rows + [row], RESULTS)))
    assert streamed.where(F.col("job_id") == "j1").first().total_files == 2
