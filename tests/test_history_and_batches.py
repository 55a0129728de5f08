"""Access at a point in time, load batches and release growth against plain replays. All rows are made up."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from cohortspark.operators.access_history import judge_requests
from cohortspark.operators.load_batches import plan_batches
from cohortspark.plans.files import plan_load_batches
from cohortspark.session import work_dir

DAY = datetime(2020, 1, 1)


def test_requests_are_judged_by_the_last_change_before_them(spark):
    random.seed(8)
    members, ids = ["m1", "m2", "m3"], ["s1", "s2"]
    policies = [("snapshot", "s1", "reader", "m1"), ("snapshot", "s1", "reader", "m1"), ("snapshot", "s2", "Reader", "m2"), ("dataset", "s2", "reader", "m3")]
    changes = [(k, DAY + timedelta(hours=6 * random.randrange(300)), random.choice(["add", "remove"]), random.choice(["snapshot"] * 9 + ["dataset"]),
                random.choice(ids), random.choice(["reader"] * 5 + ["steward"]), random.choice(members)) for k in random.sample(range(999), 120)]
    asked = [(k, random.choice(members), random.choice(ids), DAY + timedelta(hours=3 * random.randrange(-20, 620))) for k in range(400)]
    asked += [(400, None, "s1", DAY), (401, "m1", None, DAY), (402, "m1", "s1", None), (403, "nobody", "s1", DAY), asked[0]]
    got = judge_requests(
        spark.createDataFrame(asked, "allows long, member string, snapshot_id string, asked_at timestamp"),
        spark.createDataFrame(policies, "resource_type string, resource_id string, policy string, member string"),
        spark.createDataFrame(changes, "change_id long, changed_at timestamp, action string, resource_type string, resource_id string, policy string, member string"))

    def allowed(member, snapshot, at):
        if at is None:
            return False
        past = [(t, k, action) for k, t, action, kind, i, policy, m in changes if (kind, i, policy, m) == ("snapshot", snapshot, "reader", member) and t <= at]
        return max(past)[2] == "add" if past else ("snapshot", snapshot, "reader", member) in policies

    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((*r, allowed(*r[1:])) for r in asked), key=repr)


@pytest.mark.parametrize("chunk", [25, 40, 1000])
def test_batches_equal_a_plain_walk_through_the_list(spark, chunk):
    random.seed(chunk)
    files = [(f"id{k % 7}{k}", f"/dir{random.randrange(60)}", random.choice([0, None, 5, 40, 99, 100, 101, 350])) for k in range(700)]
    want, batch = [], []
    for row in sorted(files, key=lambda r: (r[1], r[0])):
        if batch and (len(batch) == 25 or sum(r[2] or 0 for r in batch) + (row[2] or 0) > 100):
            want.append(batch)
            batch = []
        batch.append(row)
    want.append(batch)
    want = [(*row, number, place) for number, batch in enumerate(want, 1) for place, row in enumerate(batch, 1)]
    table = spark.createDataFrame(files, "file_id string, path string, size long").repartition(5)
    got = [tuple(None if x != x else x for x in r) for r in plan_batches(table, 25, 100, chunk_files=chunk).collect()]
    assert sorted(got, key=lambda r: r[3:]) == want
    assert plan_batches(table.limit(0), 25, 100).count() == 0
    with pytest.raises(ValueError):
        plan_batches(table, 0, 100)


def test_every_batch_gets_one_list_in_order(spark, tmp_path):
    rows = [(f"id{k}", f"/d/{k:02d}é", None if k == 3 else k) for k in range(20)]
    spark.createDataFrame(rows, "file_id string, path string, size long").repartition(4).write.parquet(f"{tmp_path}/file_manifest.parquet")
    before = set(Path(work_dir(spark).removeprefix("file:")).glob("tables/load_lists/*"))
    planned = plan_load_batches(spark, str(tmp_path), max_files=6, max_bytes=60).orderBy("batch", "position").collect()
    root, = set(Path(work_dir(spark).removeprefix("file:")).glob("tables/load_lists/*")) - before
    lists = {p.relative_to(root).as_posix(): [json.loads(line) for line in p.read_text().splitlines()] for p in root.rglob("*") if p.is_file()}
    want = {}
    for r in planned:
        line = {"file_id": r.file_id, "path": r.path, "size": r["size"], "position": r.position}
        want.setdefault(f"batch={r.batch}/list.json", []).append({k: v for k, v in line.items() if v is not None})
    assert lists == want and len(lists) > 3 and sum(map(len, lists.values())) == 20
