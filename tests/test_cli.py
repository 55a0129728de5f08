"""The command-line runner lists and runs ready-made jobs."""

import uuid

from cohortspark.__main__ import jobs, main
from cohortspark.session import work_dir


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) >= 90
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_run_writes_a_result(spark, data_root):
    target = f"{work_dir(spark)}/tests/cli-{uuid.uuid4().hex}"
    assert main(["run", "agg_value_count", f"{data_root}/sf0.001", "--out", target]) == 0
    assert spark.read.parquet(target).count() == 1
    assert main(["run", "no_such_job", f"{data_root}/sf0.001"]) == 2
