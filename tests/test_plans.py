"""Physical plans: no cartesian products, Python only where it is meant to
run, filters and column pruning reaching the scan."""

import pytest

from cohortspark.plans import access, files, indexing, ingest, search, snapshots

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_ALLOWED = {"build_documents_udf", "directory_rollup"}

JOBS = [(m, n) for m in (access, files, indexing, ingest, search, snapshots) for n in dir(m)
        if n.endswith("_SQL") and not n.startswith("_") and hasattr(m, n[:-4].lower())]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n[:-4].lower() for _, n in JOBS])
def test_no_pairs_and_no_python(spark, data_root, module, name):
    job = name[:-4].lower()
    plan = _plan(getattr(module, job)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PAIR_NODES), plan
    if job not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_secure_search_prunes_columns_and_filters_in_the_scan(spark, data_root):
    df = search.secure_search(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
    read = df._jdf.queryExecution().optimizedPlan().toString()
    assert "arrays_overlap" in read
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert all("population_description" in s and "Super_Population" not in s for s in scans)


def test_snapshot_scan_prunes_to_one_partition(spark, data_root):
    df = snapshots.snapshot_scan(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_id" in text
