"""Every ready-made job equals its reference SQL, on clean and odd tables."""

import pytest

from cohortspark.plans import access, cohorts, files, indexing, ingest, search, snapshots
from tests.reference import compare, duck

MODULES = (access, cohorts, files, indexing, ingest, search, snapshots)
JOBS = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
        if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[:-4].lower())]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_sql(spark, dataset, module, job):
    path, con = dataset
    got, want = compare(getattr(module, job)(spark, path), con, getattr(module, job.upper() + "_SQL"))
    assert len(got) == len(want)
    assert got == want
