"""Every job that has reference SQL returns exactly what the SQL returns, on the smallest
generated data set and on the copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import compare
from voyagelens.plans import (customer_jobs, quality_jobs, report_jobs, segment_jobs, session_jobs, storage_jobs,
                              stream_jobs, user_jobs)
from voyagelens.plans.oracles import reference_sql

MODULES = [session_jobs, user_jobs, segment_jobs, report_jobs, quality_jobs, stream_jobs, customer_jobs,
           storage_jobs]
SQL = reference_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    location = os.path.join(data_dir, folder)
    problems = compare(job(name)(spark, location), location, SQL[name])
    assert not problems, problems
