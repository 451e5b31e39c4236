"""Every job that has reference SQL returns the same rows as the SQL."""

import os

import pytest

from tests.compare import diff
from tidewatch.plans import jobs
from tidewatch.plans.reference import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    problem = diff(result, data_dir, SQL[name])
    assert problem is None, problem
