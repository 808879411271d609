"""Tests that every job with a SQL definition exactly matches DuckDB's result for that SQL."""

import pytest
from tapehouse.sql_definitions import list_defined_jobs
from tests.comparison import compared_in_background


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    with compared_in_background(
        request, spark, [sample_dir, awkward_dir, empty_dir]
    ) as futures_by_job:
        yield futures_by_job


@pytest.mark.parametrize("job", list_defined_jobs())
def test_job_matches_its_definition(comparisons, job):
    for comparison in comparisons[job]:
        comparison.result()
