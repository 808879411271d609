"""Tests that results are independent of partitioning and task retries."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tapehouse.llm.cli import REPORTS
from tests.outages import lost_shuffle_output, with_many_tasks


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return each report's result futures for a baseline run and a run with shuffle loss. Reports run concurrently to save time."""

    def collect_report(report, session):
        return sorted(report(session, sample_dir).collect())

    def run_all(session_factory):
        with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
            return {
                report: pool.submit(collect_report, report, session_factory())
                for report in REPORTS
            }

    baseline = run_all(spark.newSession)
    with lost_shuffle_output(spark) as affected_shuffle_ids:
        recovered = run_all(lambda: with_many_tasks(spark))
    assert len(affected_shuffle_ids) > 5 * len(REPORTS)
    return baseline, recovered


@pytest.mark.parametrize("report", REPORTS)
def test_lost_shuffle_output_does_not_change_results(results, report):
    baseline, recovered = results
    assert recovered[report].result() == baseline[report].result() != []
