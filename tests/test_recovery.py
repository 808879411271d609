"""Jobs must write the same rows when some of their tasks are retried."""

import time

import pytest
from tests.outages import lost_shuffle_output, with_many_tasks
from tests.plans import measured_work


def test_lost_shuffle_output_triggers_task_retries(spark, tmp_path):
    df = with_many_tasks(spark).range(800, numPartitions=8).repartition("id")
    with measured_work(spark, tmp_path) as metrics, lost_shuffle_output(spark):
        df.collect()
        time.sleep(1)
        assert len(df.collect()) == 800
    assert metrics.rows_shuffled == 800 + 400
