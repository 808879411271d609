from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups span multiple batches, as they do in large partitions."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "23")
    yield
    spark.conf.unset(conf_key)
