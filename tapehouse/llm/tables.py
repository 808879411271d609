"""I/O helpers for corpus tables and for intermediate tables on the cluster's shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tapehouse.runtime import new_scratch_path, distribute_package

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `embeddings`, `conversations` or `benchmark`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory. The shuffle files are then unneeded, so Spark removes them immediately."""
    with _temporary_conf(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint `df` as Parquet on shared storage, so it is computed once and survives executor loss."""
    path = new_scratch_path(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def configure_executors(spark: SparkSession) -> None:
    """Distribute the package to the executors and lower the Arrow batch size, unless the session already sets it.

    Several copies of each batch are held off-heap. At Spark's default batch size, text data can use
    hundreds of megabytes per task.
    """
    distribute_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(10 * 2**20))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a key for joining results back to the corpus, even if `doc_id` is null or not unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
