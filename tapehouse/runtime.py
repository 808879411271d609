"""Spark utilities for sessions, shared scratch space, caching, partitioning and concurrent actions."""

import io
import math
import os
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapehouse.sources.filesystem import FileSystem

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Bars are small but compute-heavy, so even a small partition is worth its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

MAX_SALT_BUCKETS = 1024
# A fact row takes about 300 bytes in a sort, so a task can sort this many rows several times without spilling.
MAX_TASK_ROWS = 250_000
MIN_TASK_ROWS = 1_000
SCRATCH_DIR_ENV_VAR = "TAPEHOUSE_SCRATCH_DIR"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. The library itself runs in any session without changing its configuration."""
    builder = SparkSession.builder.appName("tapehouse").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a single-machine session may leave that setting out. It then uses the folder that the environment
    variable TAPEHOUSE_SCRATCH_DIR names, or else `_scratch` in `spark.sql.warehouse.dir`.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = (
            os.environ.get(SCRATCH_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tapehouse/{purpose}-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}.zip"
        FileSystem(spark, path).publish(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, on_disk: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed.

    With `on_disk=False`, blocks that don't fit in memory are also recomputed, which suits rows that are
    much wider than they were at their last shuffle.
    """
    rows.persist(
        StorageLevel.MEMORY_AND_DISK_DESER if on_disk else StorageLevel.MEMORY_ONLY
    )
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def held_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` so that multiple passes reuse one shuffle, whichever columns they read.

    The cache is memory-only: blocks that don't fit are recomputed from the shuffle files.
    """
    with cached(rows, on_disk=False):
        # Spark only knows a cached DataFrame's partitioning once it is materialized.
        rows.count()
        yield rows


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the salt bucket count for a hot key: one per shuffle partition, up to `MAX_SALT_BUCKETS`."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SALT_BUCKETS)


def estimate_num_partitions(rows: DataFrame, at_most: int | None = None) -> int:
    """Return a partition count that keeps the rows per task bounded as the table grows.

    Triggers a count of `rows` unless the caller provides an upper bound in `at_most`.
    """
    row_count = rows.count() if at_most is None else at_most
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / MAX_TASK_ROWS),
        min(row_count // MIN_TASK_ROWS + 1, parallelism),
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition compute-heavy input if its file scan yields too few partitions to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
