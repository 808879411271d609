"""Fault injection helpers that simulate commit failures and lost shuffle output."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tapehouse.schemas import TableSpec
from tapehouse.sources.filesystem import FileSystem


@contextmanager
def outage(table: TableSpec, after: int = 0, committed: bool = False) -> Iterator[None]:
    """Fail a write to `table` once `after` writes to it have succeeded, and assert that the enclosed job raises.

    The failure occurs after the data files are written. If `committed` is set, they are also committed first.
    """
    original_publish = FileSystem.publish
    published_paths = []

    def publish_or_fail(fs: FileSystem, path: str, content: bytes = b"") -> None:
        if f"/{table.name}/" in path:
            if len(published_paths) == after:
                if committed:
                    original_publish(fs, path, content)
                raise OSError("made-up outage")
            published_paths.append(path)
        original_publish(fs, path, content)

    with patch.object(FileSystem, "publish", publish_or_fail), pytest.raises(
        Exception, match="made-up outage"
    ):
        yield


@contextmanager
def lost_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by removing half of each completed shuffle's map outputs once. Yield the affected shuffle IDs.

    Spark must rerun those map tasks, often after some reducers have already fetched their blocks.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def remove_map_outputs() -> None:
        while not stop_event.wait(0.1):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - affected_ids:
                status = shuffle_statuses.get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    affected_ids.add(shuffle_id)
                    for map_index in range(0, status.get().numAvailableMapOutputs(), 2):
                        status.get().removeMapOutput(map_index, shuffle_server_id)

    preexisting_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = Event()
    with ThreadPoolExecutor(max_workers=1) as pool:
        removal_future = pool.submit(remove_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
    removal_future.result()


def with_many_tasks(spark: SparkSession) -> SparkSession:
    """Return a new session with AQE partition coalescing disabled, so even a small job can lose part of a shuffle."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
