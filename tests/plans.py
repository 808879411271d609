"""Helpers for inspecting Spark's executed plans and task metrics."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    most_rows_fetched: int = 0
    rows_scanned: Counter[str] = field(default_factory=Counter)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _iter_scan_metrics(node: dict) -> Iterator[tuple[int, str]]:
    """Yield the row count accumulator ID and table name for each file scan in a logged plan."""
    if table_match := re.search(
        r"/(\w+)(?:\.parquet|/_batch=)", node["metadata"].get("Location", "")
    ):
        row_count_metrics = (
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield next(row_count_metrics)["accumulatorId"], table_match[1]
    for child in node["children"]:
        yield from _iter_scan_metrics(child)


@contextmanager
def measured_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield aggregate metrics for all tasks run in the block, populated on exit from an event log written to `folder`."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_dir_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (folder / log_name).read_bytes().splitlines()))
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    table_by_accumulator_id = dict(
        scan_metric for plan in plans for scan_metric in _iter_scan_metrics(plan)
    )
    for event in events:
        if task_metrics := event.get("Task Metrics"):
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in table_by_accumulator_id:
                    metrics.rows_scanned[
                        table_by_accumulator_id[accumulator["ID"]]
                    ] += int(accumulator["Update"])
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.most_rows_fetched = max(
                metrics.most_rows_fetched,
                task_metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
