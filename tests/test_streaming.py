"""Streaming job results must not depend on batch boundaries, arrival order or failures."""

import os
import random
from pathlib import Path

import pytest

from tapehouse.schemas import LANDED_BARS, RAW_STOCKS
from tapehouse.settings import DEFAULTS
from tapehouse.streaming.alerts import PRICE_ALERTS
from tapehouse.streaming.quotes import LATEST_QUOTES, QUOTE_BOARD
from tapehouse.streaming.returns import INCREMENTAL_RETURNS
from tapehouse.streaming.runner import StreamJob, read_parquet_stream
from tests.plans import measured_work
from tests.rows import bar, make_landed_bar, history, collect_tuples, write_table


def write_inbox_files(
    inbox: Path, job: StreamJob, rows: list[dict], num_files: int
) -> None:
    rows_per_file = -(-len(rows) // num_files)
    for i in range(num_files):
        path = inbox / f"{i}.parquet"
        write_table(path, job.feed, rows[i * rows_per_file : (i + 1) * rows_per_file])
        os.utime(path, (i + 1, i + 1))


def test_stream_ingests_file_with_much_older_modification_time(
    spark, warehouse, tmp_path_factory
):
    inbox = tmp_path_factory.mktemp("inbox")
    for symbol, mtime in [("A3", 1_700_000_000), ("B3", 1)]:
        write_table(
            inbox / f"{symbol}.parquet",
            LANDED_BARS,
            [make_landed_bar(symbol, "2026-03-17", 1.0)],
        )
        os.utime(inbox / f"{symbol}.parquet", (mtime, mtime))
        stream_df = read_parquet_stream(spark, str(inbox), LANDED_BARS)
        LATEST_QUOTES.start(warehouse, stream_df, lambda: DEFAULTS).awaitTermination()
    assert collect_tuples(warehouse.read(QUOTE_BOARD), "ticker") == [
        ("A3.SA",),
        ("B3.SA",),
    ]


def test_late_bar_recomputes_only_next_thirty_rows(inputs, warehouse):
    bars = history("A", "2025-01-01", [10 + i % 7 for i in range(100)])
    late_bar = bars.pop(20)
    batches = (
        inputs(raw_stocks=rows).read(RAW_STOCKS)
        for rows in (bars, [late_bar], [late_bar])
    )
    assert [
        INCREMENTAL_RETURNS.merge(warehouse, batch_df, DEFAULTS).count
        for batch_df in batches
    ] == [99, 31, 0]


def test_on_time_batch_prunes_older_year_partitions(inputs, warehouse, tmp_path):
    existing_bars = history("A3.SA", "2015-01-05", [10] * 2920)
    warehouse.adopt(inputs(raw_stocks=existing_bars), RAW_STOCKS)
    INCREMENTAL_RETURNS.merge(warehouse, warehouse.read(RAW_STOCKS), DEFAULTS)
    new_inputs = inputs(
        raw_stocks=[bar("A3.SA", "2026-03-17", 30)],
        landed_bars=[make_landed_bar("A3", "2026-03-17", 30.0)],
    )
    for job, column_name, expected in [
        (INCREMENTAL_RETURNS, "daily_return", 2),
        (PRICE_ALERTS, "stored_close", 10),
    ]:
        with measured_work(warehouse.spark, tmp_path) as metrics:
            write_result = job.merge(warehouse, new_inputs.read(job.feed), DEFAULTS)
        assert collect_tuples(write_result.rows, column_name) == [(expected,)]
        assert (
            0 < metrics.rows_read < len(existing_bars) / 4
            and metrics.rows_shuffled < 200
        )
