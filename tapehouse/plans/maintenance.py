"""Bulk writes and metadata inspection for stored tables."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tapehouse.schemas import RAW_STOCKS
from tapehouse.sources.files import InputFolder
from tapehouse.sources.table import StoredTable, TableExists
from tapehouse.sources.warehouse import sandbox


def describe_tables(tables: Sequence[StoredTable]) -> DataFrame:
    """Return one row per table with its existence flag, version, key, columns and row count."""

    def describe(table: StoredTable) -> DataFrame:
        return table.read().agg(
            lit(table.spec.name).alias("table_name"),
            lit(table.exists()).alias("exists"),
            lit(table.version()).alias("version"),
            count("*").alias("row_count"),
            lit(",".join(table.spec.key)).alias("key_columns"),
            lit(",".join(table.spec.columns)).alias("column_names"),
        )

    return reduce(DataFrame.union, map(describe, tables))


def apply_bulk_writes(
    table: StoredTable, steps: Sequence[tuple[str, DataFrame | None]]
) -> DataFrame:
    """Apply each step (a write mode with its bars, or 'truncate') and return the table's state after each.

    A step that raises `TableExists` leaves the table unchanged, and later steps still run.
    """
    step_summaries = []
    for step_no, (operation, bars) in enumerate(steps, start=1):
        try:
            write_result = (
                table.truncate()
                if operation == "truncate"
                else table.write(bars, operation)
            )
        except TableExists:
            write_result = None
        summary = table.read().agg(
            lit(step_no).alias("step_no"),
            lit(operation).alias("operation"),
            lit(write_result is not None).alias("succeeded"),
            lit(write_result.count if write_result else 0)
            .cast("bigint")
            .alias("rows_written"),
            count("*").alias("table_rows"),
            count_distinct("ticker").alias("table_tickers"),
        )
        step_summaries.append(summary)
    return reduce(DataFrame.union, step_summaries)


def bulk_write_modes(
    spark: SparkSession, data_dir: str, cutover: date = date(2025, 1, 1)
) -> DataFrame:
    """Smoke-test every write mode against a cluster's storage using a sandbox table.

    Create the table from the bars before `cutover`, append the rest, attempt to create it again (which should
    fail), overwrite it with the newer bars, and truncate it.
    """
    inputs = InputFolder(spark, data_dir)
    raw_stocks = inputs.read(RAW_STOCKS)
    is_before_cutover = col("trade_date") < cutover
    old_bars = raw_stocks.filter(is_before_cutover)
    new_bars = raw_stocks.filter(~is_before_cutover)
    steps = [
        ("fail", old_bars),
        ("append", new_bars),
        ("fail", new_bars),
        ("replace", new_bars),
        ("truncate", None),
    ]
    return apply_bulk_writes(sandbox(inputs).table(RAW_STOCKS), steps)
