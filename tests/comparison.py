"""Helpers for comparing a job's output with its SQL definition or with another result."""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tapehouse.catalog import discover_jobs
from tapehouse.sql_definitions import load_sql_definition


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_definition(
    result_df: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    assert_same_rows(result_df, run_sql(data_dir, load_sql_definition(job_name)))


@contextmanager
def compared_in_background(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: Sequence[str]
) -> Iterator[dict[str, list[Future]]]:
    """Compare each `job` in the module's selected tests with its SQL definition, yielding a future per job and directory.

    Spark is mostly idle on small tables, so running jobs concurrently saves most of the runtime.
    """
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    jobs = discover_jobs()

    def compare_job(job_name: str, data_dir: str) -> None:
        try:
            assert_matches_definition(
                jobs[job_name](spark.newSession(), data_dir), job_name, data_dir
            )
        except AssertionError as error:
            error.add_note(f"Input: {data_dir}")
            raise

    with ThreadPoolExecutor(max_workers=6) as pool:
        job_names = (item.callspec.params["job"] for item in selected_tests)
        yield {
            job_name: [
                pool.submit(compare_job, job_name, data_dir) for data_dir in data_dirs
            ]
            for job_name in job_names
        }
        pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, normalized types and rows match, ignoring row order. Only floats use a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    type_mismatches = [
        left.name
        for left, right in zip(actual.schema, expected.schema)
        if _normalize_type(left) != _normalize_type(right)
    ]
    assert (
        not type_mismatches
    ), f"The types of {type_mismatches} differ:\n{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        value_mismatches = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not value_mismatches
        ), f"{value_mismatches} differ:\n{actual_row}\n{expected_row}"


def _normalize_type(field: pa.Field) -> str:
    """Return the field's type without engine-specific widths and time zones. Decimals keep their scale."""
    if pa.types.is_decimal(field.type):
        return f"{field.type.scale} decimals"
    return (
        "0 decimals"
        if pa.types.is_integer(field.type)
        else str(field.type).partition("[")[0]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(actual, datetime) and isinstance(expected, datetime):
        return actual.utctimetuple() == expected.utctimetuple()
    return actual == expected
