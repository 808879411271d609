import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from tapehouse.ingest.series import parse_and_validate_records
from tapehouse.operators import keys
from tapehouse.runtime import run_in_parallel, get_shared_dir
from tapehouse.schemas import (
    LANDED_BARS,
    MARKET_HOLIDAYS,
    RAW_STOCKS,
    STOCK_METADATA,
    TableSpec,
)
from tapehouse.sources.downloads import read_listing_files, read_series_files
from tapehouse.sources.files import InvalidInputError, InputFolder
from tapehouse.sources.table import TableExists
from tapehouse.sources.warehouse import Warehouse, open_tables, sandbox
from tests.plans import get_final_plan
from tests.rows import bar, day, collect_tuples

NOTES_SPEC = TableSpec(
    "notes",
    {"id": "bigint", "name": "string", "on_day": "date", "note": "string"},
    key=("name", "on_day"),
    date_column="on_day",
    serial_column="id",
)
A = ("a", "2024-12-31", "first")
B = ("b", "2025-01-01", "first")
C = ("c", "2026-01-01", "first")


@pytest.fixture
def table(warehouse):
    return warehouse.table(NOTES_SPEC)


@pytest.fixture
def notes(spark):
    schema = "name string, on_day date, note string"
    return lambda *rows: spark.createDataFrame(
        [(name, day(iso_date), note) for name, iso_date, note in rows], schema
    )


def stored(table, *dates: str) -> list[tuple]:
    return collect_tuples(table.read(*map(day, dates)).drop("id"))


def test_write_modes(table, notes):
    assert not table.exists() and stored(table) == []
    assert table.write(notes(A), "fail").count == 1
    assert table.write(notes(B, C), "append").count == 2
    with pytest.raises(TableExists):
        table.write(notes(A), "fail")
    with pytest.raises(ValueError, match="write mode"):
        table.write(notes(A), "overwrite")
    assert stored(table) == [A, B, C]
    table.write(table.read().filter("name = 'b'"), "replace")
    assert stored(table) == [B]
    table.truncate()
    assert (
        table.exists()
        and stored(table) == []
        and dict(table.read().dtypes) == NOTES_SPEC.columns
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 100], ids=["shuffled", "broadcast"])
def test_insert_absent_skips_existing_keys(
    table, notes, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    table.insert_absent(notes(A, B))
    incoming_df = notes((*B[:2], "second"), C)
    assert [table.insert_absent(incoming_df).count for _ in range(2)] == [1, 0]
    assert stored(table) == [A, B, C]


def test_serial_ids_increase_across_loads(table, notes):
    table.append(notes(C))
    table.append(notes(B))
    table.replace(table.read())
    table.append(notes(A))
    assert [name for _, name in collect_tuples(table.read(), "id", "name")] == [
        "c",
        "b",
        "a",
    ]


def snapshot_table_files(table) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(table.root).rglob("*.parquet")}


def test_upsert_rewrites_only_affected_year_partitions(table, notes):
    same_year_row = ("n", "2025-06-01", "first")
    table.upsert(notes(A, B, same_year_row))
    original_df = table.read()
    files_before = snapshot_table_files(table)
    assert table.upsert(notes((*B[:2], "second"), C)).count == 2
    table.upsert(notes((*B[:2], "third")))
    assert stored(table) == [A, (*B[:2], "third"), C, same_year_row]
    assert {
        path.parent.name for path in snapshot_table_files(table).keys() - files_before
    } == {"_year=2025", "_year=2026"}
    assert collect_tuples(original_df.drop("id")) == [A, B, same_year_row]

    plan = get_final_plan(table.read())
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    table.replace(table.read())
    assert (
        stored(table) == [A, (*B[:2], "third"), C, same_year_row]
        and len(table.unused_folders()) == 3
    )


def test_upsert_replaces_initial_sandbox_rows(spark, tmp_path, notes):
    initial_df = notes(A, B).select(lit(7).cast("bigint").alias("id"), "*")
    table = Warehouse(spark, str(tmp_path), {NOTES_SPEC.name: initial_df}).table(
        NOTES_SPEC
    )
    table.upsert(notes((*B[:2], "second")))
    assert stored(table) == [A, (*B[:2], "second")] and table.last_serial() > 7


def test_append_writes_only_new_rows(table, notes):
    for row in (A, B, C, ("d", "2024-01-01", "first")):
        files_before = snapshot_table_files(table)
        version = table.version()
        table.append(notes(row))
        assert (
            files_before.items() < snapshot_table_files(table).items()
            and len(snapshot_table_files(table)) == len(files_before) + 1
        )
        assert (
            collect_tuples(table.appended_after(version).drop("id")) == [row]
            and table.unused_folders() == []
        )
    table.truncate()
    assert table.appended_after(version) is None


def test_snapshot_is_isolated_from_later_writes(table, notes):
    table.append(notes(A))
    snapshot = table.snapshot()
    table.append(notes(B))
    assert (snapshot.version(), stored(snapshot), stored(table)) == (1, [A], [A, B])


def test_date_range_bounds_are_inclusive(table, notes):
    assert table.latest_date() is None
    table.append(notes(A, B, C))
    assert stored(table, "2025-01-01") == [B, C]
    assert stored(table, "2024-12-31", "2025-01-01") == [A, B]
    assert table.latest_date() == day("2026-01-01")


@pytest.mark.parametrize("operation", ["append", "replace", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, operation):
    table = warehouse.table(TableSpec("numbers", {"id": "bigint"}, key=("id",)))
    table.append(spark.range(1))
    fail_on_last_row = when(col("id") < 999, col("id")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        getattr(table, operation)(
            spark.range(1, 1000, numPartitions=20).select(fail_on_last_row.alias("id"))
        )
    assert collect_tuples(table.read()) == [(0,)] and table.version() == 1


def test_sandbox_does_not_modify_input_files(inputs):
    folder = inputs(raw_stocks=[bar("A.SA", "2026-01-05", 1)])
    original_bytes = Path(folder.find(RAW_STOCKS)).read_bytes()
    warehouse = sandbox(folder, RAW_STOCKS)
    assert warehouse.read(RAW_STOCKS).count() == 1 and warehouse.table_names() == [
        "raw_stocks"
    ]
    warehouse.table(RAW_STOCKS).truncate()
    assert Path(folder.find(RAW_STOCKS)).read_bytes() == original_bytes
    assert isinstance(open_tables(folder.spark, warehouse.root), Warehouse)
    assert isinstance(open_tables(folder.spark, folder.root), InputFolder)


def test_read_raises_on_missing_table_or_column(spark, tmp_path, sample_dir):
    folder = InputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        folder.read(LANDED_BARS)
    incomplete_df = InputFolder(spark, sample_dir).read(LANDED_BARS).drop("close_price")
    incomplete_df.write.parquet(f"{tmp_path}/landed_bars.parquet")
    with pytest.raises(InvalidInputError, match="close_price"):
        folder.read(LANDED_BARS, verify=True)


def test_reads_seeds_from_json_or_csv_in_any_column_order(spark, tmp_path, warehouse):
    header = (
        "company_name,ticker,sector,subsector,market_cap_category,listing_segment,extra"
    )
    (tmp_path / "stock_metadata.csv").write_text(
        f'{header}\n"Ab, ""Cd""",ABCD4.SA,Shops,,,,x\n'
    )
    (tmp_path / "market_holidays.json").write_text(
        '{"month_day": "01-01", "holiday_name": "New Year"}\n'
    )
    warehouse.adopt(InputFolder(spark, tmp_path), STOCK_METADATA, MARKET_HOLIDAYS)
    listings = collect_tuples(
        warehouse.read(STOCK_METADATA), "ticker", "company_name", "subsector"
    )
    assert listings == [("ABCD4.SA", 'Ab, "Cd"', None)]
    assert collect_tuples(warehouse.read(MARKET_HOLIDAYS)) == [("01-01", "New Year")]


def test_derives_series_code_from_file_name(spark, tmp_path):
    (tmp_path / "432.json").write_text(
        '[\n{"data": "02/01/2024", "valor": "11.75"}\n]\n'
    )
    (tmp_path / "433.json").write_text("[]")
    records_df = parse_and_validate_records(read_series_files(spark, str(tmp_path)))
    assert collect_tuples(
        records_df, "indicator_code", "ref_date", "indicator_value"
    ) == [("432", "2024-01-02", 11.75)]


def test_listing_lines_are_numbered_by_file_modification_time(spark, tmp_path):
    for mtime, name in enumerate(["z.csv", "a.csv"], start=1):
        (tmp_path / name).write_text(f"{name} top\n{name} bottom\n")
        os.utime(tmp_path / name, (mtime, mtime))
    lines = collect_tuples(
        read_listing_files(spark, str(tmp_path)), "line_id", "line_text"
    )
    assert lines == [
        (1, "z.csv top"),
        (2, "z.csv bottom"),
        (3, "a.csv top"),
        (4, "a.csv bottom"),
    ]


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///scratch"
    assert get_shared_dir(mock_spark) == "hdfs:///scratch"


def test_failed_parallel_step_does_not_cancel_other_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
