"""Tests that data quality checks detect bad data, using synthetic errors."""

import pytest

from tapehouse.plans.builds import data_test_suite
from tapehouse.quality.feeds import (
    approx_feed_distincts,
    estimate_distinct_counts,
    missing_entities,
)
from tapehouse.quality.gates import raw_load_gate
from tapehouse.quality.validation import layer_validation_report, raw_constraint_checks
from tapehouse.schemas import RAW_TABLES
from tests.rows import bar, make_landed_bar, listing, make_observation, collect_tuples


def test_load_gate_includes_rows_loaded_at_or_before_run_time(spark, inputs):
    loads = [
        (1, "2026-03-15 10:00"),
        (None, "2026-03-15 10:00:00.000001"),
        (0, "2026-03-17 09:00"),
        (1, None),
    ]
    folder = inputs(
        raw_stocks=[
            bar(f"T{i}", "2020-01-01", close, loaded_at)
            for i, (close, loaded_at) in enumerate(loads)
        ],
        raw_indicators=[make_observation("1", "2020-01-01", None, "2026-03-18 09:00")],
    )
    results = collect_tuples(
        raw_load_gate(spark, folder.root), "run_date", "status", "null_values"
    )[-4:]
    assert [result[1:] for result in results] == [
        ("PASS", 0),
        ("WARN", 0),
        ("FAIL", 0),
        ("FAIL", 1),
    ]


def test_reports_missing_fact_table_as_not_found(spark, inputs, warehouse):
    warehouse.adopt(inputs(raw_stocks=[bar("A", "2026-01-05", 1)]), *RAW_TABLES)
    assert collect_tuples(
        layer_validation_report(spark, warehouse.root),
        "table_name",
        "total_rows",
        "status",
    ) == [
        ("fact_daily_market", None, "NOT FOUND"),
        ("raw_indicators", 0, "PASS"),
        ("raw_stocks", 1, "PASS"),
    ]


def test_feed_estimates_ignore_case_whitespace_and_prices(spark, inputs, empty_dir):
    rows = [
        make_landed_bar(symbol, "2026-03-17", None)
        for symbol in ("A3", " a3.sa", "B3", "", None, "MUCHTOOLONG")
    ]
    rows += [
        make_landed_bar("A3", "2026-02-27", 1.0, fetched="2026-02-28 23:59"),
        make_landed_bar("C3", None, 1.0),
    ]
    estimates = collect_tuples(
        approx_feed_distincts(spark, inputs(landed_bars=rows).root)
    )
    assert estimates == [("2026-02", 1, 1, 1), ("2026-03", 3, 2, 2), ("all", 4, 2, 3)]
    assert collect_tuples(approx_feed_distincts(spark, empty_dir)) == [("all", 0, 0, 0)]


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    bars_df = spark.range(200_000).selectExpr(
        "hex(id % 50000) AS ticker",
        "date_from_unix_date(int(id DIV 50000)) AS trade_date",
        "timestamp_seconds(id % 2 * 3000000) AS fetched_at",
    )
    baseline, shuffled = (
        collect_tuples(estimate_distinct_counts(df).drop("row_count"))
        for df in (bars_df, bars_df.union(bars_df).repartition(13))
    )
    assert baseline == shuffled
    assert baseline[-1] == (
        "all",
        pytest.approx(50_000, rel=0.03),
        pytest.approx(200_000, rel=0.03),
    )
