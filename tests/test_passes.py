"""Test table scan counts in the end-to-end jobs, and that shared scans handle edge cases like separate scans."""

import logging
from decimal import Decimal

import pytest

from tapehouse.analytics.sensitivity import ALL_INDICATORS, compute_rolling_correlations
from tapehouse.market import Market
from tapehouse.plans.builds import (
    STAR_INPUTS,
    rebuild_facts,
    rebuild_marts,
    run_data_tests,
)
from tapehouse.plans.period_reports import publish_reports
from tapehouse.plans.runs import run_backfill
from tapehouse.quality.gates import Minimums
from tapehouse.schemas import RAW_STOCKS, STOCK_TAILS
from tapehouse.settings import DEFAULTS
from tapehouse.sources.warehouse import sandbox
from tests.plans import measured_work
from tests.rows import bar, column, history, make_observation, collect_tuples, weekdays

UNREACHABLE_MINIMUMS = Minimums(999, 999, 999, 999)


@pytest.fixture(autouse=True)
def whole_paths(spark):
    """Prevent Spark from truncating paths in query plans, so that scanned tables can be identified."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def market_files(inputs):
    """Create input tables with 60 synthetic bars and 30 synthetic rate observations."""
    return inputs(
        raw_stocks=[
            row
            for ticker in "AB"
            for row in history(ticker, "2026-02-02", [10 + n % 4 for n in range(30)])
        ],
        raw_indicators=[
            make_observation("432", dt, 10 + dt.day % 3)
            for dt in weekdays("2026-02-02", 30)
        ],
    )


def test_backfill_gate_and_load_summary_share_one_scan(spark, market_files, tmp_path):
    warehouse = sandbox(market_files, *STAR_INPUTS)
    with measured_work(spark, tmp_path) as metrics:
        assert (
            run_backfill(
                warehouse, market_files, DEFAULTS.history, minimums=UNREACHABLE_MINIMUMS
            ).gate
            == "FAIL"
        )
    # The other scan finds the maximum ID for the load.
    assert (
        metrics.rows_scanned["raw_stocks"],
        metrics.rows_scanned["raw_indicators"],
    ) == (2 * 60, 2 * 30)


def test_backfill_gate_includes_null_keys_and_duplicates_only_in_row_count(
    inputs, caplog
):
    duplicate = bar("A", "2026-01-05", 1)
    source = inputs(
        raw_stocks=[
            duplicate,
            duplicate,
            bar(None, "2026-01-05", 1),
            bar("*", None, None),
        ]
    )
    run_backfill(
        sandbox(source, *STAR_INPUTS),
        source,
        DEFAULTS.history,
        minimums=UNREACHABLE_MINIMUMS,
    )
    assert [
        message for message in caplog.messages if message.startswith("Backfill gate")
    ] == [
        "Backfill gate: 4 stock_rows, expected at least 999",
        "Backfill gate: 2 tickers, expected at least 999",
        "Backfill gate: 0 indicator_rows, expected at least 999",
        "Backfill gate: 0 indicators, expected at least 999",
    ]


def test_backfill_sizes_partitions_from_load_summary(spark, inputs, tmp_path):
    duplicate = bar("A", "2026-03-13", 2)
    bars = [
        bar(None, "2026-03-12", 1),
        bar("A", "2026-03-12", 1),
        duplicate,
        duplicate,
        bar("A", "2026-03-16", None),
    ]
    source = inputs(raw_stocks=bars)
    with measured_work(spark, tmp_path) as metrics:
        report = run_backfill(
            sandbox(source, *STAR_INPUTS),
            source,
            DEFAULTS.history,
            minimums=Minimums(0, 0, 0, 0),
        )
    # One scan each for the maximum ID, the load summary and the build, plus the data tests of four models.
    assert metrics.rows_scanned["raw_stocks"] == 7 * len(bars)
    returns = collect_tuples(
        report.facts.rows.select("trade_date", "daily_return").dropna()
    )
    assert report.facts.count == 3 and returns == [
        ("2026-03-13", 0.0),
        ("2026-03-13", 1.0),
    ]


def test_rebuild_facts_finds_last_trading_day_without_extra_scan(
    spark, inputs, tmp_path
):
    friday = bar("A", "2026-03-13", 2)
    saturday = bar("A", "2026-03-14", 3)
    bars = [
        bar(None, "2026-03-12", 1),
        friday,
        friday,
        saturday,
        bar("A", "2026-03-16", None),
    ]
    warehouse = sandbox(inputs(raw_stocks=bars), *STAR_INPUTS)
    with measured_work(spark, tmp_path) as metrics:
        rebuild_facts(warehouse, Market(warehouse))
    # One scan to size the partitions and one to load the data.
    assert metrics.rows_scanned["raw_stocks"] == 2 * len(bars)
    assert collect_tuples(warehouse.read(STOCK_TAILS).select("through").distinct()) == [
        ("2026-03-13",)
    ]


def test_data_tests_scan_each_model_once_per_key(spark, market_files, tmp_path):
    warehouse = sandbox(market_files, *STAR_INPUTS)
    rebuild_marts(warehouse)
    with measured_work(spark, tmp_path) as metrics:
        assert run_data_tests(warehouse) == []
    # Facts are scanned twice (by date and by stock), and observations three times (raw, staged and by date).
    assert (
        metrics.rows_scanned["fact_daily_market"],
        metrics.rows_scanned["raw_indicators"],
    ) == (2 * 60, 3 * 30)


def test_publish_reports_does_not_scan_written_reports(
    spark, market_files, warehouse, tmp_path, caplog
):
    caplog.set_level(logging.WARNING, "tapehouse")
    with measured_work(spark, tmp_path) as metrics:
        reports = publish_reports(warehouse, Market(market_files), DEFAULTS.history)
    assert set(+metrics.rows_scanned) == {"raw_stocks", "raw_indicators"}
    assert len(warehouse.table_names()) == 8 and reports["stock_history"].count() == 60


@pytest.mark.parametrize("level", [logging.INFO, logging.WARNING])
def test_writes_report_row_counts_on_demand_and_skip_empty_appends(
    inputs, warehouse, caplog, level
):
    caplog.set_level(level, "tapehouse")
    duplicate = bar("A", "2026-01-05", 1)
    df = inputs(raw_stocks=[duplicate, duplicate, bar(None, None, None)]).read(
        RAW_STOCKS
    )
    table = warehouse.table(RAW_STOCKS)
    results = [
        table.replace(df),
        table.append(df.limit(0)),
        table.append(df),
        table.truncate(),
    ]
    assert [result.count for result in results] == [3, 0, 3, 0] and table.version() == 3
    assert ("raw_stocks: wrote 3 rows" in caplog.messages) == (level == logging.INFO)


def make_facts(spark, ticker, pairs):
    """Build one synthetic fact row per (daily return, indicator value) pair, using that value for every indicator."""
    rows = [
        (
            ticker,
            trade_date,
            daily_return,
            *[None if value is None else Decimal(value)] * len(ALL_INDICATORS),
        )
        for trade_date, (daily_return, value) in zip(
            weekdays("2026-02-02", len(pairs)), pairs, strict=True
        )
    ]
    indicator_schema = ", ".join(
        f"{name} decimal(18,6)" for name in ALL_INDICATORS.values()
    )
    return spark.createDataFrame(
        rows, f"ticker string, trade_date date, daily_return double, {indicator_schema}"
    )


def test_rolling_correlation_generates_one_decimal_division_per_indicator(
    spark, capsys
):
    rolling_df = compute_rolling_correlations(
        make_facts(spark, "A", [(0.1, 1), (0.2, 2)]), window=3, min_pairs=2
    )
    rolling_df.collect()
    rolling_df.explain("codegen")
    assert capsys.readouterr().out.count(".$div(") == len(ALL_INDICATORS)


@pytest.mark.parametrize(
    ("ticker", "pairs", "expected"),
    [
        ("A", [], []),
        ("A", [(0.1, 1), (0.1, 1), (0.1, 1), (0.2, 2)], [None, None, None, 1]),
        (
            None,
            [(0.1, 3), (0.2, 2), (None, 9), (0.3, 1), (0.9, None)],
            [None, None, None, -1, None],
        ),
    ],
)
def test_rolling_correlation_requires_min_complete_pairs_and_nonzero_variance(
    spark, ticker, pairs, expected
):
    rolling_df = compute_rolling_correlations(
        make_facts(spark, ticker, pairs), window=4, min_pairs=3
    )
    assert column(rolling_df, "corr_selic") == pytest.approx(expected)
