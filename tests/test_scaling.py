"""Resource budgets for large jobs: shuffle bytes per bar, rows per task, and memory per correlation block."""

import random
import tracemalloc

import numpy as np
import pytest

from tapehouse import runtime
from tapehouse.catalog import discover_jobs
from tapehouse.operators.correlation import BLOCK_SIZE, pairwise_correlation
from tapehouse.plans.builds import fact_daily_market
from tapehouse.schemas import STOCK_TAILS
from tapehouse.settings import DEFAULTS
from tests.plans import measured_work
from tests.rows import (
    bar,
    make_landed_bar,
    history,
    make_observation,
    weekdays,
    write_inputs,
)

TICKERS, DAYS = 16, 600
BAR_COUNT = TICKERS * DAYS
# Shuffling full fact rows once costs about 130 bytes per bar; a build's shuffles of narrow rows total about the same.
BUILD_BYTES = 220 * BAR_COUNT
# Bars are shuffled by ticker, volatilities by date, and ranks back. With so few stocks, band counts add many rows.
BUILD_ROWS = 5 * BAR_COUNT


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write synthetic random walks ending in March 2026, each with an early bar that arrived late and was corrected."""
    rng = random.Random(7)
    dates = weekdays("2023-11-27", DAYS)
    bars, landed_bars = [], []
    for ticker in (f"T{i}.SA" for i in range(TICKERS)):
        close = 50.0
        for trade_date in dates:
            close *= rng.lognormvariate(0, 0.02)
            bars.append(
                bar(
                    ticker,
                    trade_date,
                    close,
                    loaded="2026-02-01" if trade_date == dates[3] else None,
                )
            )
        landed_bars += [
            make_landed_bar(ticker, dates[3], 40.0),
            make_landed_bar(ticker, "2026-03-17", close),
        ]
    rates = [
        make_observation(code, ref_date, 10)
        for code in ("432", "433", "1", "12", "4389")
        for ref_date in dates[:200]
    ]
    folder = tmp_path_factory.mktemp("market")
    return write_inputs(
        folder, raw_stocks=bars, landed_bars=landed_bars, raw_indicators=rates
    )


@pytest.fixture
def cost_of(spark, market_dir, tmp_path):
    """Return a function that runs a job, asserts its row count, and returns its execution metrics."""

    def measure_job(job_name: str, expected_rows: int):
        with measured_work(spark, tmp_path) as metrics:
            assert (
                len(discover_jobs()[job_name](spark.newSession(), market_dir).collect())
                == expected_rows
            )
        return metrics

    return measure_job


def test_full_correlation_block_has_bounded_peak_memory():
    left, right = np.random.default_rng(8).normal(size=(2, BLOCK_SIZE + 5, 80))
    tracemalloc.start()
    try:
        overlap_days, correlation = pairwise_correlation(left, right, 60)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * correlation.nbytes
    assert (overlap_days == 80).all()
    np.testing.assert_allclose(
        correlation, np.corrcoef(left, right)[: len(left), len(left) :], atol=1e-11
    )


def test_backfill_avoids_shuffling_full_fact_rows(cost_of):
    assert (
        cost_of("historical_backfill_run", BAR_COUNT + TICKERS).bytes_shuffled
        < BUILD_BYTES
    )


def test_build_avoids_shuffling_full_fact_rows(cost_of):
    assert cost_of("fact_daily_market", BAR_COUNT).bytes_shuffled < BUILD_BYTES


def test_period_reports_stay_within_shuffle_budget(cost_of):
    rows_in_range = TICKERS * 515
    # Two shuffles to derive the facts, five to join the reports, plus the shuffle by date.
    assert (
        cost_of("period_report_run", rows_in_range).rows_shuffled < 10 * rows_in_range
    )


def test_build_and_daily_run_avoid_shuffling_full_fact_history(cost_of):
    assert cost_of("daily_market_run", TICKERS).bytes_shuffled < BUILD_BYTES


def test_full_refresh_avoids_shuffling_full_fact_rows(cost_of):
    assert cost_of("warehouse_full_refresh", 9).bytes_shuffled < BUILD_BYTES


def test_build_and_data_tests_avoid_shuffling_full_fact_rows(cost_of):
    assert cost_of("data_test_suite", 39).bytes_shuffled < BUILD_BYTES


def test_period_ranking_parallelism_scales_with_table_size(cost_of, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", DAYS // 4, raising=False)
    assert cost_of("best_worst_periods", 10 * TICKERS).most_rows_fetched <= 2 * DAYS


def test_build_shuffles_bars_once(cost_of):
    assert cost_of("fact_daily_market", BAR_COUNT).rows_shuffled < BUILD_ROWS


def count_calendar_shuffle_rows() -> int:
    """Return the calendar rows shuffled for its write and three data tests, regardless of the bar count."""
    return 4 * ((DEFAULTS.calendar.end - DEFAULTS.calendar.start).days + 1)


def test_build_and_daily_run_shuffle_bars_and_lookback_rows_once(cost_of):
    assert (
        cost_of("daily_market_run", TICKERS).rows_shuffled
        < BUILD_ROWS + 254 * TICKERS + count_calendar_shuffle_rows()
    )


def test_full_refresh_shuffles_bars_only_for_facts_and_volatility_view(cost_of):
    assert (
        cost_of("warehouse_full_refresh", 9).rows_shuffled
        < BUILD_ROWS + BAR_COUNT + count_calendar_shuffle_rows() / 4
    )


def test_build_and_data_tests_shuffle_bars_once(cost_of):
    assert (
        cost_of("data_test_suite", 39).rows_shuffled
        < BUILD_ROWS + count_calendar_shuffle_rows()
    )
