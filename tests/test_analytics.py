"""Tests for analytics report options, reads from a built warehouse, and query plans."""

import inspect
from dataclasses import replace

import numpy as np
import pytest

from tapehouse.analytics.history import base100_comparison, stock_history
from tapehouse.analytics.horizons import multi_year_returns
from tapehouse.analytics.overview import market_summary
from tapehouse.analytics.screener import Screen, stock_screener
from tapehouse.analytics.sectors import RETURN_QUANTILES, approx_return_quantiles
from tapehouse.analytics.sensitivity import rolling_macro_correlations
from tapehouse.catalog import discover_jobs
from tapehouse.market import open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.plans.builds import rebuild_marts
from tapehouse.quality.feeds import ignored_corrections
from tapehouse.schemas import RAW_TABLES, SEED_TABLES
from tapehouse.settings import DEFAULTS
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import Warehouse
from tapehouse.sql_definitions import list_defined_jobs
from tests.comparison import assert_matches_definition
from tests.rows import bar, day, history, collect_tuples

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if inspect.getmodule(job).__package__ == "tapehouse.analytics"
    and name in list_defined_jobs()
}


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"))
    warehouse.adopt(InputFolder(spark, awkward_dir), *RAW_TABLES, *SEED_TABLES)
    rebuild_marts(warehouse)
    return warehouse.root


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_report_matches_definition_without_cross_joins_or_python_udfs(
    spark, name, built_dir, awkward_dir, plan_of
):
    report_df = REPORTS[name](spark, built_dir)
    plan = plan_of(report_df)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_definition(report_df, name, awkward_dir)


def test_filters_are_pushed_down_to_file_scans(spark, awkward_dir, built_dir, plan_of):
    raw_plan, warehouse_plan = (
        plan_of(stock_history(spark, data_dir, ["CHN0.SA"]))
        for data_dir in (awkward_dir, built_dir)
    )
    assert "EqualTo(ticker,CHN0.SA)" in raw_plan and "adj_close" not in raw_plan
    assert (
        "EqualTo(ticker,CHN0.SA)" in warehouse_plan
        and ">= 2025)" in warehouse_plan
        and "raw_stocks" not in warehouse_plan
    )


def test_skewed_key_is_reduced_before_shuffle(spark, awkward_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        ignored_corrections(spark, awkward_dir)
    )


def test_reports_filter_by_ticker_and_date_range(spark, inputs):
    source = inputs(
        raw_stocks=history("A", "2026-01-05", [1, 2, 3, 4])
        + history("B", "2026-01-05", [9, 9, 9])
    )
    settings = replace(DEFAULTS, as_of=day("2026-01-07"))
    rebased_df = base100_comparison(
        spark, source.root, tickers=["A"], since=day("2026-01-06"), settings=settings
    )
    assert collect_tuples(rebased_df, "trade_date", "normalized_price") == [
        ("2026-01-06", 100),
        ("2026-01-07", 150),
    ]


def test_multi_year_returns_handle_leap_days_and_delisted_stocks(spark, inputs):
    closes = [
        ("A", "2023-02-28", 10),
        ("A", "2023-03-01", 99),
        ("A", "2024-02-29", 15),
        ("B", "2020-01-06", 8),
    ]
    source = inputs(
        raw_stocks=[*(bar(*row) for row in closes), bar("B", "2023-06-01", 2)]
    )
    columns = ("ticker", "return_1y", "return_3y")
    assert collect_tuples(multi_year_returns(spark, source.root), *columns) == [
        ("A", 50, None)
    ]
    assert collect_tuples(
        multi_year_returns(spark, source.root, include_delisted=True), *columns
    )[1] == ("B", -75, -75)
    assert market_summary(spark, source.root).first().latest_date == day("2024-02-29")


def test_screener_threshold_is_inclusive_and_excludes_null_metrics(spark, inputs):
    rows = history("EDGE", "2026-02-13", [20] * 21 + [19]) + history(
        "BELOW", "2026-02-13", [20] * 21 + [18.9999]
    )
    source = inputs(raw_stocks=[*rows, bar("NEW", "2026-03-16", 1)])
    screened_df = stock_screener(
        spark, source.root, {"mild": Screen(min_monthly_return_pct=-5)}
    )
    assert collect_tuples(screened_df, "screen", "ticker") == [("mild", "EDGE")]


def test_rolling_correlations_match_pandas_for_custom_window(spark, awkward_dir):
    filters = {"tickers": ["CHN0.SA"], "since": "5Y"}
    facts_pdf = (
        open_market(spark, awkward_dir)
        .facts("daily_return", "usd_brl", **filters)
        .orderBy("trade_date")
        .toPandas()
    )
    expected = facts_pdf.daily_return.rolling(47, min_periods=20).corr(
        facts_pdf.usd_brl.astype(float)
    )
    correlations_df = rolling_macro_correlations(
        spark, awkward_dir, window=47, min_pairs=20, **filters
    )
    np.testing.assert_allclose(
        correlations_df.orderBy("trade_date").toPandas().corr_usd, expected, atol=1e-9
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_returns_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    market = open_market(spark, data_dir)
    facts_pdf = (
        with_listing(market.facts("daily_return"), market.listings, "sector")
        .toPandas()
        .dropna()
    )
    groups = dict(
        list(
            facts_pdf.groupby(
                ["sector", facts_pdf.trade_date.map(lambda dt: dt.year)]
            ).daily_return
        )
    )
    estimates = approx_return_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        returns = np.sort(groups[row.sector, row.year])
        assert row.return_count == len(returns)
        for name, quantile in RETURN_QUANTILES.items():
            ranks = np.flatnonzero(returns == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(returns)).min()
                <= 0.001 * len(returns) + 1
            )
