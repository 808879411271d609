"""Test the data models and their options on inputs small enough to verify by hand."""

from dataclasses import replace
from datetime import timedelta
from statistics import stdev

import pytest

from tapehouse.market import Market
from tapehouse.models.calendar import build_date_dimension, with_period_boundary_flags
from tapehouse.models.dimensions import listings_from_rules, build_stock_dimension
from tapehouse.models.economy import indicators_by_date, market_indicators_daily
from tapehouse.models.measures import stock_returns, stock_volatility
from tapehouse.models.staging import stage_stock_bars
from tapehouse.plans.builds import fact_daily_market
from tapehouse.schemas import MARKET_HOLIDAYS
from tapehouse.settings import CORE_SERIES, DEFAULTS
from tests.plans import get_final_plan
from tests.rows import bar, column, day, history, make_observation, collect_tuples


def test_staging_filters_cleans_and_flags_bars(spark, inputs):
    trade_date = "2026-03-16"
    invalid = [bar("X", trade_date, close) for close in (None, 0, -1, 1_000_000.01)]
    invalid += [
        bar("X", "2014-12-31", 1),
        bar("X", "2026-03-19", 1),
        bar("X", trade_date, 1, high_price=-2, low_price=-1),
    ]
    valid = [
        bar("blanked", trade_date, 1_000_000, open_price=0, high_price=None, volume=-5),
        bar(
            "edge",
            trade_date,
            15,
            open_price=10,
            high_price=15,
            low_price=10,
            volume=None,
        ),
        bar("jump", trade_date, 15.0001, open_price=10),
    ]
    staged_df = stage_stock_bars(spark, inputs(raw_stocks=invalid + valid).root)
    assert collect_tuples(
        staged_df,
        "ticker",
        "open_price",
        "volume",
        "is_suspicious",
        "intraday_range_pct",
    ) == [
        ("blanked", None, 0, False, None),
        ("edge", 10, None, False, 50),
        ("jump", 10, 100, True, 0),
    ]


def test_returns_use_row_offsets_and_ytd_resets_each_year(spark, inputs):
    source = inputs(raw_stocks=history("A", "2025-01-03", list(range(1, 262))))
    *_, year_start_row, last_row = (
        stock_returns(spark, source.root).orderBy("trade_date").collect()
    )
    assert (year_start_row.trade_date.isoformat(), year_start_row.ytd_return) == (
        "2026-01-01",
        0,
    )
    assert last_row[3:] == pytest.approx(
        [261 / base - 1 for base in (260, 256, 240, 9, 260)]
    )


def test_ytd_lookback_covers_year_with_365_bars(inputs):
    daily_bars = [
        bar("A", day("2025-01-01") + timedelta(days=offset), offset + 1)
        for offset in range(365)
    ]
    recent_df = Market(inputs(raw_stocks=daily_bars)).facts(
        "ytd_return", since=day("2025-12-31")
    )
    assert collect_tuples(recent_df) == [("A", "2025-12-31", 364)]


def test_adjusted_returns_account_for_stock_split(spark, inputs):
    source = inputs(
        raw_stocks=[
            bar("A", "2026-01-05", 100, adj_close=50),
            bar("A", "2026-01-06", 55),
        ]
    )
    assert column(stock_returns(spark, source.root), "daily_return") == [None, -0.45]
    assert column(
        stock_returns(spark, source.root, price="adj_close"), "daily_return"
    ) == [None, 0.1]


def test_volatility_is_null_for_single_return_and_zero_for_constant_returns(
    spark, inputs
):
    rows = history("steady", "2026-01-05", [1, 1.1, 1.21, 1.331]) + history(
        "wild", "2026-01-05", [10, 20, 10, 11]
    )
    rows += history("flat", "2026-01-05", [5] * 4) + history(
        "young", "2026-01-07", [1, 2]
    )
    last_day_df = stock_volatility(spark, inputs(raw_stocks=rows).root).filter(
        "trade_date = '2026-01-08'"
    )
    assert collect_tuples(
        last_day_df, "ticker", "volatility_30d", "volatility_percentile"
    ) == [
        ("flat", 0, 1 / 3),
        ("steady", 0, 1 / 3),
        ("wild", pytest.approx(stdev([1, -0.5, 0.1])), 1),
        ("young", None, 0),
    ]


def test_volatility_ranking_reuses_materialized_measures(spark, awkward_dir):
    plan = get_final_plan(stock_volatility(spark, awkward_dir))
    assert "FileScan" not in plan and "hashpartitioning(ticker" not in plan


def test_monday_return_uses_saturday_close_and_indicators_join_on_exact_date(
    spark, inputs
):
    source = inputs(
        raw_stocks=[
            bar("A", "2026-01-09", 10),
            bar("A", "2026-01-10", 20),
            bar("A", "2026-01-12", 30),
        ],
        raw_indicators=[
            make_observation("433", "2026-01-01", 0.5),
            make_observation("432", "2026-01-09", 12),
        ],
    )
    facts_df = fact_daily_market(spark, source.root)
    assert collect_tuples(
        facts_df, "date_id", "daily_return", "real_interest_rate", "selic_category"
    ) == [
        (20260109, None, 11.5, "High"),
        (20260112, 0.5, None, None),
    ]


def test_series_codes_and_missing_rate_category_are_configurable(spark, inputs):
    source = inputs(raw_indicators=[make_observation("24369", "2026-01-05", 13)])
    custom_series = tuple(
        series._replace(code="24369") if series.column == "cdi" else series
        for series in CORE_SERIES
    )
    default_df = market_indicators_daily(spark, source.root)
    settings = replace(DEFAULTS, core_series=custom_series)
    custom_df = indicators_by_date(
        Market(source).observations, settings, without_rate=None
    )
    assert collect_tuples(default_df, "cdi", "selic_category") == [(None, "Very High")]
    assert collect_tuples(custom_df, "cdi", "selic_category") == [(13, None)]


def test_date_dimension_iso_weeks_and_period_boundaries(inputs):
    dates_df = with_period_boundary_flags(
        build_date_dimension(inputs().read(MARKET_HOLIDAYS), DEFAULTS.calendar)
    )
    sunday = dates_df.filter("date_id = 20210103").first()
    assert (
        sunday.iso_year,
        sunday.week_of_year,
        sunday.day_of_week,
        sunday.day_name,
    ) == (2020, 53, 0, "Sunday")
    flags = ("is_quarter_start", "is_quarter_end", "is_year_start", "is_year_end")
    assert dates_df.selectExpr(
        "count(*)", *(f"count_if({flag})" for flag in flags)
    ).first() == (5844, 64, 64, 16, 16)


def test_stock_ids_are_stable_when_tickers_are_added_or_removed(inputs):
    before = Market(
        inputs(raw_stocks=[bar(ticker, "2026-01-05", 1) for ticker in "MZ"])
    )
    after = Market(
        inputs(raw_stocks=[bar(ticker, "2026-01-05", 1) for ticker in "BAM"])
    )
    stocks_df = build_stock_dimension(
        after.bars,
        after.listings,
        build_stock_dimension(before.bars, before.listings),
        build_no=2,
    )
    assert collect_tuples(
        stocks_df, "stock_id", "ticker", "first_build", "is_active"
    ) == [
        (1, "M", 1, True),
        (2, "Z", 1, False),
        (3, "A", 2, True),
        (4, "B", 2, True),
    ]


def test_listing_metadata_can_be_derived_from_rules_alone(inputs):
    source = inputs(
        raw_stocks=[bar(ticker, "2026-01-05", 1) for ticker in ("BANK4.SA", "ODD3.SA")],
        sector_rules=[
            {
                "rule_rank": 1,
                "ticker_prefix": "BAN",
                "sector": "Lending",
                "subsector": "Banks",
            }
        ],
    )
    assert collect_tuples(
        listings_from_rules(source.spark, source.root, large_caps=["BANK4.SA"])
    ) == [
        ("BANK4.SA", "BANK S.A.", "Lending", "Banks", "Large Cap", "Novo Mercado"),
        ("ODD3.SA", "ODD3 S.A.", "Other", "Other", "Mid Cap", "Novo Mercado"),
    ]
