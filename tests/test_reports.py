"""One test per report family, with expected values computed by hand or with NumPy, independently of the SQL."""

import math

import numpy as np
import pytest
from pytest import approx

from tapehouse.analytics.adjustments import (
    real_and_dollar_returns,
    split_detection,
    total_return_indices,
)
from tapehouse.analytics.crises import (
    crisis_leaders,
    crisis_peak_drawdowns,
    crisis_performance,
    crisis_sector_grid,
)
from tapehouse.analytics.drawdowns import (
    drawdown_episodes,
    drawdown_series,
    max_drawdowns,
)
from tapehouse.analytics.peers import correlated_peers
from tapehouse.analytics.period_ends import period_edge_prices
from tapehouse.analytics.regimes import (
    rate_regime_performance,
    regime_best_worst_sectors,
)
from tapehouse.analytics.screener import Screen, stock_screener
from tapehouse.analytics.seasons import (
    monthly_return_heatmap,
    monthly_seasonality,
    yearly_comparison,
)
from tapehouse.analytics.sectors import sector_performance
from tapehouse.analytics.sensitivity import (
    macro_sensitivity_fit,
    rolling_macro_correlations,
)
from tests.plans import get_final_plan
from tests.rows import (
    bar,
    column,
    day,
    history,
    listing,
    make_observation,
    collect_tuples,
    weekdays,
)

LISTINGS = [listing("A", "Shops"), listing("B", "Fuels")]


@pytest.fixture
def crash(inputs):
    """A rises, halves and recovers in the week of 2 March 2026; B drifts up and stops trading on Wednesday."""
    periods = [
        ("Crash", "2026-03-02", "2026-03-05"),
        ("Rally", "2026-03-05", "2026-03-06"),
    ]
    periods += [
        ("Ancient", "2008-01-01", "2008-12-31"),
        ("Reversed", "2026-03-06", "2026-03-02"),
    ]
    return inputs(
        raw_stocks=[
            *history("A", "2026-03-02", [100, 120, 60, 90, 135]),
            *history("B", "2026-03-02", [10, 10, 11]),
        ],
        stock_metadata=LISTINGS,
        market_periods=[
            {"period_name": name, "start_date": day(start), "end_date": day(end)}
            for name, start, end in periods
        ],
    ).root


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_crisis_reports(spark, crash):
    performance_df = crisis_performance(spark, crash).drop(
        "sector", "start_date", "end_date"
    )
    assert [dtype for _, dtype in performance_df.dtypes] == ["string"] * 2 + [
        "decimal(18,2)"
    ] * 3
    assert collect_tuples(performance_df) == [
        ("Crash", "A", -10, -40, 20),
        ("Crash", "B", 10, 0, 10),
        ("Rally", "A", 50, 0, 50),
    ]
    assert collect_tuples(
        crisis_leaders(spark, crash, count=1),
        "period_name",
        "side",
        "ticker",
        "avg_return_pct",
    ) == [
        ("Crash", "best", "B", 0),
        ("Crash", "worst", "A", 0),
        ("Rally", "best", "A", 50),
        ("Rally", "worst", "A", 50),
    ]
    assert collect_tuples(crisis_sector_grid(spark, crash)) == [
        ("Fuels", "Crash", 1, 10),
        ("Fuels", "Rally", 0, None),
        ("Shops", "Crash", 1, -10),
        ("Shops", "Rally", 1, 50),
    ]
    assert collect_tuples(crisis_peak_drawdowns(spark, crash))[0] == (
        "Crash",
        "A",
        -50,
        "2026-03-04",
        120,
        60,
    )


def test_crisis_performance_pushes_down_date_filters_and_avoids_date_shuffle(
    without_broadcasts, crash
):
    plan = get_final_plan(crisis_performance(without_broadcasts, crash))
    assert (
        "GreaterThanOrEqual(trade_date,2026-03-02)" in plan
        and "LessThanOrEqual(trade_date,2026-03-06)" in plan
    )
    assert (
        "hashpartitioning(year(" not in plan
        and "hashpartitioning(trade_date" not in plan
    )


def test_correlated_peers_uses_broadcast_join_on_subsector(
    without_broadcasts, medium_dir
):
    plan = get_final_plan(correlated_peers(without_broadcasts, medium_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_drawdown_reports(spark, crash):
    drawdowns_df = max_drawdowns(spark, crash).select(
        "ticker", "max_drawdown_pct", "max_drawdown_date", "avg_drawdown_pct"
    )
    assert [dtype for _, dtype in drawdowns_df.dtypes] == [
        "string",
        "double",
        "date",
        "double",
    ]
    assert collect_tuples(drawdowns_df) == [
        ("A", -50, "2026-03-04", -15),
        ("B", 0, "2026-03-02", 0),
    ]
    episodes = collect_tuples(
        drawdown_episodes(spark, crash),
        "ticker",
        "depth_pct",
        "facts_under",
        "recovery_date",
    )
    assert episodes == [("A", -50, 2, "2026-03-06")]


def test_drawdown_series_ends_on_until_date(spark, crash):
    drawdowns_df = drawdown_series(
        spark, crash, ["A"], since=day("2026-03-03"), until=day("2026-03-05")
    )
    assert column(drawdowns_df, "drawdown_pct") == [0, -50, -25]


def test_screener_includes_company_names_when_requested(spark, crash):
    result_df = stock_screener(spark, crash, {"all": Screen()}, with_names=True)
    assert collect_tuples(result_df, "ticker", "company_name", "daily_return_pct") == [
        ("A", "A Co", 50)
    ]


def test_seasonality_reports(spark, inputs):
    closes_by_start = {
        "2024-01-08": [10, 12],
        "2024-03-04": [20, 15],
        "2025-01-06": [10, 9],
    }
    folder = inputs(
        raw_stocks=[
            row
            for start, closes in closes_by_start.items()
            for row in history("A", start, closes)
        ]
    ).root
    yearly_df = yearly_comparison(spark, folder).select(
        "year", "yearly_return_pct", "total_volume"
    )
    assert [dtype for _, dtype in yearly_df.dtypes] == [
        "int",
        "decimal(18,2)",
        "bigint",
    ]
    assert collect_tuples(yearly_df) == [(2024, 50, 400), (2025, -10, 200)]
    heatmap = collect_tuples(
        monthly_return_heatmap(spark, folder), "year", "jan_pct", "feb_pct", "mar_pct"
    )
    assert heatmap == [(2024, 20, None, -25), (2025, -10, None, None)]
    seasonality = collect_tuples(
        monthly_seasonality(spark, folder),
        "month",
        "year_count",
        "avg_return_pct",
        "win_rate_pct",
    )
    assert seasonality == [(1, 2, 5, 50), (3, 1, -25, 0)]


def test_rate_regime_reports(spark, inputs):
    folder = inputs(
        raw_stocks=[
            *history("A", "2026-03-02", [100, 110, 143, 143]),
            *history("B", "2026-03-02", [10, 10, 10, 11]),
        ],
        raw_indicators=[
            make_observation("432", *obs)
            for obs in zip(weekdays("2026-03-03", 3), [5, 6, 12])
        ],
        stock_metadata=LISTINGS,
    ).root
    shops_df = (
        rate_regime_performance(spark, folder).filter("sector = 'Shops'").drop("sector")
    )
    assert [dtype for _, dtype in shops_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert collect_tuples(shops_df) == [
        ("High (>=12%)", 1, 0, None, 12),
        ("Low (<7%)", 2, approx(20 * 252), approx(100 * math.sqrt(0.02 * 252)), 5.5),
    ]
    extremes = collect_tuples(
        regime_best_worst_sectors(spark, folder),
        "selic_regime",
        "best_sector",
        "worst_sector",
    )
    assert extremes == [
        ("High (>=12%)", "Fuels", "Shops"),
        ("Low (<7%)", "Shops", "Fuels"),
    ]


def test_sector_performance(spark, inputs):
    last_closes = {"A": 110, "B": 80, "C": 130}
    bars = [
        row
        for ticker, last in last_closes.items()
        for row in history(ticker, "2026-02-02", [100] * 21 + [last])
    ]
    folder = inputs(
        raw_stocks=bars, stock_metadata=[*LISTINGS, listing("C", "Shops")]
    ).root
    sectors_df = sector_performance(spark, folder, since=day("2026-03-03"))
    # One return r and 20 zero returns have a sample standard deviation of |r| / sqrt(21).
    sqrt_n = math.sqrt(21)
    assert [dtype for _, dtype in sectors_df.dtypes] == [
        "string",
        "double",
        "double",
        "bigint",
    ] + ["double"] * 3
    assert collect_tuples(sectors_df) == [
        approx(("Fuels", -20, 20 / sqrt_n, 1, -sqrt_n, 0, 20 / sqrt_n)),
        approx(("Shops", 20, 20 / sqrt_n, 2, sqrt_n, 0, 20 / sqrt_n)),
    ]


def test_factor_fit_uses_fx_rate_before_history_start_for_first_change(spark, inputs):
    rng = np.random.default_rng(1)
    dates = weekdays("2015-01-01", 9)
    closes = rng.integers(90, 110, (2, 9))
    fx_rates = rng.integers(40, 60, 9)
    folder = inputs(
        raw_stocks=[
            row
            for ticker, prices in zip("AB", closes)
            for row in history(ticker, dates[0], prices.tolist())
        ],
        raw_indicators=[
            make_observation("1", *obs)
            for obs in zip(["2014-12-30", *dates[1:]], fx_rates.tolist())
        ],
    ).root
    returns = closes[:, 1:] / closes[:, :-1] - 1
    factors = np.column_stack(
        [np.ones(8), returns.mean(axis=0), fx_rates[1:] / fx_rates[:-1] - 1]
    )
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(factors, returns[0])
    fit_df = macro_sensitivity_fit(spark, folder, min_observations=5)
    assert [dtype for _, dtype in fit_df.dtypes] == ["string", "bigint"] + [
        "double"
    ] * 4
    assert collect_tuples(fit_df)[0] == approx(
        ("A", 8, *coefficients, 1 - residual_ss / (8 * returns[0].var()))
    )


@pytest.mark.parametrize("rate", [14.15, 999.5])
def test_rate_with_minimal_change_is_not_treated_as_constant(spark, inputs, rate):
    closes = np.random.default_rng(2).integers(950, 1050, 140)
    steps = np.arange(140) == 70
    rates = [
        make_observation("432", ref_date, rate + step * 1e-6)
        for ref_date, step in zip(weekdays("2025-01-06", 140), steps)
    ]
    folder = inputs(
        raw_stocks=history("A", "2025-01-06", closes.tolist()), raw_indicators=rates
    ).root
    returns = np.append(np.nan, closes[1:] / closes[:-1] - 1)
    expected = [
        np.corrcoef(returns[end - 59 : end + 1], steps[end - 59 : end + 1])[0, 1]
        for end in range(70, 130)
    ]
    actual = column(rolling_macro_correlations(spark, folder), "corr_selic")
    assert actual == approx([None] * 70 + expected + [None] * 10, abs=1e-9)


def test_detects_splits_dividends_and_bad_ticks(spark, inputs):
    dates = weekdays("2026-03-02", 12)
    adj_closes = [50, 50.5, 70, 50.5, 50.5, 60.6, 63, 63, 60, 30, 30, 60]
    bars = [
        bar("A", trade_date, 100, adj_close=value)
        for trade_date, value in zip(dates, adj_closes)
    ]
    events_df = split_detection(
        spark, inputs(raw_stocks=[*bars, bar("A", dates[1], 100, adj_close=1)]).root
    )
    assert collect_tuples(
        events_df, "trade_date", "event_kind", "base_date", "jump"
    ) == [
        ("2026-03-04", "bad_tick", "2026-03-03", approx(70 / 50.5)),
        ("2026-03-09", "split", "2026-03-06", 1.2),
        ("2026-03-10", "dividend", "2026-03-09", approx(63 / 60.6)),
        ("2026-03-12", "unexplained", "2026-03-11", approx(60 / 63)),
        ("2026-03-13", "reverse_split", "2026-03-12", 0.5),
        ("2026-03-17", "unconfirmed", "2026-03-16", 2),
    ]


def test_total_return_indices_compound_mean_return(spark, crash):
    market_df = total_return_indices(spark, crash).filter("is_market")
    assert column(market_df, "return_count") == [0, 2, 2, 1, 1]
    assert column(market_df, "index_level") == approx([100, 110, 88, 132, 198])


def test_real_and_dollar_returns_require_previous_month(spark, inputs):
    folder = inputs(
        raw_stocks=[
            bar("A", "2015-01-30", 100),
            bar("A", "2015-02-26", 132),
            bar("A", "2015-04-30", 1),
        ],
        raw_indicators=[
            *(
                make_observation("1", *obs)
                for obs in [("2014-12-30", 2), ("2015-02-20", 4), ("2015-02-27", 9)]
            ),
            *(make_observation("433", "2015-02-01", value) for value in (10, 99)),
        ],
    ).root
    assert collect_tuples(real_and_dollar_returns(spark, folder)) == [
        approx(("A", "2015-02-01", 32, -34, 10, 20))
    ]


def test_forward_fills_prices_to_quarter_boundaries(spark, inputs):
    folder = inputs(
        raw_stocks=[bar("A", "2025-09-26", 5), bar("A", "2025-10-01", 6)]
    ).root
    assert collect_tuples(period_edge_prices(spark, folder).drop("ticker")) == [
        ("2025-09-30", False, True, False, False, "2025-09-26", 5, 4),
        ("2025-10-01", True, False, False, False, "2025-10-01", 6, 0),
        ("2025-12-31", False, True, False, True, "2025-10-01", 6, 91),
        ("2026-01-01", True, False, True, False, "2025-10-01", 6, 92),
    ]
