-- Each ticker's rounded changes from its first close in each named period.
period_closes AS (
    SELECT period_name, ticker, sector, start_date, end_date, arg_min(ticks, trade_date) AS opening,
           arg_max(ticks, trade_date) AS closing, min(ticks) AS lowest, max(ticks) AS highest
    FROM facts JOIN market_periods ON trade_date BETWEEN start_date AND end_date
    GROUP BY ALL
),
period_returns AS (
    SELECT period_name, ticker, sector, start_date, end_date,
           (round(10000 * (closing - opening) / opening) / 100)::DECIMAL(18, 2) AS period_return_pct,
           (round(10000 * (lowest - opening) / opening) / 100)::DECIMAL(18, 2) AS max_drawdown_pct,
           (round(10000 * (highest - opening) / opening) / 100)::DECIMAL(18, 2) AS max_gain_pct
    FROM period_closes
)
