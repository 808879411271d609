WITH {{facts}},
falls AS (
    SELECT period_name, ticker, 100 * (ticks / max(ticks) OVER so_far - 1) AS drawdown_pct,
           trade_date AS trough_date, max(close_price) OVER so_far AS peak_price, close_price AS trough_price
    FROM facts JOIN market_periods ON trade_date BETWEEN start_date AND end_date
    WINDOW so_far AS (PARTITION BY period_name, ticker ORDER BY trade_date)
)
SELECT * FROM falls
QUALIFY row_number() OVER (PARTITION BY period_name, ticker ORDER BY drawdown_pct, trough_date) = 1
