WITH {{facts}}
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume,
       100 * daily_return AS daily_return_pct, 100 * volatility_30d AS volatility_pct,
       volatility_pct * sqrt(252) AS annualized_volatility_pct, selic_rate, usd_brl,
       (close_price >= open_price) IS TRUE AS is_up_day,
       row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) <= 60 AS is_recent
FROM facts
WHERE trade_date >= '2025-03-18'
