WITH {{facts}}
SELECT ticker, trade_date, sector, close_price, daily_return, volume, selic_rate, usd_brl,
       avg(close_price) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING) AS ma_30d,
       100 * (ticks / arg_min(ticks, trade_date) OVER (PARTITION BY ticker, year(trade_date)) - 1) AS ytd_return_pct
FROM facts
