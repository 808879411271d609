WITH {{facts}}
SELECT ticker, trade_date, close_price, 100 * daily_return AS daily_return_pct,
       100 * (ticks / arg_min(ticks, trade_date) OVER (PARTITION BY ticker) - 1) AS cumulative_return_pct
FROM facts
WHERE trade_date >= '2016-03-18'
