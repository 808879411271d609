WITH {{facts}}
SELECT ticker, year(trade_date)::INT AS year, min(trade_date) AS first_date, max(trade_date) AS last_date,
       100 * (arg_max(ticks, trade_date) / arg_min(ticks, trade_date) - 1) AS price_return_pct,
       100 * (arg_max(adj_close, trade_date) / arg_min(adj_close, trade_date) - 1) AS adjusted_return_pct
FROM facts
WHERE adj_close > 0
GROUP BY ALL
