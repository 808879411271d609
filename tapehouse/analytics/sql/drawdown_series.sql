WITH {{facts}}
SELECT ticker, trade_date, close_price,
       max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak_price,
       100 * (close_price / peak_price - 1) AS drawdown_pct
FROM facts
WHERE trade_date >= '2016-03-18'
