WITH {{facts}}
SELECT ticker, trade_date, min(trade_date) OVER (PARTITION BY ticker) AS base_date, close_price,
       100 * ticks / arg_min(ticks, trade_date) OVER (PARTITION BY ticker) AS normalized_price
FROM facts
WHERE trade_date >= '2021-03-18'
