WITH {{facts}}
SELECT ticker, trade_date, open_price, close_price, previous_close, daily_return, is_suspicious,
       (close_price > 2 * previous_close) IS TRUE AS is_extreme
FROM facts
WHERE is_suspicious OR is_extreme
