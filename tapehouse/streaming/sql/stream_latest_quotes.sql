WITH {{deliveries}},
quotes AS (
    SELECT * FROM deliveries
    WHERE trade_date <= fetched_at::DATE
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT ticker, trade_date, close_price AS last_price, volume, delivery_id,
       lag(trade_date) OVER history AS previous_date, lag(close_price) OVER history AS previous_close,
       100 * (close_price - previous_close) / previous_close AS change_pct
FROM quotes
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY lead(trade_date) OVER history IS NULL
