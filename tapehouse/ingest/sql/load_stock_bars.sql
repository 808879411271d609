WITH {{deliveries}}
SELECT ticker, trade_date, open_price, high_price, low_price, close_price, volume, adj_close, delivery_id
FROM deliveries ANTI JOIN raw_stocks USING (ticker, trade_date)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at, delivery_id) = 1
