WITH {{deliveries}},
newest AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT ticker, trade_date, delivery_id, s.close_price AS stored_close, n.close_price AS vendor_close,
       s.volume AS stored_volume, n.volume AS vendor_volume
FROM newest n JOIN raw_stocks s USING (ticker, trade_date)
WHERE stored_close IS DISTINCT FROM vendor_close OR stored_volume IS DISTINCT FROM vendor_volume
