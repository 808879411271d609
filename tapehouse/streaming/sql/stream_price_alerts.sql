WITH {{deliveries}},
{{facts}}
SELECT DISTINCT delivery_id, d.ticker, d.trade_date, d.close_price, b.close_price AS stored_close,
       (d.open_price > 0 AND d.close_price NOT BETWEEN 0.5 * d.open_price AND 1.5 * d.open_price) IS TRUE
           AS is_suspicious,
       (d.close_price > 2 * b.close_price) IS TRUE AS is_extreme
FROM deliveries d
ASOF LEFT JOIN bars b ON b.ticker = d.ticker AND d.trade_date > b.trade_date
WHERE is_suspicious OR is_extreme
