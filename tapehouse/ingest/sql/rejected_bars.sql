WITH {{deliveries}}
SELECT delivery_id, symbol, reason, count(*) AS copies
FROM inspected_bars
WHERE reason IS NOT NULL
GROUP BY ALL
