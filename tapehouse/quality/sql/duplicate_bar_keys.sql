WITH {{deliveries}}
SELECT ticker, trade_date, count(*) AS row_count, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT close_price) AS distinct_closes,
       min(close_price) AS lowest_close, max(close_price) AS highest_close
FROM deliveries
GROUP BY ALL
HAVING count(*) > 1
