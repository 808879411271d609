WITH {{facts}}
SELECT coalesce(year::VARCHAR, 'all') AS year_label, count(*) AS fact_count,
       count(DISTINCT ticker) AS stock_count, count(DISTINCT trade_date) AS day_count,
       min(trade_date) AS min_date, max(trade_date) AS max_date, (max_date - min_date) / 365.25 AS years_of_data
FROM (SELECT *, year(trade_date) AS year FROM facts)
GROUP BY ROLLUP (year)
