WITH {{facts}}
SELECT sector, year(trade_date)::INT AS year, quarter(trade_date)::INT AS quarter,
       count(*) AS fact_count, 100 * avg(daily_return) AS avg_daily_return_pct
FROM facts
WHERE trade_date >= '2025-03-18'
GROUP BY ALL
