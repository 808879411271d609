SELECT day::DATE AS trade_date, count(DISTINCT ticker) AS tickers,
       count(DISTINCT ticker) FILTER (timezone('UTC', loaded_at) < day + INTERVAL 2 DAY) AS on_time_tickers,
       CASE WHEN on_time_tickers = 0 THEN 'EMPTY' WHEN on_time_tickers < 15 THEN 'LOW' ELSE 'FRESH' END AS status
FROM generate_series(DATE '2024-01-01', DATE '2026-03-17', INTERVAL 1 DAY) days(day)
LEFT JOIN raw_stocks r ON r.trade_date = day
GROUP BY day
