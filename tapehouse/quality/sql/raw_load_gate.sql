WITH runs AS (
    SELECT run_time::DATE AS run_date, timezone('UTC', run_time) AS closes, closes - INTERVAL 24 HOUR AS opens
    FROM generate_series(TIMESTAMP '2024-01-01 10:00', TIMESTAMP '2026-03-18 10:00', INTERVAL 1 DAY) t(run_time)
),
stocks AS (
    SELECT run_date, count(bar_id) AS stock_rows, count(bar_id) - count(close_price) AS null_prices,
           count(*) FILTER (close_price <= 0) AS invalid_prices
    FROM runs LEFT JOIN raw_stocks ON loaded_at > opens AND loaded_at <= closes
    GROUP BY run_date
),
series AS (
    SELECT run_date, count(obs_id) AS indicator_rows, count(obs_id) - count(indicator_value) AS null_values
    FROM runs LEFT JOIN raw_indicators ON loaded_at > opens AND loaded_at <= closes
    GROUP BY run_date
)
SELECT *, CASE WHEN stock_rows = 0 OR invalid_prices > 0 THEN 'FAIL'
               WHEN null_prices > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM stocks JOIN series USING (run_date)
