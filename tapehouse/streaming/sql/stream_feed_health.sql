WITH {{deliveries}},
once AS (
    SELECT DISTINCT delivery_id, date_trunc('hour', fetched_at) AS hour_start,
           CASE WHEN reason IS NULL THEN fetched_at::DATE - trade_date END AS age
    FROM inspected_bars
)
SELECT hour_start, count(*) AS deliveries, count(*) FILTER (age IS NULL) AS rejected,
       count(*) FILTER (age BETWEEN 0 AND 5) AS current_bars,
       count(*) FILTER (age > 5) AS old_bars, count(*) FILTER (age < 0) AS future_bars
FROM once
GROUP BY hour_start
