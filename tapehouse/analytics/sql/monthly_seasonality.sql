WITH {{facts}},
{{months}}
SELECT ticker, month(month_start)::INT AS month, count(*) AS year_count, avg(rounded_pct) AS avg_return_pct,
       100 * avg((rounded_pct > 0)::INT) AS win_rate_pct
FROM months
GROUP BY ALL
