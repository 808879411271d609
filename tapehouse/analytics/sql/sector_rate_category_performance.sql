WITH {{facts}}
SELECT sector, selic_category, 100 * avg(monthly_return) AS avg_monthly_return_pct,
       100 * avg(volatility_30d) AS avg_volatility_pct
FROM facts
GROUP BY ALL
