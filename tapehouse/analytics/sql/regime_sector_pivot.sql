WITH {{facts}}
SELECT sector, 25200 * avg(daily_return) FILTER (selic_rate < 7) AS low_pct,
       25200 * avg(daily_return) FILTER (selic_rate >= 7 AND selic_rate < 12) AS medium_pct,
       25200 * avg(daily_return) FILTER (selic_rate >= 12) AS high_pct
FROM facts
WHERE selic_rate IS NOT NULL
GROUP BY sector
