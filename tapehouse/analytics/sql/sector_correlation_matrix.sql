WITH {{facts}},
sector_returns AS (
    SELECT sector, trade_date, avg(daily_return) AS value FROM facts WHERE daily_return IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT sector AS sector_a, unnest(list(sector) OVER ()) AS sector_b FROM sector_returns GROUP BY sector
),
shared AS (
    SELECT a.sector AS sector_a, b.sector AS sector_b, a.value AS x, b.value AS y
    FROM sector_returns a JOIN sector_returns b USING (trade_date)
)
SELECT sector_a, sector_b, count(x) AS shared_days,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM grid LEFT JOIN shared USING (sector_a, sector_b)
GROUP BY ALL
