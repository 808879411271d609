WITH {{facts}},
sectors AS (
    SELECT sector, 100 * avg(monthly_return) AS avg_return_pct, 100 * avg(volatility_30d) AS avg_volatility_pct,
           count(DISTINCT ticker) AS stock_count
    FROM facts WHERE trade_date >= '2026-02-16' GROUP BY sector
)
SELECT *, avg_return_pct / nullif(avg_volatility_pct, 0) AS return_vol_ratio,
       avg(avg_return_pct) OVER () AS all_sectors_return_pct,
       avg(avg_volatility_pct) OVER () AS all_sectors_volatility_pct
FROM sectors
