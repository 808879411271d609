WITH {{facts}}
SELECT ticker, count(*) AS fact_count,
       CASE WHEN count(DISTINCT selic_rate) > 1 AND count(DISTINCT ticks) FILTER (selic_rate IS NOT NULL) > 1
            THEN corr(ticks, selic_rate) END AS corr_selic,
       CASE WHEN count(DISTINCT usd_brl) > 1 AND count(DISTINCT ticks) FILTER (usd_brl IS NOT NULL) > 1
            THEN corr(ticks, usd_brl) END AS corr_usd
FROM facts
WHERE trade_date >= '2023-03-18'
GROUP BY ticker
