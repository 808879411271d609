WITH {{facts}}
SELECT sector, avg(daily_return) AS avg_return, avg(selic_rate) AS avg_selic, avg(usd_brl) AS avg_usd_brl,
       avg(inflation_rate) AS avg_inflation,
       CASE WHEN least(regr_sxx(daily_return, selic_rate), regr_syy(daily_return, selic_rate)) > 1e-22
            THEN corr(daily_return, selic_rate) END AS corr_selic,
       CASE WHEN least(regr_sxx(daily_return, usd_brl), regr_syy(daily_return, usd_brl)) > 1e-22
            THEN corr(daily_return, usd_brl) END AS corr_usd
FROM facts
WHERE trade_date >= '2025-07-09'
GROUP BY sector
