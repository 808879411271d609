-- Each sector's figures under each regime of the policy rate.
regimes AS (
    SELECT sector,
           CASE WHEN selic_rate < 7 THEN 'Low (<7%)' WHEN selic_rate < 12 THEN 'Medium (7-12%)'
                ELSE 'High (>=12%)' END AS selic_regime,
           count(*) AS fact_count, 25200 * avg(daily_return) AS annualized_return_pct,
           100 * sqrt(252 * var_samp(daily_return)) AS annualized_volatility_pct,
           avg(selic_rate) AS avg_selic_rate
    FROM facts WHERE selic_rate IS NOT NULL GROUP BY ALL
)
