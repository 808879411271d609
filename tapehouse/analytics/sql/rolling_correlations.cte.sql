-- Each `chosen` fact's correlations with the three indicators over its last 60 facts.
paired AS (
    SELECT ticker, trade_date, daily_return, unnest(['corr_selic', 'corr_usd', 'corr_inflation']) AS name,
           unnest([selic_rate, usd_brl, inflation_rate]) AS level
    FROM chosen
),
correlated AS (
    SELECT ticker, trade_date, daily_return, name,
           CASE WHEN count(daily_return + level) OVER stretch >= 30
                 AND count(DISTINCT level) FILTER (daily_return IS NOT NULL) OVER stretch > 1
                 AND count(DISTINCT daily_return) FILTER (level IS NOT NULL) OVER stretch > 1
                THEN corr(daily_return, level) OVER stretch END AS correlation
    FROM paired
    WINDOW stretch AS (PARTITION BY ticker, name ORDER BY trade_date ROWS 59 PRECEDING)
),
rolling_correlations AS (
    PIVOT correlated ON name IN ('corr_selic', 'corr_usd', 'corr_inflation')
    USING max(correlation) GROUP BY ticker, trade_date, daily_return
)
